"""Every zone and advisory rule on small tables made up for the test, with the failures counted by hand."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tripmart.plans.checks import advisory_checks, zone_checks


def results(df):
    return [(r["column"], r["data_quality_check"], r["failed_rows"], r["total_rows"], r["percentage"], r["status"]) for r in df.collect()]


def test_each_zone_rule(spark):
    rows = [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay", "Boro Zone"), (2, "Queens", "Jamaica Bay", "Boro Zone"),
            (None, "Bronx", "Allerton", "Boro Zone"), (266, "Atlantis", "Harbour", "Boro Zone"), (5, None, None, None),
            (264, "Unknown", None, "N/A"), (265, None, "N/A", "Moon")]
    got = results(zone_checks(spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string")))
    one = (1, 8, 12.5, "FAIL")
    assert got == [
        ("location_id", "Completeness", *one), ("location_id", "Validity", *one), ("location_id", "Accuracy", *one),
        ("borough", "Completeness", *one), ("zone", "Completeness", *one), ("service_zone", "Completeness", *one),
        ("borough", "Validity", *one), ("zone", "Validity", *one), ("service_zone", "Validity", *one),
        ("borough", "Validity", *one), ("service_zone", "Validity", *one),
        ("location_id", "Uniqueness", 2, 8, 25.0, "FAIL"), ("zone", "Uniqueness", 1, 8, 12.5, "PASS")]


def test_each_advisory_rule(spark):
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    raw = [(first, "a", "s", "Elm St", None, "one"), (first, "a", "s", "Elm St", None, "one"),
           (last, "b", "s", "Oak St", None, "two"), (last, "c", "s", "Ash St", "Route", "three")]
    oak = hashlib.sha256(b"s|Oak St|~|two").hexdigest()
    history = [(oak, last, first, "Bronx", 1), (oak, first, last, "Bronx", 3), (None, None, None, "Atlantis", 1), ("other", first, first, None, 2)]
    got = results(advisory_checks(
        spark.createDataFrame(raw, "scrape_date date, advisory_sk string, section_id string, location_name string, detail_label string, advisory_text string"),
        spark.createDataFrame(history, "closure_bk string, effective_from date, effective_to date, borough string, times_seen int"), F.lit(first)))
    assert got == [
        ("ALL_COLUMNS (raw, latest scrape)", "Completeness", 0, 2, 0.0, "PASS"),
        ("location_name (raw)", "Validity", 1, 2, 50.0, "FAIL"),
        ("advisory_sk (raw)", "Uniqueness", 1, 4, 25.0, "FAIL"),
        ("scrape_date (raw)", "Timeliness", 2, 4, 50.0, "FAIL"),
        ("closure_bk", "Accuracy", 1, 2, 50.0, "FAIL"),
        ("closure_bk", "Uniqueness", 2, 4, 50.0, "FAIL"),
        ("closure_bk", "Completeness", 1, 4, 25.0, "FAIL"),
        ("effective_from, effective_to", "Validity", 1, 4, 25.0, "FAIL"),
        ("borough", "Validity", 2, 4, 50.0, "FAIL"),
        ("times_seen", "Consistency", 1, 4, 25.0, "FAIL")]
