"""Advisory extraction and history semantics on small pages built here (invented text)."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.html import page_blocks
from tripmart.functions.text import mentioned_dates, segment_parts
from tripmart.operators import advisories as A
from tripmart.operators import joins as J

# An invented page in the advisory layout.
GOLDEN = """<h2>Weekly Traffic Advisory for March 7, 2026 to March 13, 2026</h2>
<h2 id="bx">Bronx/Manhattan</h2>
<p>No location yet.</p>
<h3>Alder Bridge</h3>
<p><strong>Closed</strong> until March 12th, 2026 from march 9 2026, not February 30, 2026.</p>
<p>*Note: subject to change.</p>
<ul><li>Map link</li><li>Elm St between 1st Ave and 2nd Ave</li></ul>
<h3>Festivals, Parades and Events</h3>
<strong>Spring Fair</strong>
<strong>Route:</strong>
<ul><li>Oak St Bet Pine and Ash</li></ul>
<script>var s='</p><h2 id="x">';</script>"""


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, source_url string, file_name string, "
                                       "fetched_at timestamp, html string")


def test_golden_page(spark):
    pages = pages_df(spark, [(1, "feed-a", "weektraf_2026-03-09.html", None, GOLDEN)])
    entries = A.page_entries(pages).orderBy(*A.ORDER_COLUMNS).collect()
    got = [(e.location_name, e.entry_type, e.detail_label, e.street_name, e.from_street, e.to_street,
            e.date_first_mentioned, e.date_last_mentioned, e.n_dates_mentioned) for e in entries]
    assert got == [
        ("Alder Bridge", "construction", None, None, None, None,
         dt.date(2026, 3, 12), dt.date(2026, 3, 9), 2),
        ("Alder Bridge", "construction", None, "Elm St", "1st Ave", "2nd Ave", None, None, 0),
        ("Spring Fair", "event", "Route", "Oak St Bet Pine and Ash", None, None, None, None, 0),
    ]
    week = A.page_weeks(pages, A.page_blocks(pages)).first()
    assert (week.advisory_week_start, week.advisory_week_end) == (dt.date(2026, 3, 7), dt.date(2026, 3, 13))
    assert week.scrape_date == dt.date(2026, 3, 9)


def test_script_markup_is_not_an_element():
    blocks = page_blocks(1, GOLDEN)
    assert [b for b in blocks if b[1] == "h2" and b[6] == "x"] == []


def test_dates_in_text_order_and_impossible_dropped(spark):
    df = spark.createDataFrame([("from MAY 7th 2026 to april 1, 2026; February 30, 2026",)], "t string")
    assert df.select(mentioned_dates(F.col("t"))).first()[0] == [dt.date(2026, 5, 7), dt.date(2026, 4, 1)]


def test_segment_split_is_lazy_and_case_free(spark):
    df = spark.createDataFrame([("A St BETWEEN B Ave and C and D",), ("E St betwen F and G",)], "t string")
    rows = df.select(*[v.alias(k) for k, v in segment_parts(F.col("t")).items()]).collect()
    assert (rows[0].street_name, rows[0].from_street, rows[0].to_street, rows[0].is_split) == (
        "A St", "B Ave", "C and D", True)
    assert (rows[1].street_name, rows[1].from_street, rows[1].is_split) == ("E St betwen F and G", None, False)


def _raw(spark, sightings):
    """Raw snapshot rows for (scrape date, text) sightings of one section."""
    rows = [(d, "s1", "Bronx", "Loc", "construction", None, text, None, None, None, None, None, 0,
             None, None, "", "feed", "sk") for d, text in sightings]
    schema = ("scrape_date date, section_id string, section_name string, location_name string, "
              "entry_type string, detail_label string, advisory_text string, street_name string, "
              "from_street string, to_street string, date_first_mentioned date, date_last_mentioned date, "
              "n_dates_mentioned int, advisory_week_start date, advisory_week_end date, "
              "advisory_week_text string, source_url string, advisory_sk string")
    return spark.createDataFrame(rows, schema)


def test_fold_equals_stepwise_merge_with_gap_and_replay(spark):
    d1, d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)
    raw = _raw(spark, [(d1, "a"), (d1, "b"), (d2, "b"), (d3, "a"), (d3, "c")])
    now = F.current_timestamp()
    folded = {r.advisory_text: (r.first_seen_scrape, r.last_seen_scrape, r.times_seen, r.is_current)
              for r in A.fold_history(raw, "x", now, "b").collect()}
    history = None
    for d in (d1, d2, d3, d3):  # the last date is replayed
        history = A.merge_sightings(history, raw.filter(F.col("scrape_date") == d), d, "x", now, "b")
        history = spark.createDataFrame(history.collect(), history.schema)
    stepped = {r.advisory_text: (r.first_seen_scrape, r.last_seen_scrape, r.times_seen, r.is_current)
               for r in history.collect()}
    assert folded == stepped
    assert folded["a"] == (d1, d3, 2, True)
    assert folded["b"] == (d1, d2, 2, False)


def test_advisory_ending_on_a_day_matches_midnight_only(spark):
    adv = spark.createDataFrame(
        [("a1", "construction", "Bronx", dt.date(2026, 3, 3), dt.date(2026, 3, 5))],
        "advisory_id string, advisory_type string, borough string, effective_from date, effective_to date")
    days = J.advisory_days(adv, dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    trips = spark.createDataFrame(
        [(" bronx ", dt.datetime(2026, 3, 5, 0, 0, 0)), ("Bronx", dt.datetime(2026, 3, 5, 0, 0, 1)),
         ("Bronx", dt.datetime(2026, 3, 3, 12, 0, 0)), ("Queens", dt.datetime(2026, 3, 4, 12, 0, 0))],
        "borough string, pickup_datetime timestamp_ntz")
    matched = J.interval_matches(trips, days).select("pickup_datetime").collect()
    assert sorted(r[0] for r in matched) == [dt.datetime(2026, 3, 3, 12), dt.datetime(2026, 3, 5)]
    latest = J.with_latest_advisory(trips, J.latest_per_day(days)).collect()
    assert sum(r.advisory_id is not None for r in latest) == 2


def test_extract_on_landed_pages_keeps_keys_unique(spark, sf01):
    from tripmart.plans import advisories as PA
    raw = PA.advisory_snapshot_load(spark, sf01)
    assert raw.count() == raw.select("advisory_sk").distinct().count()
    history = PA.advisory_history(spark, sf01)
    assert history.count() == history.select("closure_bk").distinct().count()
    scrapes = raw.select("scrape_date").distinct().count()
    assert history.filter(F.col("times_seen") > scrapes).count() == 0
