"""Monthly updates, corrections, file drift, closures and weather effects against plain loops over collected rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.compare import same_rows
from tripmart.operators.closures import closure_periods
from tripmart.operators.drift import column_drift
from tripmart.operators.loads import apply_corrections
from tripmart.plans import advisories, demand, profiling, reports, trips, weather, zones

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def corrected_by_hand(held, batch, key):
    old, new = defaultdict(set), defaultdict(set)
    for rows, side in ((held, old), (batch, new)):
        for r in rows:
            side[key(r)].add(tuple(r))
    for k in old.keys() | new.keys():
        status = "untouched" if k not in new else "new" if k not in old else "confirmed" if old[k] == new[k] else "corrected"
        own = new.get(k) or old[k]
        yield from ((*r, len(own), status) for r in own)


def drift_by_hand(rows, columns, months):
    files = defaultdict(list)
    for r in rows:
        files[r["month"], r["g"]].append(r)
    for before, now in zip(months, months[1:], strict=False):
        for g in {g for m, g in files if m in (before, now)}:
            for c in columns:
                sides = [[r[c] for r in files.get((m, g), [])] for m in (before, now)]
                known = [[(isinstance(v, float) and math.isnan(v), 0 if v != v else v) for v in s if v is not None] for s in sides]
                shift = max(abs(sum(x <= v for x in known[0]) / len(known[0]) - sum(x <= v for x in known[1]) / len(known[1]))
                            for v in {*known[0], *known[1]}) if all(known) else None
                nulls = [s.count(None) / len(s) if s else None for s in sides]
                yield now, g, c, len(sides[0]), len(sides[1]), *nulls, shift


def test_column_drift(spark, sf001):
    nan = math.nan
    rows = [("a", 1, 1.5, 2**60, "b"), ("a", 1, nan, 2**60 + 1, " b"), ("a", 1, None, None, "B"), ("a", 2, -0.0, 1, None),
            ("b", 1, 1.5, 2**60 + 1, "é"), ("b", 1, 2.5, 2**60 + 1, None), ("b", 2, 0.0, 2, None), ("c", 3, nan, 1, ""), ("c", 1, 9.0, 1, "z")]
    table = spark.createDataFrame(rows, "month string, g int, x double, n long, s string")
    expected = list(drift_by_hand([r.asDict() for r in table.collect()], ["x", "n", "s"], ["a", "b", "c"]))
    ok, why = same_rows(column_drift(table, "g", ["x", "n", "s"], ["a", "b", "c"]).collect(), expected, digits=12)
    assert ok, why
    assert column_drift(table.filter("month = 'a'"), "g", ["x"], ["a"]).collect() == []

    landed = [r.asDict() | {"g": r.VendorID, "month": r.source_file[-15:-8]} for r in trips.landed_trips(spark, sf001).collect()]
    columns = ["fare_amount", "store_and_fwd_flag", "passenger_count", "ehail_fee"]
    got = [r for r in profiling.trip_file_drift(spark, sf001).collect() if r.column_name in columns]
    ok, why = same_rows(got, list(drift_by_hand(landed, columns, ["2026-03", "2026-04", "2026-05"])), digits=12)
    assert ok and got, why


def closures_by_hand(entries):
    places, days = defaultdict(list), defaultdict(set)
    for e in entries:
        places[e["page_id"], e["section_id"], e["location_name"]].append(e)
    for own in places.values():
        spans = [(e["date_first_mentioned"], e["date_last_mentioned"]) for e in own if e["date_first_mentioned"]]
        week = own[0]["advisory_week_start"], own[0]["advisory_week_end"]
        closed = {a + k * DAY for a, b in spans or ([week] if all(week) else []) for k in range((b - a).days + 1)}
        for e in own:
            if e["from_street"] is not None:
                name = e["section_name"]
                borough = "Crossings" if "Crossings" in name else name.split("/")[0]
                days[borough, *(" ".join(e[c].split()).lower() for c in ("street_name", "from_street", "to_street"))] |= closed
    for segment, own in days.items():
        for first in (d for d in own if d - DAY not in own):
            last = first
            while last + DAY in own:
                last += DAY
            yield *segment, first, last


def test_street_closure_periods(spark, sf001):
    entries = advisories.advisory_extract(spark, sf001)
    expected = list(closures_by_hand([r.asDict() for r in entries.collect()]))
    ok, why = same_rows(advisories.street_closure_periods(spark, sf001).collect(), expected)
    assert ok and expected, why
    # Entries made up for the test: adjoining and nested spans, a reversed one, a place without dates, odd white space.
    d = [dt.date(2026, 3, 1) + k * DAY for k in range(31)]
    base = {"section_id": "s", "section_name": "Bronx/Queens", "advisory_week_start": d[20], "advisory_week_end": d[26]}
    rows = [(1, "a", None, d[0], d[9]), (1, "a", None, d[2], d[3]), (1, "a", None, d[10], d[11]), (1, "a", None, d[13], d[14]),
            (1, "a", "Elm  St", None, None), (2, "b", " elm st", None, None), (3, "c", "Oak", None, None), (3, "c", None, d[5], d[4]),
            (4, "a", "ELM ST ", None, None), (4, "a", None, d[27], d[27])]
    table = spark.createDataFrame([base | {"page_id": p, "location_name": place, "street_name": street, "from_street": street, "to_street": street,
                                           "date_first_mentioned": a, "date_last_mentioned": b} for p, place, street, a, b in rows],
                                  "page_id long, section_id string, section_name string, location_name string, street_name string, from_street string, "
                                  "to_street string, date_first_mentioned date, date_last_mentioned date, advisory_week_start date, advisory_week_end date")
    elm = ("Bronx", "elm st", "elm st", "elm st")
    ok, why = same_rows(closure_periods(table).collect(), [(*elm, d[0], d[11]), (*elm, d[13], d[14]), (*elm, d[20], d[27])])
    assert ok, why


def test_weather_demand_effect(spark, sf001):
    boroughs = {r.location_id: r.borough for r in zones.dim_zone_build(spark, sf001).collect()}
    kinds = {}
    for r in weather.dim_weather_build(spark, sf001).collect():
        hour = dt.datetime.combine(r.observation_date, dt.time(r.observation_hour))
        if dt.datetime(2026, 3, 1) <= hour < dt.datetime(2026, 6, 1):
            kinds[hour] = "Snow" if (r.snowfall or 0) > 0 else "Rain/Precipitation" if (r.precipitation or 0) > 0 else "Clear/Dry"
    counts = Counter()
    for f in trips.fact_trip_build(spark, sf001).collect():
        hour = f.pickup_datetime.replace(minute=0, second=0, microsecond=0)
        if f.pu_location_id in boroughs and hour in kinds:
            counts[boroughs[f.pu_location_id], hour] += 1
    slots = defaultdict(list)
    for hour, kind in kinds.items():
        if kind == "Clear/Dry":
            slots[hour.weekday(), hour.hour].append(hour)
    expected = []
    for borough in {b for b, _ in counts}:
        for kind in set(kinds.values()):
            hours = [h for h, k in kinds.items() if k == kind and slots[h.weekday(), h.hour]]
            usual = sum(sum(counts[borough, d] for d in slots[h.weekday(), h.hour]) / len(slots[h.weekday(), h.hour]) for h in hours)
            picked = sum(counts[borough, h] for h in hours)
            expected.append((borough, kind, len(hours), picked, usual, picked / usual if usual else None))
    ok, why = same_rows(demand.weather_demand_effect(spark, sf001).collect(), [e for e in expected if e[2]])
    assert ok and expected, why
