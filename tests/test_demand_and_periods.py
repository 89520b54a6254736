"""Monitoring jobs against plain loops over the collected rows they start from."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import same_rows
from tripmart.operators import advisories as A
from tripmart.operators import demand as D
from tripmart.plans import advisories, demand, reports, trips, weather, zones

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def on_the_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def boroughs(spark, sf001):
    return {r.location_id: r.borough for r in zones.dim_zone_build(spark, sf001).collect()}


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return trips.fact_trip_build(spark, sf001).collect()


def under_way_by_hand(rows):
    driven, starts = defaultdict(float), defaultdict(list)
    for borough, start, end in rows:
        hour = on_the_hour(start)
        while start < end and hour < end:
            driven[borough, hour] += (min(end, hour + HOUR) - max(start, hour)).total_seconds() / 60
            starts[borough, hour].append((start, end))
            hour += HOUR
    # The number under way can only be at its greatest at the hour's start or when a trip starts.
    return [(b, h, max(sum(s <= t < e for s, e in own) for t in {max(s, h) for s, _ in own}), driven[b, h])
            for (b, h), own in starts.items()]


def test_trips_under_way(spark, sf001, fact, boroughs):
    t = dt.datetime(2026, 3, 1, 22, 30)
    rows = [("Queens", t, t + 3 * HOUR), ("Queens", t, t + HOUR / 2), ("Queens", t + HOUR / 2, t + HOUR), (None, t, t + dt.timedelta(microseconds=5)),
            ("Bronx", t + HOUR / 2, t + HOUR * 1.5), ("Bronx", t + HOUR * 1.5, t + HOUR * 2), ("Bronx", t, t)]
    got = D.trips_under_way(spark.createDataFrame(rows, "borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    ok, why = same_rows(got.collect(), under_way_by_hand(rows), digits=9)
    assert ok, why
    rows = [(boroughs[f.pu_location_id], f.pickup_datetime, f.dropoff_datetime) for f in fact if f.pu_location_id in boroughs]
    ok, why = same_rows(demand.trips_under_way(spark, sf001).collect(), under_way_by_hand(rows))
    assert ok, why


def test_zone_demand_alerts(spark, sf001, fact):
    # Fifty-fold, so that counts of so few trips can depart by five and more.
    many = trips.fact_trip_build(spark, sf001).selectExpr("*", "explode(sequence(1, 50))")
    counts = Counter((f.pu_location_id, on_the_hour(f.pickup_datetime)) for f in fact if f.pu_location_id is not None)
    expected, hour = [], dt.datetime(2026, 3, 29)
    while hour < dt.datetime(2026, 6, 1):
        for zone in {z for z, _ in counts}:
            now, past = 50 * counts[zone, hour], sum(50 * counts[zone, hour - k * 7 * DAY] for k in (1, 2, 3, 4)) / 4
            if abs(now - past) >= 5 and max(now, past) >= 2 * min(now, past):
                expected.append((zone, hour, now, past, "surge" if now > past else "slump"))
        hour += HOUR
    ok, why = same_rows(D.demand_alerts(many, dt.datetime(2026, 3, 29), dt.datetime(2026, 6, 1)).collect(), expected)
    assert ok and expected, why
    assert {r.kind for r in demand.zone_demand_alerts(spark, sf001).collect()} <= {"surge", "slump"}


def test_advisory_before_after(spark, sf001, fact, boroughs):
    daily = defaultdict(list)
    for f in fact:
        if boroughs.get(f.pu_location_id):
            daily[boroughs[f.pu_location_id].strip().lower(), f.pickup_datetime.date()].append(f.trip_duration_min)
    expected = []
    for a in advisories.dim_advisory_build(spark, sf001).collect():
        start, end = a.effective_from, a.effective_to
        if start is None or end is None or start > end or not a.borough or a.borough.strip().lower() not in {
                b.strip().lower() for b in boroughs.values() if b}:
            continue
        days = [start + k * DAY for k in range((end - start).days + 1)]
        back = next(7 * w * DAY for w in range(1, 999) if end - 7 * w * DAY < start)
        if start - back < dt.date(2026, 3, 1) or end > dt.date(2026, 5, 31):
            continue
        before, during = ([m for d in days for m in daily[a.borough.strip().lower(), d - by]] for by in (back, 0 * DAY))
        expected.append((a.advisory_id, a.borough, start, end, len(before), len(during),
                         sum(before) / len(before) if before else None, sum(during) / len(during) if during else None))
    ok, why = same_rows(demand.advisory_before_after(spark, sf001).collect(), expected)
    assert ok and expected, why


@pytest.fixture(scope="module")
def snapshot(spark, sf01):
    return advisories.advisory_snapshot_load(spark, sf01).withColumn("bk", A.closure_key()).collect()


def test_advisory_validity_periods(spark, sf01, snapshot):
    feeds, held = defaultdict(set), defaultdict(set)
    for r in snapshot:
        feeds[r.source_url].add(r.scrape_date)
        held[r.source_url, r.bk, r.location_name, r.advisory_text].add(r.scrape_date)
    expected = []
    for (feed, bk, place, text), dates in held.items():
        start, run = None, 0
        for date in [*sorted(feeds[feed]), None]:
            if date in dates:
                start, run = start or date, run + 1
            elif start:
                expected.append((feed, bk, start, date, run, date is None, place, text))
                start, run = None, 0
    periods = advisories.advisory_validity_periods(spark, sf01)
    ok, why = same_rows(periods.collect(), expected)
    assert ok, why
    assert len(expected) > len(held)  # some advisories come back
    day = sorted(feeds[snapshot[0].source_url])[1]
    there = {r.closure_bk for r in A.valid_at(periods, day).collect() if r.source_url == snapshot[0].source_url}
    assert there == {r.bk for r in snapshot if (r.source_url, r.scrape_date) == (snapshot[0].source_url, day)}


def test_advisory_revisions(spark, snapshot, sf01):
    def by_hand(rows):
        pages = defaultdict(dict)
        for r in rows:
            pages[r["source_url"], r["scrape_date"]][r["bk"]] = r
        for feed in {f for f, _ in pages}:
            seen, dates = set(), sorted(d for f, d in pages if f == feed)
            for previous, date in zip([None, *dates], dates, strict=False):
                now, old = pages[feed, date], pages.get((feed, previous), {})
                for bk in (now.keys() - seen) if previous else ():
                    found = []
                    for gone in old.keys() - now.keys():
                        a, b = ({*re.findall(r"[^\W_]+", r["advisory_text"].lower())} for r in (now[bk], old[gone]))
                        if all(now[bk][c] == old[gone][c] for c in ("section_id", "location_name", "detail_label")) and len(a & b) >= 0.6 * len(a | b) > 0:
                            found.append((-len(a & b) / len(a | b), gone))
                    if found:
                        share, gone = min(found)
                        yield feed, date, bk, gone, -share, old[gone]["advisory_text"], now[bk]["advisory_text"]
                seen |= now.keys()

    ok, why = same_rows(advisories.advisory_revisions(spark, sf01).collect(), list(by_hand(r.asDict() for r in snapshot)))
    assert ok, why
    # Texts made up for the test: one edit, one edit below the limit, one return, and an edit elsewhere on the page.
    rows = [(1, "a", "Left lane closed 9 to 5 on Main St"), (1, "a", "One two three four"), (1, "b", "Closed all day long"), (1, "a", "Back soon"),
            (2, "a", "LEFT lane closed 9 to 6 on Main St"), (2, "a", "One two other words"), (2, "c", "Closed all day long!"),
            (3, "a", "Back soon"), (3, "a", "Left lane closed 9 to 6 on Main Street"), (3, "a", "left lane closed, 9 to 6, on Main St")]
    table = spark.createDataFrame([("feed", dt.date(2026, 3, d), s, "x", None, t) for d, s, t in rows],
                                  "source_url string, scrape_date date, section_id string, location_name string, detail_label string, advisory_text string")
    expected = list(by_hand(r.asDict() for r in table.withColumn("bk", A.closure_key()).collect()))
    ok, why = same_rows(A.revisions(table).collect(), expected)
    assert ok and len(expected) == 3, (why, expected)


def test_weather_complete_hours(spark, sf001):
    held = defaultdict(list)
    for r in weather.weather_upsert(spark, sf001).collect():
        if 40.4 <= r.latitude <= 41 and -74.3 <= r.longitude <= -73.6 and r.precipitation is not None and r.precipitation >= 0 \
                and r.temperature_2m is not None and -90 <= r.temperature_2m <= 60:
            held[r.observation_time].append(r)

    def rank(r):
        a, b, c, d = map(math.radians, (r.latitude, r.longitude, 40.78, -73.97))
        metres = 12_742_000 * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))
        return (r.latitude, r.longitude) != (40.78, -73.97), round(metres), r.latitude, r.longitude

    expected, last, hour = [], None, dt.datetime(2026, 3, 1)
    while hour < dt.datetime(2026, 6, 1):
        own = min(held[hour], key=rank, default=None)
        last = own or last
        source = ("neighbour" if rank(own)[0] else "reference") if own else "earlier" if last else "none"
        expected.append((hour, *([last[i] for i in range(3, 9)] if last else [None] * 6), source,
                         *((last.latitude, last.longitude, last.observation_time) if last else [None] * 3)))
        hour += HOUR
    ok, why = same_rows(weather.weather_complete_hours(spark, sf001).collect(), expected)
    assert ok and len(expected) == 2208, why


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_high_water_upsert(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = weather.W._upsert_rows(weather.W.flatten_hourly(weather.payloads(spark, folder).dropDuplicates(["fetch_id"]), keep_position=True)).collect()
    fetches = defaultdict(list)
    for r in rows:
        fetches[r.fetched_at, r.fetch_id].append(r)
    held, mark = [], dt.datetime.min
    for key in sorted(fetches):
        own = {r.observation_time: r for r in sorted(fetches[key], key=lambda r: r.position) if r.observation_time > mark}
        held += [tuple(r[c] for c in weather.W.UPSERT_COLUMNS) for r in own.values()]
        mark = max([mark, *own])
    ok, why = same_rows(weather.weather_upsert_high_water(spark, folder).collect(), held)
    assert ok and held, why
