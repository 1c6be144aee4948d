"""Synthetic tables keep their domains and do not depend on partitioning;
approximate statistics stay within their error bounds; the cost line is the
least-squares line."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators import statistics, synth
from ridelake.plans import reports
from ridelake.plans import synth as synth_jobs
from ridelake.plans.inputs import TripTables


def test_users_domain_and_determinism(spark):
    a = synth.synth_users(spark, 500, seed=3)
    rows = a.collect()
    assert [r.user_id for r in sorted(rows, key=lambda r: r.user_id)] == list(range(500))
    for r in rows:
        assert r.first_name and r.surname and r.country_origin
        b = r.birthdate.date()
        age = 2026 - b.year - (1 if (b.month, b.day) > (1, 1) else 0)
        assert 18 <= age <= 70 and r.birthdate.time() == datetime.min.time()
    again = sorted(synth.synth_users(spark, 500, seed=3).repartition(7).collect())
    assert again == sorted(rows)
    assert sorted(synth.synth_users(spark, 500, seed=4).collect()) != sorted(rows)


def test_stations_domain(spark):
    rows = synth.synth_stations(spark, 300, seed=1).collect()
    assert sorted(r.station_id for r in rows) == list(range(300))
    assert all(r.city in synth.CITIES and r.name.endswith(f" Station - {r.city}") and 10 <= r.capacity <= 50 for r in rows)
    assert {r.capacity for r in rows} >= {10, 50}


def test_trips_refer_to_existing_rows(spark, sf01):
    t = TripTables(spark, sf01)
    trips = synth_jobs.synth_trips(spark, sf01, seed=5)
    n = t.trips().select("trip_id").distinct().count()
    rows = trips.collect()
    assert sorted(r.trip_id for r in rows) == list(range(n))
    users = {r.user_id for r in t.users().collect()}
    stations = {r.station_id for r in t.stations().collect()}
    for r in rows:
        assert r.user_id in users and r.start_station in stations and r.end_station in stations
        assert r.start_time.year == 2026
        minutes = (r.end_time - r.start_time).total_seconds() / 60
        assert minutes == int(minutes) and 5 <= minutes <= 60
        assert 1.0 <= r.total_cost <= 10.0 and round(r.total_cost * 100) == pytest.approx(r.total_cost * 100)
    assert any(r.start_station == r.end_station for r in rows)
    repartitioned = synth.synth_trips(spark, n, t.users().repartition(5), t.stations().repartition(3), seed=5)
    assert sorted(repartitioned.collect()) == sorted(rows)


@pytest.mark.parametrize("per_trip", [0, 2, 5])
def test_events_inside_their_trips(spark, sf01, per_trip):
    cur = TripTables(spark, sf01).current_trips()
    events = synth.synth_events(cur, per_trip, seed=2)
    assert events.count() == per_trip * cur.count()
    assert events.select("event_id").distinct().count() == events.count()
    joined = events.join(cur.select("trip_id", "start_time", "end_time"), "trip_id")
    valid = (F.col("start_time").isNotNull()) & (F.col("end_time").isNotNull()) & (F.col("start_time") <= F.col("end_time"))
    bad = joined.where(
        (valid & ~F.col("event_time").between(F.col("start_time"), F.col("end_time")))
        | (~F.coalesce(valid, F.lit(False)) & F.col("event_time").isNotNull())
    )
    assert bad.count() == 0
    for r in events.select("event_type", "event_value").distinct().collect():
        assert r.event_value in synth.EVENT_VALUES[r.event_type]


def test_trip_docs_domain(spark):
    docs = synth.synth_trip_docs(spark, 400, 30, per_trip=2, seed=9).collect()
    assert sorted(d._id for d in docs) == list(range(400))
    base = datetime(2026, 1, 1, 8, 0)
    for d in docs:
        assert 1 <= d.user_id <= 30 and 1 <= d.start_station <= 50 and 1 <= d.end_station <= 50
        offset = (d.start_time - base).total_seconds() / 60
        assert offset == int(offset) and 0 <= offset <= 100_000
        minutes = (d.end_time - d.start_time).total_seconds() / 60
        assert minutes == int(minutes) and 5 <= minutes <= 90
        assert 2.0 <= d.total_cost <= 15.0
        assert len(d.events) == 2
        for e in d.events:
            after = (e.event_time - d.start_time).total_seconds() / 60
            assert e.event_type in synth.DOC_EVENT_TYPES and e.event_value in synth.DOC_EVENT_VALUES and 1 <= after <= 30


def test_approx_distinct_riders_within_bounds(spark, sf01):
    cur = TripTables(spark, sf01).current_trips()
    exact = dict(
        cur.where("start_station IS NOT NULL").groupBy("start_station").agg(F.count_distinct("user_id")).collect()
    )
    approx = dict(reports.approx_distinct_riders_per_station(spark, sf01).collect())
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        bound = 1 if v < 100 else 0.15 * v
        assert abs(approx[k] - v) <= bound
    daily_exact = dict(cur.groupBy(F.to_date("start_time")).agg(F.count_distinct("user_id")).where("to_date(start_time) IS NOT NULL").collect())
    daily = dict(reports.approx_daily_riders(spark, sf01).collect())
    assert daily.keys() == daily_exact.keys()
    assert all(isinstance(k, date) for k in daily)
    for k, v in daily_exact.items():
        assert abs(daily[k] - v) <= (1 if v < 100 else 0.15 * v)


def test_duration_quantiles_within_rank_error(spark, sf01):
    cur = TripTables(spark, sf01).current_trips()
    timed = cur.where("start_station IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL")
    durations: dict[int, list[float]] = {}
    for r in timed.select("start_station", statistics.duration_minutes().alias("m")).collect():
        durations.setdefault(r.start_station, []).append(r.m)
    got = {r.station_id: (r.p50, r.p90) for r in reports.approx_duration_quantiles(spark, sf01).collect()}
    assert got.keys() == durations.keys()
    for k, values in durations.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[k]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_cost_model_is_least_squares(spark, sf01):
    cur = TripTables(spark, sf01).current_trips()
    pts = cur.where("total_cost IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL").select(
        statistics.duration_minutes().alias("x"), "total_cost"
    ).collect()
    x = np.array([p.x for p in pts])
    y = np.array([p.total_cost for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    model = reports.trip_cost_model(spark, sf01).first()
    assert model.rows == len(pts)
    assert model.slope == pytest.approx(slope, rel=1e-9) and model.intercept == pytest.approx(intercept, rel=1e-9)


def test_cost_model_without_spread_has_no_line(spark):
    trips = spark.createDataFrame(
        [(datetime(2026, 1, 1, 8), datetime(2026, 1, 1, 8, 10), 2.0), (datetime(2026, 1, 2, 8), datetime(2026, 1, 2, 8, 10), 3.0)],
        "start_time timestamp_ntz, end_time timestamp_ntz, total_cost double",
    )
    m = statistics.trip_cost_model(trips).first()
    assert m.slope is None and m.intercept is None and m.rows == 2


def test_odd_cost_trips_match_a_direct_computation(spark, sf01):
    cur = TripTables(spark, sf01).current_trips()
    pts = cur.select("trip_id", statistics.duration_minutes().alias("x"), "total_cost").collect()
    fit = [(p.x, p.total_cost) for p in pts if p.x is not None and p.total_cost is not None]
    slope, intercept = np.polyfit([f[0] for f in fit], [f[1] for f in fit], 1)
    expected = {
        p.trip_id
        for p in pts
        if p.x is not None and p.total_cost is not None and abs(p.total_cost - (intercept + slope * p.x)) > 5.0
    }
    got = {r.trip_id for r in reports.odd_cost_trips(spark, sf01).collect()}
    assert got == expected and got


def test_station_cost_outliers_match_a_direct_computation(spark, sf01):
    cur = TripTables(spark, sf01).current_trips()
    pts = cur.select("start_station", statistics.duration_minutes().alias("x"), "total_cost").collect()
    fit = [p for p in pts if p.x is not None and p.total_cost is not None]
    slope, intercept = np.polyfit([p.x for p in fit], [p.total_cost for p in fit], 1)
    expected: dict[int, list[int]] = {}
    for p in fit:
        if p.start_station is None:
            continue
        c = expected.setdefault(p.start_station, [0, 0])
        c[0] += 1
        c[1] += abs(p.total_cost - (intercept + slope * p.x)) > 5.0
    got = {r.station_id: (r.trips, r.odd_trips, r.odd_share) for r in reports.station_cost_outliers(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for k, (n, odd) in expected.items():
        assert got[k][:2] == (n, odd) and got[k][2] == pytest.approx(odd / n)
