"""Station planning jobs: demand forecasts against plain means, dock needs and routes on small networks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake.operators.algorithms import hops_from
from ridelake.operators.reports import station_dock_needs
from ridelake.plans import reports
from ridelake.plans.inputs import TripTables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_forecast_is_about_as_good_as_the_mean_or_better(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    t = TripTables(spark, base)
    found = reports.station_demand_forecast(spark, base).cache()
    assert found.count() == found.select("station_id", "day").distinct().count() == 31 * t.stations().count()
    assert found.where("forecast IS NULL OR forecast < 0 OR departures IS NULL").isEmpty()
    past = t.current_trips().where("start_time >= '2026-01-01' AND start_time < '2026-12-01'")
    means = past.groupBy(F.col("start_station").alias("station_id")).agg((F.count(F.lit(1)) / 334).alias("mean"))
    error, plain = (
        found.join(means, "station_id", "left")
        .agg(
            F.sum((F.col("forecast") - F.col("departures")) ** 2),
            F.sum((F.coalesce("mean", F.lit(0.0)) - F.col("departures")) ** 2),
        )
        .first()
    )
    assert error <= 1.1 * plain


def test_dock_needs_follow_the_balance_of_a_day(spark):
    at = lambda hour, minute=0, day=1: datetime(2026, 3, day, hour, minute)
    stations = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 5)], "station_id long, capacity int")
    trips = spark.createDataFrame(
        [
            (1, 2, at(8), at(9)),
            (1, 2, at(8, 30), at(9)),
            (2, 1, at(10), at(11)),
            (2, 1, at(9), at(9)),  # leaves as two arrive: the three changes apply together
            (1, 3, at(23), at(1, day=2)),
            (3, None, None, at(12)),
        ],
        "start_station long, end_station long, start_time timestamp_ntz, end_time timestamp_ntz",
    )
    found = {r.station_id: (r.docks_needed, r.days_short) for r in station_dock_needs(stations, trips).collect()}
    assert found == {1: (2, 1), 2: (1, 0), 3: (1, None), 4: (0, 0)}


def test_hops_follow_long_routes_forwards_only(spark):
    stations = spark.range(1, 13)
    line = [(i, i + 1) for i in range(1, 10)] + [(1, 1), (1, 2), (5, 2), (11, 1)]
    edges = spark.createDataFrame(line, "src long, dst long")
    found = {r.id: r.hops for r in hops_from(stations, edges, 1).collect()}
    assert found == {i: i - 1 for i in range(1, 11)} | {11: None, 12: None}
    assert hops_from(stations, edges, 99).where("hops IS NOT NULL").isEmpty()
