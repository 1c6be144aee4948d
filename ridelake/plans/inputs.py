"""Typed access to a folder of trip tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.versions import current_trips
from ridelake.operators.graph import PropertyGraph, graph_trips, property_graph
from ridelake.sources.tables import read_table

TABLE_FILES = {
    "users": "users.parquet",
    "stations": "stations.parquet",
    "trips": "trips.parquet",
    "trip_events": "trip_events.parquet",
    "trip_docs": "trip_docs.parquet",
    "run_timings": "run_timings.parquet",
}


@dataclass
class TripTables:
    """The raw tables of one dataset folder and the views most jobs start from."""

    spark: SparkSession
    base_dir: str

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{TABLE_FILES[name]}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def users(self) -> DataFrame:
        return self.read("users")

    def stations(self) -> DataFrame:
        return self.read("stations")

    def trips(self) -> DataFrame:
        """The raw trip change feed, all versions and copies."""
        return self.read("trips")

    def trip_events(self) -> DataFrame:
        """The raw event feed, re-deliveries included."""
        return self.read("trip_events")

    def trip_docs(self) -> DataFrame:
        return self.read("trip_docs")

    def run_timings(self) -> DataFrame:
        return self.read("run_timings")

    def current_trips(self) -> DataFrame:
        """The latest version of every trip."""
        return current_trips(self.trips())

    def graph_trips(self) -> DataFrame:
        """Current trips with a non-null, existing rider and stations."""
        return graph_trips(self.current_trips(), self.users(), self.stations())

    @cached_property
    def graph(self) -> PropertyGraph:
        """The property graph of users, stations and graph trips (lazy DataFrames)."""
        return property_graph(self.users(), self.stations(), self.current_trips())


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to state what the jobs return.

# Current trips: the latest version of each trip of the change feed.
CURRENT_TRIPS_CTE = """cur AS (
  SELECT trip_id, user_id, start_station, end_station, start_time, end_time, total_cost, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) AS rn FROM trips)
  WHERE rn = 1
)"""

# Graph trips: current trips whose rider and both stations exist.
GRAPH_TRIPS_CTE = """gt AS (
  SELECT * FROM cur
  WHERE user_id IN (SELECT user_id FROM users)
    AND start_station IN (SELECT station_id FROM stations)
    AND end_station IN (SELECT station_id FROM stations)
)"""

# Distinct events of the event feed.
DISTINCT_EVENTS_CTE = """ev AS (SELECT DISTINCT ON (event_id) * FROM trip_events)"""

# Each trip's distinct events as an array ordered by event id.
EVENT_ARRAYS_CTE = """ea AS (
  SELECT trip_id,
         list({'event_type': event_type, 'event_time': event_time, 'event_value': event_value} ORDER BY event_id) AS events
  FROM ev WHERE trip_id IS NOT NULL GROUP BY trip_id
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"
