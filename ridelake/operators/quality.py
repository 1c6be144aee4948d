"""Integrity checks that a relational store would enforce on write.

Each check reports offending rows instead of rejecting a load: null or
repeated keys, references to missing parents, and text longer than its
declared width (counted in Unicode characters, so a cast to a bounded string
type, which checks nothing, is not used).

Checks filter first and de-duplicate only their (small) findings, so a full
table is never shuffled just to drop copies before the check. All columns of a
table are checked in one pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sources.schemas import KEYS, REFERENCES, WIDTHS


def primary_key_violations(df: DataFrame, key: str, versions: str | None = None) -> DataFrame:
    """Key values held by more than one row, and the null key if present.

    Returns ``(key, rows)`` and, with ``versions``, the number of distinct
    values of that column per key (the versions of a change-feed row).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if versions is not None:
        aggs.append(F.count_distinct(versions).alias("versions"))
    counts = df.groupBy(key).agg(*aggs)
    return counts.where((F.col("rows") > 1) | F.col(key).isNull())


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str, keep: list[str]) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_key``: ``keep`` columns and the value."""
    refs = child.where(F.col(column).isNotNull()).select(*keep, F.col(column).alias("__ref"))
    parents = parent.select(F.col(parent_key).alias("__ref"))
    return refs.join(parents, "__ref", "left_anti").select(*keep, F.col("__ref").alias("value"))


def _findings(*found: Column) -> Column:
    """One output row for each finding of a row; a null is no finding."""
    return F.explode(F.array_compact(F.array(*found))).alias("found")


def trip_reference_violations(trips: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip rows (any version, copies once) with a dangling user or station reference.

    One row per row and column: ``trip_id, updated_at, column_name, value``.
    """
    parents = {"users": users.select("user_id").distinct(), "stations": stations.select("station_id").distinct()}
    found = []
    for column, parent in REFERENCES["trips"]:
        match = f"{column}_match"
        trips = trips.join(parents[parent].toDF(match), F.col(column) == F.col(match), "left")
        dangling = F.col(column).isNotNull() & F.col(match).isNull()
        found.append(F.when(dangling, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"))))
    return trips.select("trip_id", "updated_at", _findings(*found)).select("trip_id", "updated_at", "found.*").distinct()


def event_reference_violations(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct events whose non-null ``trip_id`` matches no trip of any version."""
    return (
        foreign_key_violations(events, "trip_id", trips, "trip_id", ["event_id"])
        .select("event_id", F.col("value").alias("trip_id"))
        .dropDuplicates(["event_id"])
    )


def width_violations_of(df: DataFrame, table: str) -> DataFrame:
    """Values of ``table`` longer than their declared widths, one row per row and column."""
    found = [
        F.when(
            F.length(column) > width,
            F.struct(F.lit(column).alias("column_name"), F.length(column).cast("int").alias("length")),
        )
        for column, width in WIDTHS[table].items()
    ]
    return df.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), _findings(*found)).select(
        "table_name", "row_key", "found.*"
    )


def width_violations(users: DataFrame, stations: DataFrame, events: DataFrame) -> DataFrame:
    """Overlong text in users, stations and events over distinct rows."""
    found = [
        width_violations_of(users, "users"),
        width_violations_of(stations, "stations"),
        width_violations_of(events, "trip_events"),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def _summary(df: DataFrame, table: str, **checks: Column) -> DataFrame:
    """One row per check with its count over ``df``, 0 for an empty table."""
    counts = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.coalesce(count, F.lit(0)).cast("long").alias("violations"),
        )
        for check, count in checks.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def integrity_summary(users: DataFrame, stations: DataFrame, trips: DataFrame, events: DataFrame) -> DataFrame:
    """One violation count per table and check (zeros included).

    Checks: ``null_key`` (rows with a null key), ``repeated_key`` (non-null key
    values in more than one row), ``missing_reference`` for trips and events,
    and ``too_long`` for users, stations and events.
    """
    tables = {"users": users, "stations": stations, "trips": trips, "trip_events": events}
    parts = []
    for name, df in tables.items():
        key = F.col(KEYS[name])
        parts.append(
            _summary(
                df.groupBy(key).agg(F.count(F.lit(1)).alias("n")),
                name,
                null_key=F.sum(F.when(key.isNull(), F.col("n"))),
                repeated_key=F.count_if(key.isNotNull() & (F.col("n") > 1)),
            )
        )
    rows = F.count(F.lit(1))
    parts.append(_summary(trip_reference_violations(trips, users, stations), "trips", missing_reference=rows))
    parts.append(_summary(event_reference_violations(events, trips), "trip_events", missing_reference=rows))
    for name in ("users", "stations", "trip_events"):
        parts.append(_summary(width_violations_of(tables[name], name).distinct(), name, too_long=rows))
    return reduce(DataFrame.unionByName, parts)
