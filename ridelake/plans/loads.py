"""Load and layout jobs: typed relational tables, CSV exports, clustered tables, merges."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.versions import current_trips, distinct_events
from ridelake.operators import reports
from ridelake.operators.admission import REASON, classify_rows, rejected_rows
from ridelake.plans.documents import load_trip_documents
from ridelake.plans.graph import load_property_graph
from ridelake.plans.inputs import CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, GRAPH_TRIPS_CTE, TripTables, with_ctes
from ridelake.sources.graphs import read_graph
from ridelake.sources.merge import create_keyed_table, read_keyed_table, upsert
from ridelake.sources.schemas import KEYS, RUN_TIMINGS, TRIPS
from ridelake.sources.tables import read_csv, read_table, write_clustered, write_csv, write_table
from ridelake.sources.workspace import materialize, run_dir

# Relational entity written for each raw table; the feeds' version stamps are not stored.
RELATIONAL = {"users": "users", "stations": "stations", "trips": "trip", "trip_events": "trip_event"}


def load_relational_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load users, stations, trips and events into four typed tables, parents first.

    Rejected rows (null key, not the kept version or copy, text over its width,
    a reference to no loaded parent) go to ``quarantine/table_name=<table>``
    with their key and reason. Every table is replaced, so a rerun after a stop
    leaves the same tables. Returns ``(table_name, rows_read, rows_loaded,
    rows_rejected)``, computed from the stored tables.
    """
    t = TripTables(spark, base_dir)
    target = target or run_dir(spark, "relational")
    loaded: dict[str, DataFrame] = {}
    raw: dict[str, DataFrame] = {}
    parents_of = {
        "users": {},
        "stations": {},
        "trips": {"user_id": "users", "start_station": "stations", "end_station": "stations"},
        "trip_events": {"trip_id": "trips"},
    }
    order_of = {"trips": "updated_at"}
    for name in ["users", "stations", "trips", "trip_events"]:
        raw[name] = t.read(name)
        parents = {col: loaded[p].select(KEYS[p]) for col, p in parents_of[name].items()}
        rows = materialize(classify_rows(raw[name], name, order_of.get(name), parents))
        write_table(rows.where(F.col(REASON).isNull()), f"{target}/{name}", RELATIONAL[name])
        rejected_rows(rows, name).write.mode("overwrite").parquet(f"{target}/quarantine/table_name={name}")
        loaded[name] = read_table(spark, f"{target}/{name}", RELATIONAL[name])
    counts = [
        raw[name]
        .select(F.lit(1).alias("r"), F.lit(0).alias("l"))
        .unionByName(loaded[name].select(F.lit(0).alias("r"), F.lit(1).alias("l")))
        .agg(F.sum("r").cast("long").alias("rows_read"), F.sum("l").cast("long").alias("rows_loaded"))
        .select(F.lit(name).alias("table_name"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))
        for name in raw
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_loaded"))


def reconcile_trip_stores(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the relational, document and graph stores and list the current trips they don't hold alike.

    Returns ``(trip_id, in_tables, in_graph, table_events, document_events)``, from
    what each store holds when read back. Every current trip has a document.
    """
    target = target or run_dir(spark, "trip_stores")
    load_relational_tables(spark, base_dir, f"{target}/tables")
    # Documents and graph both start from the current trips. Spark reads them from here
    # instead of picking them again; on disk they take no memory from the loads.
    current = TripTables(spark, base_dir).current_trips().persist(StorageLevel.DISK_ONLY)
    try:
        load_trip_documents(spark, base_dir, f"{target}/documents")
        load_property_graph(spark, base_dir, f"{target}/graph")
    finally:
        current.unpersist()
    return reports.reconcile_trip_stores(
        read_table(spark, f"{target}/tables/trips", "trip"),
        read_table(spark, f"{target}/tables/trip_events", "trip_event"),
        read_table(spark, f"{target}/documents", "trip_document"),
        read_graph(spark, f"{target}/graph").trips,
    )


def trips_csv_round_trip(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export current trips to CSV with a header and return them as read back under the declared schema."""
    target = target or run_dir(spark, "trips_csv")
    write_csv(TripTables(spark, base_dir).current_trips(), target)
    return read_csv(spark, target, TRIPS, line_breaks=False)


def cluster_trips_by_user(spark: SparkSession, base_dir: str, target: str | None = None, buckets: int = 64) -> DataFrame:
    """Store current trips bucketed by ``user_id`` and sorted by ``user_id, start_station``.

    Per-user lookups read one bucket and per-user aggregations or joins on
    ``user_id`` need no shuffle. Returns the stored table.
    """
    target = target or run_dir(spark, "trips_by_user")
    table = f"trips_by_user_{uuid.uuid4().hex[:12]}"
    return write_clustered(
        TripTables(spark, base_dir).current_trips(),
        table,
        target,
        bucket_by=["user_id"],
        num_buckets=buckets,
        sort_by=["user_id", "start_station"],
    )


def cluster_events_by_type(spark: SparkSession, base_dir: str, target: str | None = None, buckets: int = 16) -> DataFrame:
    """Store distinct events in folders per event type, bucketed and sorted by ``trip_id``.

    The folder column ``event_type_key`` is the type behind a ``t=`` prefix, so
    an empty type and a null type keep separate folders. The returned
    ``event_type`` is read from it, so a filter on the type opens its folder only.
    """
    target = target or run_dir(spark, "events_by_type")
    table = f"events_by_type_{uuid.uuid4().hex[:12]}"
    events = distinct_events(TripTables(spark, base_dir).trip_events()).withColumn(
        "event_type_key", F.concat(F.lit("t="), F.col("event_type"))
    )
    stored = write_clustered(
        events,
        table,
        target,
        partition_by=["event_type_key"],
        bucket_by=["trip_id"],
        num_buckets=buckets,
        sort_by=["trip_id"],
    )
    event_type = F.substring("event_type_key", 3, 2**31 - 1).alias("event_type")
    return stored.select("event_id", "trip_id", event_type, "event_time", "event_value", "received_at")


def events_of_type(stored: DataFrame, event_type: str) -> DataFrame:
    """Rows of an event table stored by ``cluster_events_by_type`` with one exact type."""
    return stored.where((F.col("event_type_key") == F.lit("t=" + event_type)) & (F.col("event_type") == F.lit(event_type)))


# Trips written at or after this time form the batch merged into the stored table.
MERGE_CUTOFF = "2026-07-01 00:00:00"


def merge_trip_versions(
    spark: SparkSession, base_dir: str, target: str | None = None, cutoff: str = MERGE_CUTOFF, buckets: int = 64
) -> DataFrame:
    """Upsert the trip versions written from ``cutoff`` on into a table of earlier current trips.

    The stored table starts as the current trips among rows written before
    ``cutoff``; the batch of later rows is merged so that a stored row is only
    replaced by a newer version. ``target``, if given, must not hold a table yet.
    Returns the stored table after the merge.
    """
    target = target or run_dir(spark, "current_trips")
    trips = TripTables(spark, base_dir).trips()
    at = F.lit(cutoff).cast("timestamp_ntz")
    create_keyed_table(current_trips(trips.where(F.col("updated_at") < at)), target, "trip_id", buckets)
    upsert(spark, target, trips.where(F.col("updated_at") >= at), "trip_id", "updated_at", buckets)
    return read_keyed_table(spark, target, TRIPS, "trip_id", "updated_at")


def compare_store_timings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge relational and document timings run by run, through CSV files with headers.

    Writes each store's distinct timing rows as CSV, reads them back, joins the
    two stores on sweep, run and configuration, and writes the merged rows as
    CSV. Returns the merged rows as read back.
    """
    target = target or run_dir(spark, "store_timings")
    timings = TripTables(spark, base_dir).run_timings().distinct()
    for store in ("relational", "document"):
        write_csv(timings.where(F.col("store") == F.lit(store)), f"{target}/timings/{store}")
    side = {store: read_csv(spark, f"{target}/timings/{store}", RUN_TIMINGS, line_breaks=False) for store in ("relational", "document")}
    merged = reports.compare_store_timings(side["relational"].unionByName(side["document"]))
    write_csv(merged, f"{target}/merged")
    return read_csv(spark, f"{target}/merged", merged.schema, line_breaks=False)


# Reference SQL (DuckDB) for the load jobs above.

_CUR = with_ctes(CURRENT_TRIPS_CTE)

TRIPS_CSV_ROUND_TRIP_SQL = _CUR + "SELECT * FROM cur"

CLUSTER_TRIPS_BY_USER_SQL = _CUR + "SELECT * FROM cur"

MERGE_TRIP_VERSIONS_SQL = _CUR + "SELECT * FROM cur"

CLUSTER_EVENTS_BY_TYPE_SQL = "SELECT DISTINCT ON (event_id) * FROM trip_events"

COMPARE_STORE_TIMINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_timings)
SELECT r.sweep, r.run, r.users, r.trips, r.events_per_trip,
       r.q1_time AS q1_time_relational, r.q2_time AS q2_time_relational,
       r.q3_time AS q3_time_relational, r.q4_time AS q4_time_relational,
       m.q1_time AS q1_time_document, m.q2_time AS q2_time_document,
       m.q3_time AS q3_time_document, m.q4_time AS q4_time_document
FROM d r JOIN d m
  ON r.sweep = m.sweep AND r.run = m.run AND r.users = m.users AND r.trips = m.trips
 AND r.events_per_trip = m.events_per_trip
WHERE r.store = 'relational' AND m.store = 'document'
"""

# The rows that the relational tables accept: users u, stations s, trips t and events e.
_ACCEPTED = """
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS rn FROM users)
  WHERE rn = 1 AND user_id IS NOT NULL
    AND coalesce(length(first_name) <= 50, true) AND coalesce(length(surname) <= 50, true)
    AND coalesce(length(country_origin) <= 100, true)
), s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id) AS rn FROM stations)
  WHERE rn = 1 AND station_id IS NOT NULL
    AND coalesce(length(name) <= 100, true) AND coalesce(length(city) <= 50, true)
), t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) AS rn FROM trips)
  WHERE rn = 1 AND trip_id IS NOT NULL
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM u))
    AND (start_station IS NULL OR start_station IN (SELECT station_id FROM s))
    AND (end_station IS NULL OR end_station IN (SELECT station_id FROM s))
), e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM trip_events)
  WHERE rn = 1 AND event_id IS NOT NULL
    AND coalesce(length(event_type) <= 100, true) AND coalesce(length(event_value) <= 100, true)
    AND (trip_id IS NULL OR trip_id IN (SELECT trip_id FROM t))
)
"""

LOAD_RELATIONAL_TABLES_SQL = _ACCEPTED + """
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected FROM (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, (SELECT count(*) FROM u) AS rows_loaded
  UNION ALL SELECT 'stations', (SELECT count(*) FROM stations), (SELECT count(*) FROM s)
  UNION ALL SELECT 'trips', (SELECT count(*) FROM trips), (SELECT count(*) FROM t)
  UNION ALL SELECT 'trip_events', (SELECT count(*) FROM trip_events), (SELECT count(*) FROM e)
)
"""

RECONCILE_TRIP_STORES_SQL = _ACCEPTED.rstrip() + f""",
{CURRENT_TRIPS_CTE},
{GRAPH_TRIPS_CTE},
{DISTINCT_EVENTS_CTE},
stores AS (
  SELECT cur.trip_id, t.trip_id IS NOT NULL AS in_tables, gt.trip_id IS NOT NULL AS in_graph,
         coalesce(a.n, 0) AS table_events, coalesce(d.n, 0) AS document_events
  FROM cur LEFT JOIN t ON t.trip_id = cur.trip_id LEFT JOIN gt ON gt.trip_id = cur.trip_id
  LEFT JOIN (SELECT trip_id, count(*) AS n FROM e GROUP BY 1) a ON a.trip_id = cur.trip_id
  LEFT JOIN (SELECT trip_id, count(*) AS n FROM ev GROUP BY 1) d ON d.trip_id = cur.trip_id
)
SELECT * FROM stores WHERE NOT in_tables OR NOT in_graph OR table_events <> document_events
"""
