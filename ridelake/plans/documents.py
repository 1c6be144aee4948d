"""Document jobs: the trip document collection and documents built from flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import documents, reports
from ridelake.plans.inputs import CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE, TripTables, with_ctes
from ridelake.sources.schemas import conform
from ridelake.sources.tables import read_table, read_trip_docs, write_documents
from ridelake.sources.workspace import run_dir


def trip_docs_with_event(spark: SparkSession, base_dir: str, event_type: str = "ERROR") -> DataFrame:
    """Trip documents whose embedded events include one of ``event_type``."""
    return documents.trip_docs_with_event(TripTables(spark, base_dir).trip_docs(), event_type)


def unpack_trip_docs(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the trip documents as a trips table and an events table; returns the events.

    Each element of a document's array becomes a row with its ``position`` from 1
    and an ``event_id`` given when the table is written.
    """
    target = target or run_dir(spark, "unpacked_documents")
    docs = TripTables(spark, base_dir).trip_docs().withColumnRenamed("_id", "trip_id")
    docs.drop("events").write.parquet(f"{target}/trips")
    elements = docs.select("trip_id", F.posexplode("events").alias("place", "e"))
    events = elements.select(
        F.monotonically_increasing_id().alias("event_id"), "trip_id", (F.col("place") + 1).alias("position"), "e.*"
    )
    events.write.parquet(f"{target}/events")
    return spark.read.parquet(f"{target}/events")


def trip_docs_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a known rider and stations, with nested rider and station records."""
    t = TripTables(spark, base_dir)
    return documents.trip_docs_details(t.trip_docs(), t.users(), t.stations())


def trip_docs_user_stats_ms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user document counts and mean duration in minutes at millisecond precision."""
    return documents.trip_docs_user_stats(TripTables(spark, base_dir).trip_docs(), "millisecond")


def trip_docs_user_stats(spark: SparkSession, base_dir: str, show: int = 10) -> DataFrame:
    """Per-user document counts and mean duration in minutes from whole epoch seconds.

    Reads the collection under its declared nested schema and, when ``show`` is
    positive, prints the first ``show`` users by id as a preview.
    """
    docs = read_trip_docs(spark, TripTables(spark, base_dir).path("trip_docs"))
    stats = documents.trip_docs_user_stats(docs, "second")
    if show > 0:
        reports.first_user_stats(stats, show).show(show, truncate=False)
    return stats


def trip_docs_station_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station with the documents starting and ending there, 0 when idle."""
    t = TripTables(spark, base_dir)
    return reports.station_traffic(t.stations(), t.trip_docs())


def conform_trip_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as relational trips: ``_id`` renamed, columns ordered and typed, events dropped."""
    return conform(TripTables(spark, base_dir).trip_docs(), "trip")


def trip_docs_json_round_trip(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the documents as JSON lines and return them as read back under the declared schema."""
    target = target or run_dir(spark, "trip_docs_json")
    write_documents(TripTables(spark, base_dir).trip_docs(), target, format="json")
    return read_table(spark, target, "trip_docs", format="json")


def load_trip_documents(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build one document per current trip with its distinct events nested, store and return them.

    The collection at ``target`` is replaced; an empty input stores no document.
    """
    t = TripTables(spark, base_dir)
    target = target or run_dir(spark, "trip_documents")
    docs = documents.embed_events(t.current_trips(), t.trip_events())
    write_documents(docs, target, format="parquet")
    return read_table(spark, target, "trip_document")


def enriched_trip_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip details in document form, with the trip's distinct events nested."""
    t = TripTables(spark, base_dir)
    return documents.enriched_trip_documents(t.current_trips(), t.users(), t.stations(), t.trip_events())


# Reference SQL (DuckDB) for the document jobs above.

_DOC_STATS = """
SELECT user_id, count(*) AS num_trips, CAST(sum(d) AS DOUBLE) / (count(d) * {scale}) AS avg_duration_minutes
FROM (SELECT user_id, {amount} AS d FROM trip_docs)
GROUP BY user_id
"""


def _floor_seconds(ts: str) -> str:
    return f"((epoch_us({ts}) - ((epoch_us({ts}) % 1000000) + 1000000) % 1000000) // 1000000)"


TRIP_DOCS_WITH_EVENT_SQL = """
SELECT * FROM trip_docs WHERE len(list_filter(events, lambda e: e.event_type = 'ERROR')) > 0
"""

TRIP_DOCS_DETAILS_SQL = """
SELECT d._id AS trip_id, d.start_time, d.end_time, d.total_cost,
       {'first_name': u.first_name, 'surname': u.surname} AS "user",
       {'name': s1.name} AS start_station, {'name': s2.name} AS end_station
FROM trip_docs d
JOIN users u ON d.user_id = u.user_id
JOIN stations s1 ON d.start_station = s1.station_id
JOIN stations s2 ON d.end_station = s2.station_id
"""

TRIP_DOCS_USER_STATS_MS_SQL = _DOC_STATS.format(scale=60000, amount="(epoch_us(end_time) - epoch_us(start_time)) // 1000")

TRIP_DOCS_USER_STATS_SQL = _DOC_STATS.format(scale=60, amount=f"{_floor_seconds('end_time')} - {_floor_seconds('start_time')}")

TRIP_DOCS_STATION_TRAFFIC_SQL = """
SELECT s.station_id, s.name, coalesce(a.n, 0) AS trips_starting, coalesce(b.n, 0) AS trips_ending
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM trip_docs GROUP BY 1) a ON a.k = s.station_id
LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM trip_docs GROUP BY 1) b ON b.k = s.station_id
"""

CONFORM_TRIP_DOCS_SQL = """
SELECT _id AS trip_id, user_id, start_station, end_station, start_time, end_time, total_cost FROM trip_docs
"""

TRIP_DOCS_JSON_ROUND_TRIP_SQL = "SELECT * FROM trip_docs"

LOAD_TRIP_DOCUMENTS_SQL = with_ctes(CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE) + """
SELECT c.trip_id, c.user_id, c.start_station, c.end_station, c.start_time, c.end_time, c.total_cost,
       coalesce(ea.events, []) AS events
FROM cur c LEFT JOIN ea ON ea.trip_id = c.trip_id
"""

ENRICHED_TRIP_DOCUMENTS_SQL = with_ctes(CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE) + """
SELECT c.trip_id, c.start_time, c.end_time, c.total_cost,
       {'first_name': u.first_name, 'surname': u.surname} AS "user",
       {'name': s1.name} AS start_station, {'name': s2.name} AS end_station,
       coalesce(ea.events, []) AS events
FROM cur c
JOIN users u ON c.user_id = u.user_id
JOIN stations s1 ON c.start_station = s1.station_id
JOIN stations s2 ON c.end_station = s2.station_id
LEFT JOIN ea ON ea.trip_id = c.trip_id
"""
