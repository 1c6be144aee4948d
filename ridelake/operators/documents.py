"""Trip documents: trips with their events nested inside.

``embed_events`` builds the documents from the flat tables; the other functions
query documents that are already nested. Events are aggregated per trip before
the join to the trips, so a trip without events gets an empty array (joining
first would give it one all-null element), and only trips that can match are
given arrays at all when a filter allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.reports import TRIP_FIELDS, nest_trip_details, trip_details, trips_having_event, user_trip_stats

EVENT_FIELDS = ["event_type", "event_time", "event_value"]

EVENTS_TYPE = "array<struct<event_type:string,event_time:timestamp_ntz,event_value:string>>"


def empty_events():
    """An empty array typed like a document's ``events``."""
    return F.array().cast(EVENTS_TYPE)


def event_arrays(events: DataFrame) -> DataFrame:
    """``(trip_id, events)``: each trip's distinct events ordered by ``event_id``.

    Re-delivered copies are identical rows, so collecting a set of
    ``(event_id, fields)`` structs removes them inside the aggregation; the
    arrays are then sorted on the leading ``event_id`` and it is dropped.
    Events with a null ``trip_id`` are left out before grouping.
    """
    return (
        events.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.array_sort(F.collect_set(F.struct("event_id", *EVENT_FIELDS))).alias("__events"))
        .select(
            "trip_id",
            F.transform("__events", lambda e: F.struct(*[e[f].alias(f) for f in EVENT_FIELDS])).alias("events"),
        )
    )


def embed_events(trips: DataFrame, events: DataFrame) -> DataFrame:
    """One document per trip: its seven columns and ``events`` (``[]`` when none).

    Events whose trip id is null or unknown are dropped. Text is kept exactly.
    """
    return (
        trips.select(*TRIP_FIELDS)
        .join(event_arrays(events), "trip_id", "left")
        .select(*TRIP_FIELDS, F.coalesce("events", empty_events()).alias("events"))
    )


def has_event_of_type(events_col: str, event_type: str):
    """True when an array of event structs holds an element of exactly ``event_type``.

    Reads only the ``event_type`` field of the array; null or empty arrays and
    null types never match.
    """
    return F.coalesce(F.array_contains(F.col(f"{events_col}.event_type"), F.lit(event_type)), F.lit(False))


def trip_docs_with_event(docs: DataFrame, event_type: str = "ERROR", events_col: str = "events") -> DataFrame:
    """Documents whose embedded events include one of ``event_type``, returned whole."""
    return docs.where(has_event_of_type(events_col, event_type))


def trips_with_event_lookup(trips: DataFrame, events: DataFrame, event_type: str = "ERROR") -> DataFrame:
    """Attach each trip's events from the events table, keep trips having ``event_type``.

    Kept trips carry all their events, matching or not. Arrays are built only
    for trips that have at least one matching event (a semi join first), which
    selects the same trips as building every array and filtering after.
    """
    hits = trips_having_event(events, event_type)
    candidates = trips.select(*TRIP_FIELDS).join(hits, "trip_id", "left_semi")
    relevant = events.join(hits, "trip_id", "left_semi")
    return embed_events(candidates, relevant)


def trip_docs_details(docs: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """Documents with a known rider and stations, with nested rider and station records."""
    riders = users.select("user_id", "first_name", "surname")
    start = stations.select(F.col("station_id").alias("start_station"), F.col("name").alias("start_station_name"))
    end = stations.select(F.col("station_id").alias("end_station"), F.col("name").alias("end_station_name"))
    flat = (
        docs.select("_id", "user_id", "start_station", "end_station", "start_time", "end_time", "total_cost")
        .join(riders, "user_id")
        .join(start, "start_station")
        .join(end, "end_station")
    )
    return nest_trip_details(flat, key="_id")


def trip_docs_user_stats(docs: DataFrame, precision: str = "second") -> DataFrame:
    """Per-user document counts and mean durations in minutes (see ``user_trip_stats``)."""
    return user_trip_stats(docs.select("user_id", "start_time", "end_time"), precision)


def enriched_trip_documents(trips: DataFrame, users: DataFrame, stations: DataFrame, events: DataFrame) -> DataFrame:
    """Trip details in document form plus each trip's events (``[]`` when none)."""
    details = trip_details(trips, users, stations)
    nested = nest_trip_details(details)
    return (
        nested.join(event_arrays(events), "trip_id", "left")
        .withColumn("events", F.coalesce("events", empty_events()))
    )

