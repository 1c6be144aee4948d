"""Declared schemas of the trip entities, their keys and declared string widths.

Every reader in this package passes one of these schemas to Spark, so no job
depends on schema inference and an empty folder still reads as a typed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_value", T.StringType()),
    ]
)
EVENTS = T.ArrayType(EVENT)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("birthdate", T.TimestampNTZType()),
        T.StructField("country_origin", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

TRIP_COLUMNS = [
    T.StructField("trip_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("start_station", T.LongType()),
    T.StructField("end_station", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("total_cost", T.DoubleType()),
]

# A trip as the relational store keeps it (no version column).
TRIP = T.StructType(TRIP_COLUMNS)

# A row of the trip change feed: a trip version stamped with its write time.
TRIPS = T.StructType(TRIP_COLUMNS + [T.StructField("updated_at", T.TimestampNTZType())])

EVENT_COLUMNS = [
    T.StructField("event_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_value", T.StringType()),
]

# An event as the relational store keeps it.
TRIP_EVENT = T.StructType(EVENT_COLUMNS)

# A row of the raw event feed, stamped with its arrival at the collector.
TRIP_EVENTS = T.StructType(EVENT_COLUMNS + [T.StructField("received_at", T.TimestampNTZType())])

# A trip document of the document collection, events nested inside.
TRIP_DOCS = T.StructType(
    [T.StructField("_id", T.LongType())]
    + TRIP_COLUMNS[1:]
    + [T.StructField("events", EVENTS)]
)

# A trip document keyed like a relational trip.
TRIP_DOCUMENT = T.StructType(TRIP_COLUMNS + [T.StructField("events", EVENTS)])

RUN_TIMINGS = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("sweep", T.IntegerType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("users", T.IntegerType()),
        T.StructField("trips", T.IntegerType()),
        T.StructField("events_per_trip", T.IntegerType()),
        T.StructField("q1_time", T.DoubleType()),
        T.StructField("q2_time", T.DoubleType()),
        T.StructField("q3_time", T.DoubleType()),
        T.StructField("q4_time", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "stations": STATIONS,
    "trips": TRIPS,
    "trip": TRIP,
    "trip_events": TRIP_EVENTS,
    "trip_event": TRIP_EVENT,
    "trip_docs": TRIP_DOCS,
    "trip_document": TRIP_DOCUMENT,
    "run_timings": RUN_TIMINGS,
}

# Primary key of each entity.
KEYS = {
    "users": "user_id",
    "stations": "station_id",
    "trips": "trip_id",
    "trip": "trip_id",
    "trip_events": "event_id",
    "trip_event": "event_id",
    "trip_docs": "_id",
    "trip_document": "trip_id",
}

# Declared widths of the relational store's text columns, in characters.
WIDTHS: dict[str, dict[str, int]] = {
    "users": {"first_name": 50, "surname": 50, "country_origin": 100},
    "stations": {"name": 100, "city": 50},
    "trip_events": {"event_type": 100, "event_value": 100},
}

# Foreign keys: child entity -> list of (column, parent entity).
REFERENCES: dict[str, list[tuple[str, str]]] = {
    "trips": [("user_id", "users"), ("start_station", "stations"), ("end_station", "stations")],
    "trip_events": [("trip_id", "trips")],
}

# Field names used by other representations of the same entities.
ALIASES = {
    "_id": "trip_id",
    "start_station_id": "start_station",
    "end_station_id": "end_station",
}


def conform(df: DataFrame, entity: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename, order and type raw fields into an entity's schema.

    Fields named as in the document collection or the generated records (``_id``,
    ``start_station_id`` ...) are renamed to the relational names; columns the
    entity does not have are dropped and missing ones come out null. No row is
    filtered and no value is changed beyond its cast.
    """
    schema = SCHEMAS[entity]
    names = dict(ALIASES if aliases is None else aliases)
    present = {names.get(c, c): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name)
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
