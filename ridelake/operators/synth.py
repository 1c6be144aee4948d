"""Stand-in data generated on the executors at any size.

Every value is a function of ``(seed, field, row id)`` through a 64-bit hash,
so the same seed gives the same rows whatever the partitioning, and another
seed gives other values. Integer draws include both ends. Nothing is generated
on the driver: rows come from ``spark.range`` or from the tables being mirrored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.durations import duration_micros
from ridelake.sources.workspace import materialize

# The cities stations are placed in.
CITIES = [
    "Aldermoor", "Brackwell", "Cindale", "Dunmarsh", "Eastferry",
    "Fallowby", "Glenhurst", "Harrowick", "Inverley", "Juniper Bay",
    "Kestrel Hill", "Larkmouth", "Millbrook", "Northquay", "Oakensea",
    "Pinefield", "Quarrytown", "Rushford", "Silverstrand", "Thornley", "Westmere",
]

# Phrases an event of each type may carry.
EVENT_VALUES = {
    "GPS": ["parked outside any dock", "left the service area", "fix regained at a dock"],
    "ERROR": ["brake sensor silent", "unlock command refused"],
    "BATTERY": ["pack swapped at the depot", "cells too warm to charge"],
    "DELAY": ["held at a level crossing", "waiting for a free dock"],
}

# Event types and phrases of directly generated trip documents.
DOC_EVENT_TYPES = ["GPS", "BATTERY", "ERROR"]
DOC_EVENT_VALUES = ["left the service area", "cells too warm to charge", "brake sensor silent", "fix regained at a dock"]

# Invented name parts; names are built as combinations of these.
FIRST_NAMES = [
    "Ada", "Bruno", "Carla", "Dario", "Elena", "Fabio", "Giulia", "Hugo", "Irene", "Jonas",
    "Katia", "Luca", "Marta", "Nico", "Olga", "Paolo", "Rita", "Sergio", "Tina", "Ugo",
    "Vera", "Walter", "Xenia", "Yuri", "Zoe",
]
SURNAME_STEMS = ["Bel", "Cas", "Dor", "Fer", "Gal", "Lom", "Mar", "Nar", "Ros", "Sal", "Tor", "Ver"]
SURNAME_ENDS = ["ini", "etti", "oni", "ardi", "elli", "ucci", "ano", "esi"]
COUNTRIES = [
    "Italy", "France", "Spain", "Germany", "Portugal", "Austria", "Greece", "Poland",
    "Norway", "Sweden", "Ireland", "Brazil", "Argentina", "Canada", "Japan", "Kenya",
    "Morocco", "India", "Chile", "Egypt",
]
STREET_KINDS = ["Via", "Corso", "Piazza", "Viale", "Largo"]
STREET_NAMES = ["Roma", "Garibaldi", "Mazzini", "Verdi", "Dante", "Cavour", "Manzoni", "Marconi", "Volta", "Galilei"]

_YEAR_START = "2026-01-01 00:00:00"
_DOC_BASE = "2026-01-01 08:00:00"


def draw(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    """A uniform integer in ``[lo, hi]`` determined by seed, field name and row."""
    return F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(hi - lo + 1))


def pick(values: list[str], seed: int, field: str, row: Column) -> Column:
    """One of ``values`` chosen uniformly by seed, field and row."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, field, row, 1, len(values)).cast("int"))


def dense_index(df: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in ascending ``key`` order, without a single-partition step.

    Rows are range-partitioned and sorted on ``key``; each partition's row count
    gives it an offset (a table with one row per partition), and a row's index
    is its partition's offset plus its position inside the partition. The
    result is checkpointed so the numbering is computed once.
    """
    ordered = materialize(
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__pid", "__first", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        ordered.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + F.col("__mid") - F.col("__first"))
        .drop("__pid", "__mid", "__first", "__offset")
    )


def synth_users(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` riders with ids 0..n-1, invented names, an age of 18 to 70 on 2026-01-01, a country."""
    row = F.col("id")
    # Born 1955-01-02 is 70 on 2026-01-01, born 2008-01-01 is 18.
    oldest, youngest = date(1955, 1, 2), date(2008, 1, 1)
    span = (youngest - oldest).days
    oldest = F.to_date(F.lit(oldest.isoformat()))
    surname = F.concat(pick(SURNAME_STEMS, seed, "surname_stem", row), pick(SURNAME_ENDS, seed, "surname_end", row))
    return spark.range(n).select(
        row.alias("user_id"),
        pick(FIRST_NAMES, seed, "first_name", row).alias("first_name"),
        surname.alias("surname"),
        F.date_add(oldest, draw(seed, "birthdate", row, 0, span).cast("int")).cast("timestamp_ntz").alias("birthdate"),
        pick(COUNTRIES, seed, "country_origin", row).alias("country_origin"),
    )


def synth_stations(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` stations with ids 0..n-1, named ``<street> Station - <city>``, capacity 10 to 50."""
    row = F.col("id")
    city = pick(CITIES, seed, "city", row)
    street = F.concat_ws(" ", pick(STREET_KINDS, seed, "street_kind", row), pick(STREET_NAMES, seed, "street", row))
    return spark.range(n).select(
        row.alias("station_id"),
        F.concat(street, F.lit(" Station - "), city).alias("name"),
        city.alias("city"),
        draw(seed, "capacity", row, 10, 50).cast("int").alias("capacity"),
    )


def synth_trips(spark: SparkSession, n: int, users: DataFrame, stations: DataFrame, seed: int = 0) -> DataFrame:
    """``n`` trips with ids 0..n-1 referring uniformly to existing riders and stations.

    Start and end stations are drawn independently (round trips occur); starts
    lie in 2026, durations are 5 to 60 whole minutes, costs whole cents from
    1.00 to 10.00. Riders and stations are numbered densely and each trip joins
    to the drawn number, so no table is collected or broadcast.
    """
    riders = dense_index(users.select("user_id").distinct(), "user_id", "u_idx")
    places = dense_index(stations.select("station_id").distinct(), "station_id", "s_idx")
    n_users = riders.count()
    n_stations = places.count()
    row = F.col("id")
    start = F.timestamp_add("SECOND", draw(seed, "start", row, 0, 365 * 86400 - 1), F.lit(_YEAR_START).cast("timestamp_ntz"))
    base = spark.range(n).select(
        row.alias("trip_id"),
        draw(seed, "user", row, 0, max(n_users - 1, 0)).alias("u_idx"),
        draw(seed, "start_station", row, 0, max(n_stations - 1, 0)).alias("s0"),
        draw(seed, "end_station", row, 0, max(n_stations - 1, 0)).alias("s1"),
        start.alias("start_time"),
        draw(seed, "minutes", row, 5, 60).alias("minutes"),
        (draw(seed, "cents", row, 100, 1000).cast("double") / F.lit(100.0)).alias("total_cost"),
    )
    start_ids = places.select(F.col("s_idx").alias("s0"), F.col("station_id").alias("start_station"))
    end_ids = places.select(F.col("s_idx").alias("s1"), F.col("station_id").alias("end_station"))
    return (
        base.join(riders, "u_idx")
        .join(start_ids, "s0")
        .join(end_ids, "s1")
        .select(
            "trip_id",
            "user_id",
            "start_station",
            "end_station",
            "start_time",
            F.timestamp_add("MINUTE", F.col("minutes"), F.col("start_time")).alias("end_time"),
            "total_cost",
        )
    )


def synth_events(trips: DataFrame, per_trip: int = 2, seed: int = 0) -> DataFrame:
    """Exactly ``per_trip`` events per trip (none when 0), inside the trip's time span.

    ``event_id = trip_id * per_trip + k`` is distinct across trips. The type is
    one of four, the value one of that type's phrases; the time is drawn in
    ``[start_time, end_time]`` to the microsecond, and is null when the trip
    has no valid span.
    """
    if per_trip < 0:
        raise ValueError("per_trip must be at least 0")
    types = list(EVENT_VALUES)
    phrases = F.create_map(*[x for t in types for x in (F.lit(t), F.array(*[F.lit(v) for v in EVENT_VALUES[t]]))])
    exploded = trips.select("trip_id", "start_time", "end_time", F.posexplode(F.array_repeat(F.lit(0), per_trip)).alias("k", "_z"))
    row = F.col("trip_id") * F.lit(per_trip) + F.col("k")
    event_type = pick(types, seed, "event_type", row)
    values = F.element_at(phrases, event_type)
    span = duration_micros("start_time", "end_time")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("event_time"), row), span + F.lit(1))
    when_valid = F.when(span >= 0, F.timestamp_add("MICROSECOND", offset, F.col("start_time")))
    return exploded.select(
        row.alias("event_id"),
        "trip_id",
        event_type.alias("event_type"),
        when_valid.alias("event_time"),
        F.element_at(values, (F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.lit("event_value"), row), F.size(values))).cast("int")).alias(
            "event_value"
        ),
    )


def synth_trip_docs(spark: SparkSession, n: int, n_users: int, per_trip: int = 2, seed: int = 0) -> DataFrame:
    """``n`` nested trip documents, ids 0..n-1, with their own value domains.

    Riders 1..n_users, stations 1..50, starts on whole minutes from 2026-01-01
    08:00 up to 100,000 minutes later, durations 5 to 90 minutes, costs 2.00 to
    15.00, and exactly ``per_trip`` events each at 1 to 30 minutes after the start.
    """
    row = F.col("id")
    start = F.timestamp_add("MINUTE", draw(seed, "start", row, 0, 100_000), F.lit(_DOC_BASE).cast("timestamp_ntz"))

    def event(_x: Column, i: Column) -> Column:
        erow = row * F.lit(max(per_trip, 1)) + i.cast("long")
        return F.struct(
            pick(DOC_EVENT_TYPES, seed, "doc_event_type", erow).alias("event_type"),
            F.timestamp_add("MINUTE", draw(seed, "doc_event_minutes", erow, 1, 30), F.col("start_time")).alias("event_time"),
            pick(DOC_EVENT_VALUES, seed, "doc_event_value", erow).alias("event_value"),
        )

    base = spark.range(n).select(
        row,
        draw(seed, "doc_user", row, 1, max(n_users, 1)).alias("user_id"),
        draw(seed, "doc_start_station", row, 1, 50).alias("start_station"),
        draw(seed, "doc_end_station", row, 1, 50).alias("end_station"),
        start.alias("start_time"),
        draw(seed, "doc_minutes", row, 5, 90).alias("minutes"),
        (draw(seed, "doc_cents", row, 200, 1500).cast("double") / F.lit(100.0)).alias("total_cost"),
    )
    return base.select(
        F.col("id").alias("_id"),
        "user_id",
        "start_station",
        "end_station",
        "start_time",
        F.timestamp_add("MINUTE", F.col("minutes"), F.col("start_time")).alias("end_time"),
        "total_cost",
        F.transform(F.array_repeat(F.lit(0), per_trip), event).alias("events"),
    )
