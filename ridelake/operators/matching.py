"""Matching rows of two sequences by time or by likeness, without all pairs of a busy key.

Busy keys are cut into calendar days, and likeness is searched through shared keys,
so no task holds all trips of a station, all versions of a trip or all riders of a name.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.versions import distinct_events
from ridelake.sources.workspace import materialize


def version_in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, written_at: str) -> DataFrame:
    """Each row with ``version``: the last of its key's versions written until ``at``, as a struct, or null.

    Versions equal in ``key`` and ``written_at`` must be copies. A version written at
    the very time of the row counts. Rows with a null key or time get no version.

    Each day of a key is worked on by itself and begins with the version that the
    days before it left, which is found from one row for each day.
    """
    has_place = F.col(key).isNotNull() & F.col(at).isNotNull()
    row, version = F.struct(*rows.columns), F.struct(*versions.columns)
    asked = rows.where(has_place).select(F.col(key).alias("key"), F.col(at).alias("at"), row.alias("row"))
    written = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(written_at).alias("at"), version.alias("version")
    )
    moments = asked.unionByName(written, allowMissingColumns=True).withColumn("day", F.col("at").cast("date"))
    written_then = F.when(F.col("version").isNotNull(), F.col("at"))
    earlier_days = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left_over = (
        moments.groupBy("key", "day")
        .agg(F.max_by("version", written_then).alias("version"))
        .select("key", "day", F.last("version", ignorenulls=True).over(earlier_days).alias("version"))
        .where("version IS NOT NULL")
    )
    # Within a day: what earlier days left, then by time, versions before rows of the same time.
    so_far = (
        Window.partitionBy("key", "day")
        .orderBy(F.col("at").asc_nulls_first(), F.col("row").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        moments.unionByName(left_over, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(so_far))
        .where("row IS NOT NULL")
        .select("row.*", "version")
    )
    return found.unionByName(rows.where(~has_place), allowMissingColumns=True)


def event_trip_versions(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Every distinct event with the version of its trip that was on record when it arrived."""
    arrived = distinct_events(events).select("event_id", "trip_id", "received_at")
    found = version_in_force(arrived, trips, "trip_id", "received_at", "updated_at")
    recorded = ["updated_at", "user_id", "start_station", "end_station", "start_time", "end_time", "total_cost"]
    return found.select("event_id", "trip_id", "received_at", *[F.col("version")[c].alias(c) for c in recorded])


def vehicle_handovers(trips: DataFrame) -> DataFrame:
    """For every departure, the arrival whose vehicle it took: first in, first out at each station and day.

    ``trips`` are current trips; those that end before they start are left out. A
    departure that finds no vehicle of the day uses one parked there before.

    The vehicles waiting follow from running sums: arrivals minus departures, plus
    one for each departure that fell back on a parked vehicle, which are as many as
    that difference has ever fallen below zero. A departure served by the queue takes
    the arrival with its own number among such departures.
    """
    sound = trips.where(~F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False)))

    def moves(station: str, time: str, step: int) -> DataFrame:
        known = sound.where(F.col(station).isNotNull() & F.col(time).isNotNull())
        return known.select("trip_id", F.col(station).alias("station_id"), F.col(time).alias("at"), F.lit(step).alias("step"))

    both = moves("end_station", "end_time", 1).unionByName(moves("start_station", "start_time", -1))
    # Of moves at the same time, departures come first: they need an earlier arrival.
    order = Window.partitionBy("station_id", "day").orderBy("at", "step", "trip_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        both.withColumn("day", F.col("at").cast("date"))
        .withColumn("balance", F.sum("step").over(so_far))
        .withColumn("departures", F.count(F.when(F.col("step") == -1, 1)).over(so_far))
        .withColumn("parked", F.greatest(F.lit(0), -F.min("balance").over(so_far)))
        .withColumn("was_parked", F.col("parked") > F.lag("parked", 1, 0).over(order))
    )
    arrivals = numbered.where("step = 1").select(
        "station_id",
        "day",
        (F.col("balance") + F.col("departures")).alias("place"),
        F.col("trip_id").alias("from_trip"),
        F.col("at").alias("arrived_at"),
    )
    place = F.when(~F.col("was_parked"), F.col("departures") - F.col("parked"))
    departures = numbered.where("step = -1").select("station_id", "day", place.alias("place"), "trip_id", "at")
    return departures.join(arrivals, ["station_id", "day", "place"], "left").select(
        "trip_id", "station_id", F.col("at").alias("departed_at"), "from_trip", "arrived_at"
    )


# Parts that texts are cut into when those at most two edits apart are searched.
PARTS = 5


def _part_keys(longer_by: int = 0, moves: tuple[int, ...] = (0,)) -> list[Column]:
    """Keys that a text shares with a near one that is ``longer_by`` characters shorter.

    Two edits touch at most two of the shorter text's parts. For each two parts the
    others are looked up where they must then be: before both in the same place,
    after both moved by the whole difference in length, between them by one of ``moves``.
    With no difference and no moves, these are the keys under which a text is found.
    """
    size = F.length("text") - F.lit(longer_by)
    cuts = [F.floor(size * i / PARTS).cast("int") for i in range(PARTS + 1)]

    def parts(first: int, last: int, moved: int) -> Column:
        return F.substring("text", cuts[first] + F.lit(1 + moved), cuts[last] - cuts[first])

    keys = []
    for p, q in combinations(range(PARTS), 2):
        # Parts side by side have nothing between them; else each of the two has one edit.
        for moved in [m for m in moves if abs(longer_by - m) < 2] if q > p + 1 else [0]:
            kept = [parts(0, p, 0), parts(p + 1, q, moved), parts(q + 1, PARTS, longer_by)]
            keys.append(F.xxhash64(size, F.lit(p * PARTS + q), *kept))
    return keys


def similar_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pairs ``id, other_id, edits`` of rows whose texts are at most two edits apart, the lower id first.

    An edit inserts, deletes or replaces one character. Of a text cut into five parts
    two edits leave three as they were, so texts are joined on three parts each, by
    some sixty keys for a text of any length. Each distinct text is looked up once,
    however many rows have it. Null and empty texts are left out. Ids must be distinct.
    """
    members = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text != ''")
    texts = materialize(members.groupBy("text").agg(F.min("id").alias("name")))
    # Texts are small and their keys many: spread them before, and never broadcast the keys.
    spread = texts.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = [key for longer_by in range(3) for key in _part_keys(longer_by, (-1, 0, 1))]
    keys = spread.select("name", F.explode(F.array_distinct(F.array(*asked))).alias("key"))
    others = spread.select(F.col("name").alias("other"), F.explode(F.array(*_part_keys())).alias("key"))
    near = keys.join(others.hint("merge"), "key").where("name != other")
    near = near.select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")).distinct()
    named = texts.select(F.col("name").alias("other"), F.col("text").alias("other_text"))
    edits = F.levenshtein("text", "other_text", 2)
    linked = near.join(texts, "name").join(named, "other").withColumn("edits", edits).where("edits >= 0")
    same = texts.select("text", F.col("text").alias("other_text"), F.lit(0).alias("edits"))
    linked = linked.select("text", "other_text", "edits").unionByName(same)
    other_members = members.select(F.col("id").alias("other_id"), F.col("text").alias("other_text"))
    pairs = linked.join(members, "text").join(other_members, "other_text").where("edits > 0 OR id < other_id")
    return pairs.select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id"), "edits")


def duplicate_riders(users: DataFrame) -> DataFrame:
    """Pairs of riders whose names and birthdate, written as one text, are at most two edits apart."""
    names = [F.lower(F.trim(F.col(c))) for c in ("first_name", "surname")]
    text = F.concat(names[0], F.lit(" "), names[1], F.lit(" "), F.date_format("birthdate", "yyyy-MM-dd"))
    riders = users.where((names[0] != "") & (names[1] != "")).select("user_id", text.alias("text"))
    pairs = similar_texts(riders, "user_id", "text")
    return pairs.select(F.col("id").alias("user_id"), F.col("other_id").alias("other_user_id"), "edits")
