"""Aggregates over *current* trips, maintained from the trip change feed.

A newer version of a trip must take back what the older one added. Each
micro-batch is first reduced to the newest version of every trip in it with a
plain aggregation (``max_by`` on the version), which Spark reduces map-side
before shuffling, so repeated copies of one trip never gather in one task.
What earlier batches brought is kept once, in a stored table and not in
streaming state as well. For the trips of its batch the sink then:

1. reads the stored rows of those trips (a table bucketed by ``trip_id``) and
   keeps, per trip, the current fields, the previous fields and the batch that
   made the change;
2. turns every changed trip into signed rows (``-1`` for the replaced version,
   ``+1`` for the new one) and sums them per group key;
3. adds the sums to a table of per-group totals, marking each row with the
   batch that updated it.

Both tables record the batch id on the rows it changed, so when Spark replays
a micro-batch after a failure the sink recognises its own earlier writes: the
previous version is read from the stored ``prev`` fields and totals already
marked with the batch are left alone. Nothing runs in Python inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.durations import duration_millis, epoch_micros
from ridelake.sources.merge import buckets_of, read_keyed_table, upsert
from ridelake.sources.workspace import materialize

# Fields of a trip version that the totals use.
FIELDS = ["user_id", "start_station", "duration_ms"]

_STORED = T.StructType(
    [T.StructField("trip_id", T.LongType()), T.StructField("version", T.LongType())]
    + [T.StructField(f, T.LongType()) for f in FIELDS]
    + [T.StructField("prev_present", T.BooleanType()), T.StructField("prev_version", T.LongType())]
    + [T.StructField(f"prev_{f}", T.LongType()) for f in FIELDS]
    + [T.StructField("applied_batch", T.LongType())]
)


def current_versions(feed: DataFrame) -> DataFrame:
    """Newest version per trip: ``trip_id, version, user_id, start_station, duration_ms``."""
    versions = feed.where(F.col("trip_id").isNotNull()).select(
        "trip_id",
        epoch_micros("updated_at").alias("version"),
        "user_id",
        "start_station",
        duration_millis("start_time", "end_time").alias("duration_ms"),
    )
    # One max_by per field keeps fixed-width buffers, so Spark can hash-aggregate;
    # versions of a trip differ in updated_at, and copies are identical.
    return versions.groupBy("trip_id").agg(
        F.max("version").alias("version"), *[F.max_by(f, "version").alias(f) for f in FIELDS]
    )


def _signed_changes(spark: SparkSession, touched: DataFrame, batch_id: int, trips_path: str, buckets: int) -> DataFrame:
    """Record the touched trips' versions and return their signed changes."""
    hit = buckets_of(touched, "trip_id", buckets)
    stored = read_keyed_table(spark, trips_path, _STORED, "trip_id", None, hit)
    o = stored.select([F.col(c).alias(f"o_{c}") for c in _STORED.fieldNames()])
    j = touched.join(o, touched["trip_id"] == o["o_trip_id"], "left")
    replay = F.coalesce(F.col("o_applied_batch") == F.lit(batch_id), F.lit(False))
    old_present = F.when(replay, F.col("o_prev_present")).otherwise(F.col("o_version").isNotNull())
    old_version = F.when(replay, F.col("o_prev_version")).otherwise(F.col("o_version"))
    olds = {f: F.when(replay, F.col(f"o_prev_{f}")).otherwise(F.col(f"o_{f}")) for f in FIELDS}
    changed = replay | ~old_present | (F.col("version") > old_version)
    # Materialized before newer rows join the stored ones it was read from.
    rows = materialize(
        j.where(changed).select(
            "trip_id",
            "version",
            *FIELDS,
            old_present.alias("prev_present"),
            old_version.alias("prev_version"),
            *[olds[f].alias(f"prev_{f}") for f in FIELDS],
            F.lit(batch_id).cast("long").alias("applied_batch"),
        )
    )
    upsert(spark, trips_path, rows, "trip_id", None, buckets)
    plus = rows.select(F.lit(1).alias("sign"), *FIELDS)
    minus = rows.where("prev_present").select(F.lit(-1).alias("sign"), *[F.col(f"prev_{f}").alias(f) for f in FIELDS])
    return plus.unionByName(minus)


def _apply_totals(
    spark: SparkSession, deltas: DataFrame, key: str, measures: list[str], batch_id: int, totals_path: str, buckets: int
) -> None:
    """Add per-key deltas to the stored totals once per batch."""
    deltas = materialize(deltas)
    hit = buckets_of(deltas, key, buckets)
    if not hit:
        return
    schema = T.StructType([T.StructField(c, T.LongType()) for c in (key, *measures, "applied_batch")])
    stored = read_keyed_table(spark, totals_path, schema, key, None, hit)
    o = stored.select(F.col(key).alias("__k"), *[F.col(m).alias(f"o_{m}") for m in measures], F.col("applied_batch").alias("o_b"))
    j = deltas.join(o, deltas[key].eqNullSafe(F.col("__k")), "left")
    done = F.coalesce(F.col("o_b") == F.lit(batch_id), F.lit(False))
    merged = j.select(
        key,
        *[
            F.when(done, F.col(f"o_{m}")).otherwise(F.coalesce(F.col(f"o_{m}"), F.lit(0)) + F.col(f"d_{m}")).alias(m)
            for m in measures
        ],
        F.lit(batch_id).cast("long").alias("applied_batch"),
    )
    upsert(spark, totals_path, merged, key, None, buckets)


def totals_sink(
    target: str,
    key: str,
    measures: dict[str, Callable[[], Column]],
    where: Callable[[], Column] | None = None,
    buckets: int = 64,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for the trip change feed, keeping per-``key`` totals over current trips.

    ``measures`` maps a total's name to a column of a trip version whose values
    are summed (weighted by the change's sign); ``where`` (optional) limits
    which versions count. Stored under ``<target>/trips`` (current and previous
    versions) and ``<target>/totals``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is checkpointed first: the steps below plan several queries on it.
        touched = materialize(current_versions(batch))
        changes = _signed_changes(spark, touched, batch_id, f"{target}/trips", buckets)
        if where is not None:
            changes = changes.where(where())
        deltas = changes.groupBy(key).agg(
            *[F.sum(F.col("sign") * make()).cast("long").alias(f"d_{name}") for name, make in measures.items()]
        )
        _apply_totals(spark, deltas, key, list(measures), batch_id, f"{target}/totals", buckets)

    return sink
