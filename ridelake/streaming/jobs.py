"""Structured Streaming jobs over the trip change feed and the event feed.

Every job reads its feed as a stream, keeps exact results with Spark's
checkpointed streaming state, and writes them to Parquet tables in one target
folder (``<target>/checkpoint`` holds the query's progress and state). Writes
from a micro-batch are idempotent (per-batch partitions or keyed upserts), so a
batch Spark replays after a failure changes nothing twice. Calling a job again
with the same ``target`` resumes from the checkpoint; the job runs until the
feed's available files are processed (``availableNow``) and returns the final
table.

Exact de-duplication "however late" keeps one state entry per key for good;
on a cluster, use the RocksDB state store (``prefer_rocksdb_state``) so that
state lives on executor disks rather than in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ridelake.functions.durations import epoch_micros
from ridelake.operators.documents import embed_events
from ridelake.plans.inputs import CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE, TripTables, with_ctes
from ridelake.sources.merge import buckets_of, read_keyed_table, read_or_empty, upsert
from ridelake.sources.schemas import EVENT_COLUMNS, TRIP_DOCUMENT, TRIP_EVENTS, TRIPS, WIDTHS
from ridelake.sources.workspace import run_dir, shared_dir
from ridelake.streaming.changelog import totals_sink
from ridelake.streaming.feeds import event_feed, trip_feed

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# The latest arrival in the trip feed and in the event feed.
_LATEST = T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("updated_at", "received_at")])


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names another provider."""
    current = spark.conf.get(_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, ROCKSDB)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything the source has now, then stop (re-raises a query failure)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _persisted(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch sink on a persisted batch, so several writes share one computation."""

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return wrapped


def _keyed_sink(path: str, key: str | list[str], order_by: str | None = None, buckets: int = 64) -> Callable:
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, path, batch, key, order_by, buckets)

    return _persisted(sink)


def _wall_clock(time: datetime) -> Column:
    """A zone-free time as a literal."""
    return F.lit(str(time)).cast("timestamp_ntz")


def _setup(spark: SparkSession, job: str, target: str | None) -> str:
    shared_dir(spark)
    prefer_rocksdb_state(spark)
    return target or run_dir(spark, job)


def _too_long(widths: dict[str, int]):
    checks = [F.coalesce(F.length(c) > w, F.lit(False)) for c, w in widths.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def load_trip_events_stream(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the event feed into a typed events table, once per ``event_id``.

    Re-deliveries are dropped by streaming de-duplication on ``event_id``;
    events with text over its declared width go to ``<target>/quarantine``.
    Each micro-batch writes its own ``batch_id`` partition, replaced if the
    batch is replayed. Returns the events table without the batch column.
    """
    target = _setup(spark, "events_stream", target)
    feed = event_feed(spark, TripTables(spark, base_dir).path("trip_events"), max_files_per_trigger)
    flagged = feed.dropDuplicates(["event_id"]).withColumn("__long", _too_long(WIDTHS["trip_events"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id))
        for part, rows in (("events", stamped.where(~F.col("__long"))), ("quarantine", stamped.where(F.col("__long")))):
            (
                rows.drop("__long")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{target}/{part}")
            )

    run_available(flagged.writeStream.foreachBatch(_persisted(sink)), f"{target}/checkpoint")
    stamped = T.StructType(TRIP_EVENTS.fields + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, f"{target}/events", stamped).drop("batch_id").select(
        *TRIP_EVENTS.fieldNames()
    )


def stream_event_type_counts(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct events per event type (null and empty are separate types)."""
    target = _setup(spark, "event_type_counts", target)
    feed = event_feed(spark, TripTables(spark, base_dir).path("trip_events"), max_files_per_trigger)
    counts = feed.dropDuplicates(["event_id"]).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_keyed_sink(f"{target}/counts", "event_type", buckets=8))
    run_available(writer, f"{target}/checkpoint")
    schema = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType())])
    return read_keyed_table(spark, f"{target}/counts", schema, "event_type")


def stream_error_trips(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trips reporting ``ERROR`` events (exact type) and their number of distinct such events."""
    target = _setup(spark, "error_trips", target)
    feed = event_feed(spark, TripTables(spark, base_dir).path("trip_events"), max_files_per_trigger)
    errors = (
        feed.where((F.col("event_type") == F.lit("ERROR")) & F.col("trip_id").isNotNull())
        .select("event_id", "trip_id")
        .dropDuplicates(["event_id"])
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("error_events"))
    )
    writer = errors.writeStream.outputMode("update").foreachBatch(_keyed_sink(f"{target}/errors", "trip_id"))
    run_available(writer, f"{target}/checkpoint")
    schema = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("error_events", T.LongType())])
    return read_keyed_table(spark, f"{target}/errors", schema, "trip_id")


def stream_trip_upsert(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a table of current trips from the change feed; an older version never replaces a newer one."""
    target = _setup(spark, "trip_upsert", target)
    feed = trip_feed(spark, TripTables(spark, base_dir).path("trips"), max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(_keyed_sink(f"{target}/trips", "trip_id", "updated_at"))
    run_available(writer, f"{target}/checkpoint")
    return read_keyed_table(spark, f"{target}/trips", TRIPS, "trip_id", "updated_at")


def stream_station_departures(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Departures of current trips per start station, moved when a newer version moves a trip."""
    target = _setup(spark, "station_departures", target)
    feed = trip_feed(spark, TripTables(spark, base_dir).path("trips"), max_files_per_trigger)
    sink = totals_sink(
        target,
        "start_station",
        {"departures": lambda: F.lit(1)},
        where=lambda: F.col("start_station").isNotNull(),
    )
    run_available(feed.writeStream.foreachBatch(sink), f"{target}/checkpoint")
    schema = T.StructType([T.StructField("start_station", T.LongType()), T.StructField("departures", T.LongType())])
    stored = read_keyed_table(spark, f"{target}/totals", schema, "start_station")
    return stored.where(F.col("departures") > 0).select(F.col("start_station").alias("station_id"), "departures")


def stream_user_stats(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-rider current trips and mean duration (whole milliseconds) maintained from the change feed."""
    target = _setup(spark, "user_stats", target)
    feed = trip_feed(spark, TripTables(spark, base_dir).path("trips"), max_files_per_trigger)
    sink = totals_sink(
        target,
        "user_id",
        {
            "num_trips": lambda: F.lit(1),
            "total_ms": lambda: F.coalesce(F.col("duration_ms"), F.lit(0)),
            "timed": lambda: F.when(F.col("duration_ms").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        },
    )
    run_available(feed.writeStream.foreachBatch(sink), f"{target}/checkpoint")
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "num_trips", "total_ms", "timed")])
    stored = read_keyed_table(spark, f"{target}/totals", schema, "user_id")
    mean = F.when(F.col("timed") > 0, F.col("total_ms").cast("double") / (F.col("timed") * 60000).cast("double"))
    return stored.where(F.col("num_trips") > 0).select("user_id", "num_trips", mean.alias("avg_duration_minutes"))


def stream_embed_events(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Maintain trip documents with nested events from the trip and event feeds.

    Both feeds are read as one stream. Each micro-batch upserts trip versions
    (newest wins) and distinct events into tables bucketed by ``trip_id``, then
    rebuilds the documents of the trips it touched from those two tables and
    upserts them. An event arriving before its trip is attached when the trip
    arrives; events of trips that never arrive stay out of the documents.
    """
    target = _setup(spark, "embedded_documents", target)
    t = TripTables(spark, base_dir)
    trips = trip_feed(spark, t.path("trips"), max_files_per_trigger).withColumn("kind", F.lit("trip"))
    events = (
        event_feed(spark, t.path("trip_events"), max_files_per_trigger)
        .drop("received_at")
        .withColumn("kind", F.lit("event"))
    )
    both = trips.unionByName(events, allowMissingColumns=True)
    trip_cols = TRIPS.fieldNames()
    event_cols = [f.name for f in EVENT_COLUMNS]
    paths = {k: f"{target}/{k}" for k in ("trips", "events", "documents")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_trips = batch.where(F.col("kind") == "trip").select(*trip_cols)
        new_events = batch.where((F.col("kind") == "event") & F.col("trip_id").isNotNull()).select(*event_cols)
        upsert(s, paths["trips"], new_trips, "trip_id", "updated_at", buckets)
        upsert(s, paths["events"], new_events, "event_id", None, buckets, bucket_key="trip_id")
        # Kept, as the buckets and both joins need them; a null id matches nothing.
        touched_ids = batch.where(F.col("trip_id").isNotNull()).select("trip_id").distinct().persist()
        try:
            hit = buckets_of(touched_ids, "trip_id", buckets)
            stored_trips = read_keyed_table(s, paths["trips"], TRIPS, "trip_id", "updated_at", hit)
            stored_events = read_keyed_table(s, paths["events"], T.StructType(EVENT_COLUMNS), "event_id", None, hit)
            current = stored_trips.join(touched_ids, "trip_id", "left_semi")
            nested = stored_events.join(touched_ids, "trip_id", "left_semi")
            upsert(s, paths["documents"], embed_events(current, nested), "trip_id", None, buckets)
        finally:
            touched_ids.unpersist()

    run_available(both.writeStream.foreachBatch(_persisted(sink)), f"{target}/checkpoint")
    return read_keyed_table(spark, paths["documents"], TRIP_DOCUMENT, "trip_id")


def stream_event_windows(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    window: str = "10 minutes",
    lateness: str = "1 hour",
) -> DataFrame:
    """Distinct events per type in tumbling event-time windows, without events that arrived too late.

    An event is late when it was received more than ``lateness`` after its time,
    so the counts are the same however the feed is cut into batches. The
    watermark, as far behind the latest ``event_time``, bounds the state kept.
    Re-deliveries count once.
    Counts of open windows are updated in place as later batches arrive.
    Returns ``window_start, window_end, event_type, events``.
    """
    target = _setup(spark, "event_windows", target)
    feed = event_feed(spark, TripTables(spark, base_dir).path("trip_events"), max_files_per_trigger)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Watermarks need instants: read each zone-free time as the same wall clock in UTC.
    instant = F.timestamp_micros(epoch_micros("event_time"))

    def wall_clock(ts):
        return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)

    windows = (
        feed.where(F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}"))
        .withColumn("__at", instant)
        .withWatermark("__at", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("__at", window).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            wall_clock(F.col("w.start")).alias("window_start"),
            wall_clock(F.col("w.end")).alias("window_end"),
            "event_type",
            "events",
        )
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(
        _keyed_sink(f"{target}/windows", ["window_start", "event_type"], buckets=16)
    )
    run_available(writer, f"{target}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("events", T.LongType()),
        ]
    )
    return read_keyed_table(spark, f"{target}/windows", schema, ["window_start", "event_type"])


def stream_events_during_trips(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: str = "24 hours",
    disorder: str = "1 day",
) -> DataFrame:
    """Events joined with the trip versions during which they happened, while both feeds still arrive.

    A pair matches if the event's time lies within the version's trip and neither
    row arrived more than ``wait`` before the other. Rows may be up to ``disorder``
    behind their feed.

    Most pairs arrive in one micro-batch, out of reach of any other. A plain join
    finds them. Only rows that other batches may match or repeat go on to a streaming
    join, whose state grows with those and not with the feeds. There both arrival
    times carry a watermark, so rows are forgotten once nothing can match them any
    more. Both joins follow the slower feed, so neither feed has to keep up with the other.

    Copies count once, also those that a replayed batch writes.
    """
    target = _setup(spark, "events_during_trips", target)
    t = TripTables(spark, base_dir)
    trips = (
        trip_feed(spark, t.path("trips"), max_files_per_trigger)
        .where(F.col("trip_id").isNotNull() & (F.col("end_time") >= F.col("start_time")))
        .select(F.col("trip_id").alias("matched_trip"), "updated_at", "user_id", "start_time", "end_time")
    )
    events = (
        event_feed(spark, t.path("trip_events"), max_files_per_trigger)
        .where(F.col("trip_id").isNotNull() & F.col("event_time").isNotNull())
        .select("event_id", "trip_id", "event_type", "event_time", "received_at")
    )

    def matches(received: str, written: str) -> Column:
        return F.expr(
            f"""trip_id = matched_trip AND event_time BETWEEN start_time AND end_time
            AND {received} BETWEEN {written} - INTERVAL {wait} AND {written} + INTERVAL {wait}"""
        )

    columns = ["event_id", "trip_id", "updated_at", "user_id", "event_type", "event_time"]

    def write(rows: DataFrame, batch_id: int, folder: str) -> None:
        stamped = rows.select(*columns).withColumn("batch_id", F.lit(batch_id))
        writer = stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(f"{target}/{folder}")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_trips = batch.where(F.col("kind") == "trip").select(*trips.columns)
        new_events = batch.where(F.col("kind") == "event").select(*events.columns)
        before = read_or_empty(s, f"{target}/latest/{batch_id - 1}", _LATEST)
        arrivals = before.unionByName(batch.select(*_LATEST.fieldNames()))
        latest = tuple(arrivals.agg(*[F.max(c) for c in _LATEST.fieldNames()]).first())
        s.createDataFrame([latest], _LATEST).write.mode("append").parquet(f"{target}/latest/{batch_id}")
        earlier = [time for time in before.first() or () if time is not None]

        def shared(arrival: str) -> Column:
            """Whether other batches may hold a copy of the row, or a row that matches it."""
            if None in latest:
                return F.lit(True)
            late = F.expr(f"INTERVAL {disorder}") + F.expr(f"INTERVAL {wait}")
            later = F.col(arrival) >= _wall_clock(min(latest)) - late
            if not earlier:
                return later
            return later | (F.col(arrival) <= _wall_clock(max(earlier)) + F.expr(f"INTERVAL {wait}"))

        # One scan for both feeds; a row has only the arrival time of its own.
        rows = batch.where(shared("updated_at") | shared("received_at"))
        rows.hint("rebalance").write.mode("append").partitionBy("kind").parquet(f"{target}/shared")
        # Copies are equal in all columns.
        apart = ~(shared("updated_at") & shared("received_at"))
        pairs = new_events.distinct().join(new_trips.distinct(), matches("received_at", "updated_at") & apart)
        write(pairs, batch_id, "matches")

    both = trips.withColumn("kind", F.lit("trip")).unionByName(
        events.withColumn("kind", F.lit("event")), allowMissingColumns=True
    )
    run_available(both.writeStream.foreachBatch(match_batch), f"{target}/arrivals")

    def shared_rows(kind: str, schema: T.StructType, arrival: str, instant: str, key: str) -> DataFrame:
        # Targets begun earlier may also hold folders named ``trips`` and ``events``.
        # Watermarks need instants: read each zone-free time as the same wall clock in UTC.
        return (
            spark.readStream.schema(schema)
            .parquet(f"{target}/shared/*{kind}*")
            .withColumn(instant, F.timestamp_micros(epoch_micros(arrival)))
            .withWatermark(instant, disorder)
            .dropDuplicates([key, instant])
        )

    shared_trips = shared_rows("trip", trips.schema, "updated_at", "written", "matched_trip")
    shared_events = shared_rows("event", events.schema, "received_at", "received", "event_id")
    joined = shared_events.join(shared_trips, matches("received", "written"))
    run_available(
        joined.writeStream.foreachBatch(lambda batch, batch_id: write(batch, batch_id, "shared_matches")),
        f"{target}/checkpoint",
    )
    fields = {f.name: f for f in [*EVENT_COLUMNS, *TRIPS.fields] if f.name in columns}
    schema = T.StructType(list(fields.values()))
    within, across = (
        read_or_empty(spark, f"{target}/{folder}", schema).select(*columns) for folder in ("matches", "shared_matches")
    )
    # A row that came again after more than ``disorder`` may have been matched by both joins.
    return within.join(across, ["event_id", "updated_at"], "left_anti").select(*columns).unionByName(across)


# Reference SQL (DuckDB): the final tables of the stream jobs equal these batch answers.

_CUR = with_ctes(CURRENT_TRIPS_CTE)

LOAD_TRIP_EVENTS_STREAM_SQL = """
SELECT DISTINCT ON (event_id) * FROM trip_events
WHERE coalesce(length(event_type) <= 100, true) AND coalesce(length(event_value) <= 100, true)
"""

STREAM_EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(DISTINCT event_id) AS events FROM trip_events GROUP BY event_type"

STREAM_ERROR_TRIPS_SQL = """
SELECT trip_id, count(DISTINCT event_id) AS error_events FROM trip_events
WHERE event_type = 'ERROR' AND trip_id IS NOT NULL GROUP BY trip_id
"""

STREAM_TRIP_UPSERT_SQL = _CUR + "SELECT * FROM cur"

STREAM_STATION_DEPARTURES_SQL = _CUR + """
SELECT start_station AS station_id, count(*) AS departures FROM cur WHERE start_station IS NOT NULL GROUP BY 1
"""

STREAM_USER_STATS_SQL = _CUR + """
SELECT user_id, count(*) AS num_trips,
       CAST(sum(ms) AS DOUBLE) / (count(ms) * 60000) AS avg_duration_minutes
FROM (SELECT user_id, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS ms FROM cur)
GROUP BY user_id
"""

STREAM_EMBED_EVENTS_SQL = with_ctes(CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE) + """
SELECT c.trip_id, c.user_id, c.start_station, c.end_station, c.start_time, c.end_time, c.total_cost,
       coalesce(ea.events, []) AS events
FROM cur c LEFT JOIN ea ON ea.trip_id = c.trip_id
"""

STREAM_EVENTS_DURING_TRIPS_SQL = with_ctes(DISTINCT_EVENTS_CTE) + """
SELECT event_id, ev.trip_id, updated_at, user_id, event_type, event_time
FROM ev JOIN (SELECT DISTINCT * FROM trips) t ON t.trip_id = ev.trip_id AND event_time BETWEEN start_time AND end_time
WHERE received_at BETWEEN updated_at - INTERVAL 24 HOURS AND updated_at + INTERVAL 24 HOURS
"""
