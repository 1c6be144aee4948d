"""Keyed upserts into a stored Parquet table.

Every upsert writes one more step, in a folder of its own; nothing that is stored
is rewritten or removed. A reader takes the newest row of each key. A write that
stops halfway leaves a step without Spark's success file, which readers pass over;
its rows come again in a later step, and rows written twice give the same table.
That is what a streaming sink needs when Spark replays a micro-batch after a failure.

Every eighth step also takes in the current rows of the seven before it, every 64th
those of the 63 before it, and so on. A table of any number of steps is thus read
from a few folders, and each row is written again once for every eightfold growth.

Rows are also laid out by a hash bucket of a key, so a reader interested in a few
keys opens only their buckets. Steps that later ones took in stay on disk;
``compact`` writes the current rows to a new folder, after which the old one can go.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.versions import distinct_by_key, keep_last

BUCKET, STEP = "bucket", "step"
# How many steps, or steps that took in others, are taken in together.
TAKEN_IN = 8


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_bucket(df: DataFrame, key: str | list[str], buckets: int) -> DataFrame:
    """Add the stable hash bucket of ``key`` (null keys hash like any value)."""
    cols = [F.col(k) for k in _keys(key)]
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))


def buckets_of(df: DataFrame, key: str | list[str], buckets: int) -> list[int]:
    """The buckets that hold the keys of ``df``."""
    return sorted(r[0] for r in with_bucket(df, key, buckets).select(BUCKET).distinct().collect())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if there is no such folder. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def steps_held(step: int) -> int:
    """How many steps in a row, up to and with this one, a step holds the rows of."""
    held = 1
    while (step + 1) % (held * TAKEN_IN) == 0:
        held *= TAKEN_IN
    return held


def steps_to_read(last: int, first: int, complete: Callable[[int], bool]) -> list[int]:
    """The fewest complete steps that hold the rows of all complete ones from ``first`` to ``last``."""
    found = []
    while last >= first:
        if complete(last):
            found.append(last)
            last -= steps_held(last)
        else:
            last -= 1
    return found


def _folder(path: str, step: int) -> str:
    # Leading zeros keep the folders in order when listed.
    return f"{path}/{STEP}={step:012d}"


def _files(spark: SparkSession, path: str) -> tuple[JavaObject, Callable[[str], JavaObject]]:
    """The file system that holds ``path``, and what makes paths for it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _last_step(spark: SparkSession, path: str) -> int:
    """The latest step that was begun, or -1."""
    files, make = _files(spark, path)
    begun = files.globStatus(make(f"{path}/{STEP}=*"))
    return int(begun[len(begun) - 1].getPath().getName().split("=")[1]) if begun else -1


def _steps_stored(spark: SparkSession, path: str, last: int, first: int = 0) -> list[int]:
    """The steps to read for all rows written from ``first`` to ``last``."""
    files, make = _files(spark, path)
    return steps_to_read(last, first, lambda step: files.exists(make(f"{_folder(path, step)}/_SUCCESS")))


def _stored_rows(spark: SparkSession, path: str, schema: T.StructType, steps: list[int]) -> DataFrame:
    """The rows of ``steps``, with their step and bucket."""
    layout = [T.StructField(STEP, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
    schema = T.StructType([*schema.fields, *layout])
    if not steps:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[_folder(path, step) for step in steps])


def _newest(stored: DataFrame, key: str | list[str], order_by: str | None) -> DataFrame:
    newest = F.struct(*([order_by] if order_by else []), STEP)
    return keep_last(stored.withColumn("__newest", newest), key, "__newest").drop("__newest", STEP, BUCKET)


def _write(df: DataFrame, path: str, key: str | list[str], buckets: int, step: int) -> None:
    # Rebalancing gives each bucket few files, and splits one that is much larger than others.
    with_bucket(df, key, buckets).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(_folder(path, step))


def create_keyed_table(df: DataFrame, path: str, key: str | list[str], buckets: int = 64) -> None:
    """Write ``df``, which holds each key once, as a keyed table at ``path``; fails if one is there."""
    _write(df, path, key, buckets, 0)


def read_keyed_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str | list[str],
    order_by: str | None = None,
    touched: list[int] | None = None,
) -> DataFrame:
    """The newest stored row of every key, or of the keys in the ``touched`` buckets.

    With ``order_by`` the greatest value wins, whenever it was written; rows
    equal in it, and all rows without it, go by the latest step.
    """
    steps = _steps_stored(spark, path, _last_step(spark, path))
    stored = _stored_rows(spark, path, schema, steps)
    if touched is not None:
        stored = stored.where(F.col(BUCKET).isin(touched))
    # One step holds each key once; only several may hold older rows of a key.
    newest = _newest(stored, key, order_by) if len(steps) > 1 else stored
    return newest.select(*schema.fieldNames())


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str | list[str],
    order_by: str | None = None,
    buckets: int = 64,
    bucket_key: str | list[str] | None = None,
) -> None:
    """Add ``updates`` to the keyed table at ``path``, which is created when missing.

    Of several new rows of a key one is stored: the one with the greatest
    ``order_by``, or any without it. ``bucket_key`` (default: ``key``) decides the
    bucket, so rows sharing it can be read together later. Null keys are keys
    like any other.
    """
    rows = keep_last(updates, key, order_by) if order_by else distinct_by_key(updates, key)
    step = _last_step(spark, path) + 1
    if steps_held(step) > 1:
        earlier = _stored_rows(spark, path, rows.schema, _steps_stored(spark, path, step - 1, step - steps_held(step) + 1))
        new = rows.withColumns({STEP: F.lit(step).cast("long"), BUCKET: F.lit(None).cast("int")})
        rows = _newest(earlier.unionByName(new), key, order_by)
    _write(rows, path, bucket_key or key, buckets, step)


def compact(
    spark: SparkSession,
    path: str,
    target: str,
    schema: T.StructType,
    key: str | list[str],
    order_by: str | None = None,
    buckets: int = 64,
) -> None:
    """Write the current rows of a keyed table as a new one at ``target``; the old folder stays as it is."""
    create_keyed_table(read_keyed_table(spark, path, schema, key, order_by), target, key, buckets)
