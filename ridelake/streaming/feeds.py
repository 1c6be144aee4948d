"""Reading the trip change feed and the event feed as streams.

Both feeds are file folders (Parquet by default) read under their declared
schemas, in file arrival order. ``max_files_per_trigger`` bounds each
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.schemas import SCHEMAS


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The file source lists a folder; a single file is matched through a glob on
    its own name (its last character as a one-letter class), which matches the
    file itself or a folder of that name.
    """
    path = path.rstrip("/")
    if "*" in path or "[" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(
    spark: SparkSession,
    path: str,
    entity: str,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of one entity's feed under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[entity]).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def trip_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip change feed: trip versions stamped with ``updated_at``."""
    return read_feed(spark, path, "trips", max_files_per_trigger=max_files_per_trigger)


def event_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event feed: events stamped with ``received_at``, re-deliveries included."""
    return read_feed(spark, path, "trip_events", max_files_per_trigger=max_files_per_trigger)
