"""Readers and writers for the trip entities.

Every reader declares its schema, so nothing is inferred and an empty folder
reads as an empty typed table. Writers keep microsecond timestamps without a
zone in every text format, and each one replaces what it writes (a rerun after a
stop leaves the same result).

The same functions serve files (Parquet, JSON lines, CSV) and any other Spark
data source given by ``format`` and options (for example JDBC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.sources.schemas import SCHEMAS, conform

# Text formats write timestamps with all six fraction digits and no zone.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TEXT_OPTIONS = {"timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT}
# Quotes are doubled, nulls told from empty text, and blanks kept.
CSV_OPTIONS = TEXT_OPTIONS | {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _options(format: str, options: dict) -> dict:
    opts = dict(options)
    if format in ("json", "csv"):
        for k, v in TEXT_OPTIONS.items():
            opts.setdefault(k, v)
    return opts


def read_table(spark: SparkSession, path: str | None, entity: str, format: str = "parquet", **options) -> DataFrame:
    """Scan one entity under its declared schema.

    ``format='jdbc'`` reads ``options['dbtable']`` and conforms the result to the
    entity (JDBC sources take no user schema; ``preferTimestampNTZ`` keeps
    timestamps zone-free). Pass ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` (for example the key column) so the
    table is read by many tasks in parallel rather than one. For file formats
    the declared schema lets an empty folder read as an empty table of the
    right type.
    """
    schema = SCHEMAS[entity]
    opts = _options(format, options)
    if format == "jdbc":
        opts.setdefault("preferTimestampNTZ", "true")
        return conform(spark.read.format("jdbc").options(**opts).load(), entity)
    reader = spark.read.schema(schema).format(format).options(**opts)
    return reader.load(path) if path is not None else reader.load()


def read_trip_docs(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Scan the trip document collection under its declared nested schema."""
    return read_table(spark, path, "trip_docs", format, **options)


def write_table(df: DataFrame, path: str | None, entity: str, format: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write rows typed as ``entity``; ``mode='append'`` bulk-appends to an existing table."""
    opts = _options(format, options)
    writer = conform(df, entity).write.mode(mode).format(format).options(**opts)
    if path is None:
        writer.save()
    else:
        writer.save(path)


def write_documents(df: DataFrame, path: str, format: str = "json", mode: str = "overwrite", **options) -> None:
    """Bulk-write nested documents, one JSON document per line by default.

    Null fields are left out of the JSON text and read back as null; empty
    arrays are written as ``[]``. An empty input writes no document.
    """
    opts = _options(format, options)
    df.write.mode(mode).format(format).options(**opts).save(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    r"""CSV files with a header row; timestamps keep microseconds, a null is written as ``\N``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """CSV files as ``write_csv`` leaves them, under a declared schema or with inferred types.

    Text comes back as it was, with blanks, quotes and line breaks. A file with
    quoted line breaks can't be split, so each file is read by one task; tables whose
    text has no ``line_breaks`` are read by many.
    """
    reader = spark.read.options(multiLine=str(line_breaks).lower(), **CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def replace_dataset(tables: dict[str, DataFrame], path: str, format: str = "parquet", **options) -> None:
    """Empty and reload a dataset, one sub-folder per table.

    Each table is replaced on its own, in the order given (parents first);
    readers may see a mix of old and new tables while this runs.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").format(format).options(**_options(format, options)).save(f"{path}/{name}")


def write_clustered(
    df: DataFrame,
    table: str,
    path: str,
    partition_by: list[str] | None = None,
    bucket_by: list[str] | None = None,
    num_buckets: int = 64,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Lay a table out for its filter and join keys and return it as read back.

    Partition folders prune scans filtered on ``partition_by``; buckets on
    ``bucket_by`` let later joins and aggregations on those keys skip the
    shuffle; ``sort_by`` orders rows within each bucket file. The table is an
    external catalog table stored at ``path``, replaced on every call.
    """
    spark = df.sparkSession
    if bucket_by:
        # Rows of one bucket meet in one task and one file per partition folder; a
        # bucket much larger than others (a busy rider) is split over more tasks.
        df = df.hint("rebalance", num_buckets, *bucket_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(num_buckets, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return spark.table(table)

