"""Exact deduplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import lower_ascii
from ridelake.sources.workspace import materialize, stored


def md5_128(text: Column) -> Column:
    """The text's 128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_128,
) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``. Texts are equal
    when identical after lower-casing A to Z; ``keep`` names the id that stays,
    ``smallest`` or ``largest``.

    Hashes met more than once have their texts grouped by hash and by the bytes
    themselves, so texts that merely share a hash stay apart. Copies are counted
    before that shuffle, so a group of any size stays small.

    - A null text counts as empty; all empty texts are copies of each other.
    - A null id never stays while its group has another id.
    - Rows that repeat an id with the same text count towards ``group_size`` and
      share the id's ``kept``.
    - An empty table gives an empty result; other columns are not read.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    digests = materialize(
        texts.select("id", content_hash(F.col("text")).alias("hash"), F.sha2(F.col("text"), 256).alias("sha256"))
    )
    repeated = digests.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    repeated = stored(repeated, "repeated")
    by_bytes = (
        texts.select("id", "text", content_hash(F.col("text")).alias("hash"))
        .join(repeated, "hash", "left_semi")
        .groupBy("hash", "text")
        .agg(choose("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    # The digest only leads each row back to its group. Different texts under one
    # pair of digests would stop the job rather than be merged.
    groups = (
        by_bytes.groupBy("hash", F.sha2(F.col("text"), 256).alias("sha256"))
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        )
        .withColumn(
            "group_size",
            F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("different texts share both digests")).cast("long")
            ),
        )
    )
    found = digests.join(groups, ["hash", "sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
