"""Deciding which raw rows a typed relational table accepts.

A row is rejected, with the first reason that applies, when its key is null,
when it is not the kept row of its key (the latest version, or one of several
identical copies), when a text value is longer than its declared width, or
when a non-null reference matches no row already accepted into the parent
table. Accepted rows have a null ``reason``.

A key may carry a very large share of the rows (a burst of copies). The rows of a
key are therefore reduced to the kept one and a count, which Spark starts before
the shuffle; no step gathers all rows of one key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.schemas import KEYS, WIDTHS

REASON = "reason"
# Rows of the same key and reason that one task writes out together.
LISTED_TOGETHER = 100_000


def classify_rows(
    df: DataFrame,
    entity: str,
    order_by: str | None = None,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per key of ``df`` with ``reason``, ``others`` and ``others_reason``.

    ``reason`` is null if the key's kept row is accepted, else why it is rejected.
    ``others`` counts the key's other rows, all rejected for ``others_reason``.
    ``order_by`` picks the kept row among rows sharing a key (greatest wins; the
    rest are ``not_kept_version``); without it the rows of a key are copies, one
    is kept and the rest are ``duplicate``. ``parents`` maps a reference column to
    a one-column DataFrame of accepted parent keys.
    """
    key = KEYS[entity]
    pick = (lambda c: F.max_by(c, order_by)) if order_by else F.first
    kept = [pick(c).alias(c) for c in df.columns if c != key]
    out = df.groupBy(key).agg(*kept, (F.count(F.lit(1)) - 1).alias("others"))
    no_key = F.when(F.col(key).isNull(), F.lit("null_key"))
    reason = no_key
    for column, width in WIDTHS.get(entity, {}).items():
        reason = reason.when(F.length(column) > width, F.lit(f"too_long:{column}"))
    for column, parent in (parents or {}).items():
        match = f"{column}_match"
        out = out.join(parent.toDF(match).distinct(), F.col(column) == F.col(match), "left")
        reason = reason.when(F.col(column).isNotNull() & F.col(match).isNull(), F.lit(f"missing_parent:{column}"))
    others_reason = no_key.otherwise(F.lit("not_kept_version" if order_by else "duplicate"))
    return out.select(*df.columns, reason.alias(REASON), "others", others_reason.alias("others_reason"))


def rejected_rows(classified: DataFrame, entity: str) -> DataFrame:
    """``row_key, reason`` of every rejected row, from the result of ``classify_rows``.

    The rows of one key are listed in parts, which are dealt out to all tasks.
    """
    key = F.col(KEYS[entity]).alias("row_key")
    kept = classified.where(F.col(REASON).isNotNull()).select(key, REASON)
    parts = F.sequence(F.lit(0).cast("long"), F.col("others") - 1, F.lit(LISTED_TOGETHER).cast("long"))
    others = (
        classified.where("others > 0")
        .select(key, F.col("others_reason").alias(REASON), "others", F.explode(parts).alias("first"))
        .repartition("row_key", "first")
        .withColumn("n", F.least(F.col("others") - F.col("first"), F.lit(LISTED_TOGETHER)).cast("int"))
        .select("row_key", REASON, F.explode(F.array_repeat(F.lit(1), F.col("n"))))
    )
    return kept.unionByName(others.select("row_key", REASON))
