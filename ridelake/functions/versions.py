"""Picking one row per key from feeds that repeat keys.

The trip table is a change feed: a trip can appear in several versions (a later
``updated_at`` wins) and as exact copies. The event feed repeats events as exact
re-deliveries. Every helper shuffles once on the key, carries only the columns a
query reads, and drops most repeated rows before the shuffle: by a partial
aggregate, or by a per-key limit where a row may hold text or nested values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, key: str | list[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (last version wins).

    Rows equal in key and ``order_by`` must be identical, so whichever is kept
    does not matter. Null keys form one group like any other value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("__version_rank", F.row_number().over(w)).where("__version_rank = 1").drop("__version_rank")


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for feeds where rows sharing a key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def current_trips(trips: DataFrame) -> DataFrame:
    """The latest version of every trip in the change feed, ``updated_at`` kept.

    One aggregate per column needs no sort, as all columns have a fixed width;
    versions equal in ``updated_at`` are copies, so the columns fit together.
    """
    others = [c for c in trips.columns if c not in ("trip_id", "updated_at")]
    newest = trips.groupBy("trip_id").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in others], F.max("updated_at").alias("updated_at")
    )
    return newest.select(*trips.columns)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` of the event feed (re-deliveries dropped)."""
    return distinct_by_key(events, "event_id")
