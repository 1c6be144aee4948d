"""Comparing the rows of a group with each other without holding a large group in one task.

A group of equal keys is dealt into blocks of a bounded number of rows, and each
pair of blocks becomes one run of rows that a task compares. A small group is one
block and one run; a group holding a third of the table becomes many runs on
many tasks. No pair of rows is lost: two rows meet in the run of their blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_runs(rows: DataFrame, keys: list[str], spread: Column, block_rows: int) -> DataFrame:
    """Add ``block``, ``low`` and ``high`` and sort each partition into runs of equal ``keys, low, high``.

    A row of block b comes once for every other block, so that the run
    ``(low, high)`` holds the rows of both; in a run with ``low = high`` all rows
    are compared with each other, otherwise only those of different blocks.
    """
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("n") / block_rows), F.lit(1)).cast("int")
    return (
        rows.join(large, keys, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(spread), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("n", "blocks", "other")
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high", "block")
    )


def whole_runs(
    batches: Iterator[pd.DataFrame], keys: list[str], rows: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Join sorted batches and cut them between runs: each frame with the start of its runs and its length.

    A frame holds whole runs only and little more than ``rows`` rows or one run.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        starts = _starts(frame, keys)
        cut = int(starts[-1])
        if cut:
            yield frame.iloc[:cut], np.append(starts[:-1], cut)
        held = [frame.iloc[cut:]]
    if held and sum(map(len, held)):
        frame = pd.concat(held, ignore_index=True)
        yield frame, np.append(_starts(frame, keys), len(frame))


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), bool)
    new[:1] = True
    for k in keys:
        v = frame[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of linked positions in place; a component's label is its first position."""
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up
