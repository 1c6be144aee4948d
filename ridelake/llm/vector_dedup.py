"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each hash table cuts the space with its own random hyperplanes; the signs of a
vector form its bucket there. Two vectors at cosine 0.98 share a 12-bit bucket
with probability 0.45, so 12 tables miss one such pair in 1,400, and closer pairs
less often. Larger tables get longer codes, so that buckets do not grow, and more
hash tables, so that no more pairs are missed. Every pair that shares a bucket is
checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.runs import deal_runs, merge_labels, whole_runs
from ridelake.operators.algorithms import connected_components
from ridelake.sources.workspace import materialize

# Rows of a block that are compared with the other block at a time.
ROWS_AT_ONCE = 256


def hash_tables(vectors: int, min_cosine: float, bucket_rows: int, missed: float = 1 / 1400) -> tuple[int, int]:
    """The number of hash tables and of bits in a code for so many distinct vectors.

    There are as many buckets as keep them under ``bucket_rows`` on average, 2^12
    at least, and enough tables to miss at most ``missed`` of the pairs at ``min_cosine``.
    """
    bits = min(31, max(12, ceil(log2(max(1, vectors) / bucket_rows))))
    shared = (1 - acos(min(1.0, max(-1.0, min_cosine))) / pi) ** bits
    return (ceil(log(missed) / log1p(-shared)) if shared < 1 else 1), bits


def bucket_codes(vectors: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """The bucket of each row in every table, from planes that depend on the seed and dimension only."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    seed: int = 7,
    block_rows: int = 2048,
) -> DataFrame:
    """For every row, its number of near-duplicates and the smallest id reachable over them.

    Returns ``id_col, n_links, component_id, kept``. Rows are linked when their
    labels are equal and the cosine of their vectors, in double precision, is at
    least ``min_cosine``; ``kept`` marks the row that names its component.

    Equal vectors are first reduced to one with a count. A bucket with many
    vectors is compared block by block on many tasks. A pair counts in the first
    table whose bucket it shares, and links leave a task as a spanning forest, so
    a group of n near-duplicates yields about n links. The length and number of
    codes follow from the counted vectors (``hash_tables``).

    - A vector that is null, empty, zero or holds a null or non-finite component
      and a row with a null label link with nothing and keep themselves.
    - Vectors of different lengths never link.
    - Ids are integers. Rows that repeat an id with the same vector and label
      count as further links; a null id names no component.
    - An empty table gives an empty result; other columns are not read.
    """
    # Single-precision vectors are shuffled as they are and compared in double precision.
    stored = vectors.schema[vector_col].dataType.simpleString()
    kind = stored if stored == "array<float>" else "array<double>"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast(kind).alias("v"),
    )
    sound = (
        F.col("label").isNotNull()
        & F.coalesce(F.size("v") > 0, F.lit(False))
        & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
        & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    )
    # 128 bits lead each row back to its vector; one 64-bit hash would merge some of ten billion vectors.
    digest = {"hash": F.xxhash64("label", "v"), "other_hash": F.xxhash64(F.lit(seed), "label", "v")}
    distinct = materialize(
        rows.where(sound)
        .groupBy("label", "v")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumns({**digest, "node": F.monotonically_increasing_id()})
    )

    tables, bits = hash_tables(distinct.count(), min_cosine, block_rows)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["v"].map(len)
            for _, part in batch.groupby(size):
                codes = bucket_codes(_unit(np.stack(part["v"])), tables, bits, seed)
                yield part.assign(codes=list(codes.astype(np.int32)))

    unique = distinct.select("node", "label", "v", "copies")
    coded = unique.mapInPandas(
        hashed, unique.select("*", F.array(F.lit(0)).cast("array<int>").alias("codes")).schema
    )
    bucketed = coded.withColumn("label", F.xxhash64("label", F.size("v"))).select(
        "node", "label", "v", "copies", "codes", F.posexplode("codes").alias("table", "bucket")
    )
    keys = ["label", "table", "bucket"]
    dealt = deal_runs(bucketed, keys, F.col("node"), block_rows)
    keys += ["low", "high"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_runs(batches, keys, 4 * block_rows):
            labels, links = np.arange(len(frame)), np.zeros(len(frame), np.int64)
            copies, block = frame["copies"].to_numpy(), frame["block"].to_numpy()
            low, high = frame["low"].to_numpy(), frame["high"].to_numpy()
            table = frame["table"].to_numpy()
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start < 2:
                    continue
                unit, codes = _unit(np.stack(frame["v"].iloc[start:end])), np.stack(frame["codes"].iloc[start:end])
                # Within one block each pair counts from both ends; across blocks the first block looks at the second.
                inside = low[start] == high[start]
                left = np.arange(end - start) if inside else np.flatnonzero(block[start:end] == low[start])
                right = left if inside else np.flatnonzero(block[start:end] == high[start])
                for i in range(0, len(left), ROWS_AT_ONCE):
                    a, b = np.nonzero(unit[left[i : i + ROWS_AT_ONCE]] @ unit[right].T >= min_cosine)
                    a, b = left[a + i], right[b]
                    new = (a < b) if inside else np.ones(len(a), bool)
                    a, b = a[new], b[new]
                    met = (codes[a, : table[start]] == codes[b, : table[start]]).any(axis=1)
                    a, b = a[~met] + start, b[~met] + start
                    links += np.bincount(a, copies[b], len(frame)).astype(np.int64)
                    links += np.bincount(b, copies[a], len(frame)).astype(np.int64)
                    merge_labels(labels, a, b)
            found = (links > 0) | (labels != np.arange(len(frame)))
            nodes = frame["node"].to_numpy()
            yield pd.DataFrame({"node": nodes[found], "root": nodes[labels[found]], "links": links[found]})

    links = materialize(
        dealt.select("node", "v", "copies", "codes", "block", *keys).mapInPandas(
            compared, "node long, root long, links long"
        )
    )
    groups = connected_components(
        distinct.select(F.col("node").alias("id")), links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    ).withColumnRenamed("id", "node")
    named = distinct.drop("label", "v").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        named.join(smallest, "component")
        .join(counted, "node", "left")
        .select(
            *digest, "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links")
        )
    )
    keyed = rows.select("id", *[F.when(sound, value).alias(name) for name, value in digest.items()])
    component = F.coalesce("component_id", "id")
    return keyed.join(found, list(digest), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
