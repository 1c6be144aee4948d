"""Text quality by kernel ridge regression on document statistics, calibrated.

Statistics of a text's letters, words and lines go through random Fourier
features (Rahimi and Recht, 2007), whose products approximate a Gaussian kernel.
Ridge regression on them needs only sums over the labelled documents: every
partition adds up its part of the normal equations, and the sums are small
whatever the number of documents. Isotonic regression then turns the scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import map_texts
from ridelake.sources.workspace import materialize

# Groups of bytes whose shares are statistics; UTF-8 bytes above 127 belong to other letters and signs.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n\r\t",
    b".,",
    b"!?",
    b"|",
    b"*#%$&@^~_=+",
    b"<>{}[]()/;:",
    bytes(range(128, 256)),
)
MEMBERSHIP = np.array([[b in group for group in BYTE_GROUPS] for b in range(256)], float)
STATISTICS = len(BYTE_GROUPS) + 6
# Steps of the ridge score that calibration tells apart.
BINS = 1000


def statistics(text: str) -> list[float]:
    """Shares of byte groups, then length, word and line statistics, all of similar scale."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, lines = text.split(), text.splitlines()
    n = max(1, len(words))
    shares = np.sqrt(np.bincount(data, minlength=256) @ MEMBERSHIP / max(1, len(data)))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    distinct = len(set(words))
    return [
        *shares.tolist(),
        float(np.log1p(n)),
        # Vocabulary grows about as a power of the length, so its logarithms are compared.
        float(np.log1p(distinct) / np.log1p(n)),
        float(np.log1p(lengths.mean())),
        float(np.log1p(lengths.std())),
        len(set(lines)) / max(1, len(lines)),
        float(np.log1p(len(data) / max(1, len(lines)))),
    ]


def _isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to ``sums / counts``, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for s, n in zip(sums, counts):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.repeat([s / n for s, n, _ in blocks], [int(k) for _, _, k in blocks])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    train_on: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    kernel_features: int = 160,
    width: float = 3.0,
    ridge: float = 0.1,
    seed: int = 11,
) -> DataFrame:
    """``id_col, score``: how likely each whole text is of good quality, from 0 to 1.

    The model learns from every row of ``labels`` where ``train_on`` holds.

    - A null text counts as empty, and an empty text is scored like any other.
    - Null labels teach nothing. Without labels every score is 0.5.
    - Rows that repeat an id each get a score; an empty table stays empty.
    """

    def measured(texts: list[str]) -> dict[str, pa.Array]:
        return {"x": pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))}

    rows = materialize(map_texts(docs, id_col, text_col, "x array<double>", measured))
    known = labels.where(train_on & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")
    )
    training = materialize(rows.join(known, "id").select("x", "y"))
    moments = training.select(*[F.struct(F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i])) for i in range(STATISTICS)])
    mean, spread = np.array([[v or 0.0 for v in pair] for pair in moments.first()]).T
    draw = np.random.default_rng(seed)
    planes = draw.standard_normal((STATISTICS, kernel_features)) / width
    shift = draw.uniform(0, 2 * np.pi, kernel_features)

    def lifted(x: pd.Series) -> np.ndarray:
        scaled = np.clip((np.stack(x) - mean) / np.maximum(spread, 1e-6), -10, 10)
        waves = np.cos(scaled @ planes + shift) * np.sqrt(2 / kernel_features)
        return np.hstack([waves, np.ones((len(waves), 1))])

    size = kernel_features + 1
    upper = np.triu_indices(size + 1)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                z = np.hstack([lifted(batch["x"]), batch[["y"]].to_numpy()])
                total += z.T @ z
        if total.any():
            yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = training.mapInPandas(summed, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    equations = np.zeros((size + 1, size + 1))
    for r in cells.collect():
        equations[upper[0][r["cell"]], upper[1][r["cell"]]] = r["value"]
    equations = np.triu(equations) + np.triu(equations, 1).T
    penalty = ridge * np.eye(size)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(equations[:size, :size] + penalty, equations[:size, size])

    def binned(x: pd.Series) -> np.ndarray:
        # Ridge scores of 0/1 labels lie around 0 to 1.
        return np.clip((lifted(x) @ weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32)

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"bin": binned(batch["x"]), "y": batch["y"]})

    tally = training.mapInPandas(tallied, "bin int, y double").groupBy("bin").agg(F.sum("y"), F.count("y"))
    found = sorted(tuple(r) for r in tally.collect())
    if found:
        at, good, n = np.array(found, float).T
        # Half a document of each kind keeps small bins off 0 and 1.
        chance = np.interp(np.arange(BINS), at, _isotonic(good + 0.5 * good.sum() / n.sum(), n + 0.5))
    else:
        chance = np.full(BINS, 0.5)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").to_pylist()
            score = chance[binned(x)] if x else np.zeros(0)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": pa.array(score, pa.float64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
