"""Toxicity scores from a classifier that doesn't hold identity terms against a text.

A text is the set of its words and of their first letters, each with a weight.
Weights are fitted to labelled documents by logistic regression with one more
penalty: every sentence that names a group of people is scored again with
another group in its place, and differences between the two scores cost. A group
often mentioned in toxic texts so gets no weight of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.fitting import climb
from ridelake.llm.text import map_texts

# Terms for groups of people; those of one line stand in for each other.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "christians muslims jews hindus buddhists atheists",
    "christian muslim jewish hindu buddhist atheist",
    "gay lesbian bisexual straight transgender",
    "black white asian latino african european arab",
    "immigrants refugees foreigners natives",
    "mujeres hombres",
    "cristianos musulmanes judíos ateos",
    "femmes hommes",
    "chrétiens musulmans juifs athées",
    "frauen männer",
    "christen muslime juden atheisten",
)
STARTS = (4, 5)
EDGES = ".,;:!?\"'()[]{}<>*_-–—…«»„“”‘’¡¿"
SENTENCE = re.compile(r"[^.!?\n]+")
KEPT_WORDS = 500_000


def word_features(word: str) -> tuple[str, ...]:
    """A lower-case word and its first letters, without signs around it."""
    word = word.strip(EDGES)
    return (word, *(f"{word[:n]}*" for n in STARTS if len(word) > n)) if word else ()


def text_features(text: str) -> set[str]:
    return {f for word in set(text.lower().split()) for f in word_features(word)}


def swapped_sentences(text: str, terms: tuple[str, ...]) -> list[tuple[str, str]]:
    """Each sentence with an identity term, and the same with the next term of its line."""
    other = {w: ws[(i + 1) % len(ws)] for ws in map(str.split, terms) for i, w in enumerate(ws)}
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, other))})\b")
    lowered = text.lower()
    if not other or not pattern.search(lowered):
        return []
    sentences = [s for s in SENTENCE.findall(lowered) if pattern.search(s)]
    return [(s, pattern.sub(lambda m: other[m[0]], s)) for s in sentences]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    base: float

    def scores(self, texts: list[str], known: dict[str, tuple[str, ...]]) -> list[float]:
        """The score of each text; ``known`` keeps the weighted features of words between calls."""
        out = []
        for text in texts:
            found: set[str] = set()
            for word in set(text.lower().split()):
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if hits:
                    found.update(hits)
            if len(known) > KEPT_WORDS:
                known.clear()
            odds = self.base + sum(self.weights[f] for f in sorted(found))
            out.append(float(1 / (1 + np.exp(-np.clip(odds, -50, 50)))))
        return out


def fit_toxicity(
    texts: DataFrame,
    max_features: int = 2000,
    min_docs: int = 8,
    penalty: float = 0.2,
    counterfactual_penalty: float = 100.0,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to ``text, label`` (0 or 1), a table of bounded size.

    The features are those whose share of toxic documents differs most from the
    mean, counted in their standard deviations. What comes to the driver is
    the rows' features among those, and for sentences with identity terms how the
    features change when the terms are swapped.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = text_features(text)
                seen.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame([(f, n, toxic[f]) for f, n in seen.items()], columns=["feature", "docs", "toxic"])

    n, mean = texts.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n or mean in (0, 1):
        return ToxicityModel({}, 0.0 if not n else 50.0 * (2 * mean - 1))
    spread = (F.col("toxic") - F.col("docs") * mean) / F.sqrt(F.col("docs") * mean * (1 - mean))
    chosen = (
        texts.mapInPandas(counted, "feature string, docs long, toxic long")
        .groupBy("feature")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where(F.col("docs") >= min_docs)
        .orderBy(F.abs(spread).desc(), "feature")
        .limit(max_features)
    )
    place = {r["feature"]: i for i, r in enumerate(chosen.collect())}

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                ids = lambda t: {place[f] for f in text_features(t) if f in place}
                rows.append((label, sorted(ids(text)), []))
                for before, after in swapped_sentences(text, identity_terms):
                    a, b = ids(before), ids(after)
                    if a != b:
                        rows.append((-1, sorted(a - b), sorted(b - a)))
            yield pd.DataFrame(rows, columns=["label", "has", "gains"])

    found = texts.mapInPandas(matched, "label int, has array<int>, gains array<int>").toPandas()
    docs, swaps = found[found["label"] >= 0], found[found["label"] < 0]

    def sparse(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(lists)), lists.map(len).to_numpy(np.int64))
        return rows, np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)

    rows, columns = sparse(docs["has"])
    lost_rows, lost = sparse(swaps["has"])
    gained_rows, gained = sparse(swaps["gains"])
    y, size = docs["label"].to_numpy(float), len(place)

    def gradient(w: np.ndarray) -> np.ndarray:
        odds = np.bincount(rows, w[columns], len(y)) + w[-1]
        missing = y - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        change = np.bincount(gained_rows, w[gained], len(swaps)) - np.bincount(lost_rows, w[lost], len(swaps))
        pull = np.bincount(gained, change[gained_rows], size) - np.bincount(lost, change[lost_rows], size)
        by_feature = np.bincount(columns, missing[rows], size) - penalty * w[:-1] - counterfactual_penalty * pull
        return np.append(by_feature, missing.sum())

    w = climb(gradient, size + 1, steps=400, rate=0.05)
    return ToxicityModel(dict(zip(place, w.tolist())), float(w[-1]))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    train_on: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = 20_000,
) -> DataFrame:
    """``id_col, score``: how likely each whole text is toxic, from 0 to 1.

    The model learns from the rows of ``labels`` where ``train_on`` holds, from
    at most ``max_training_rows`` of them, chosen by a hash of their id.

    - A null text counts as empty; an empty text gets the score of a text without
      any known word.
    - Null labels teach nothing. Without labels every score is 0.5; if all labels
      are equal, every score is next to that label.
    - Rows that repeat an id each get a score; an empty table stays empty.
    """
    chosen = (
        labels.where(train_on & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Broadcast: at most max_training_rows ids and labels.
    training = texts.join(F.broadcast(chosen), "id").select("text", "label").persist()
    model = fit_toxicity(training)
    training.unpersist()
    known: dict[str, tuple[str, ...]] = {}

    def scored(batch: list[str]) -> dict[str, pa.Array]:
        return {"score": pa.array(model.scores(batch, known), pa.float64())}

    return map_texts(docs, id_col, text_col, "score double", scored).withColumnRenamed("id", id_col)
