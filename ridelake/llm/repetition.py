"""Stretches of a text that repeat themselves: every maximal periodic run of words.

A run of period q that starts at word i has the same words from i as from i + q, at
least q of them. Suffixes are therefore sorted, and the lengths of the beginnings
that neighbours share are gone through in descending order, uniting the classes of
both suffixes as Kruskal's algorithm unites trees. A class keeps its positions in
order. When two classes meet over l shared words and two positions become neighbours
at a distance of at most l, these two are the start of a run and its first repeat,
or lie further on in the same run. Only the start has different words before both.

Half of a run's words at least are shared by two of its positions, so only texts in
which so many words in a row occur twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.text import map_texts

# Words of several texts that are searched together.
WORDS_AT_ONCE = 1 << 19
# Positions in one block of an ordered class, at most twice as many.
BLOCK = 512

Run = tuple[int, int, int]  # start, length, period


class OrderedPositions:
    """A set of positions in ascending order, kept in short blocks so that additions stay cheap."""

    def __init__(self, position: int) -> None:
        self.blocks = [[position]]
        self.lasts = [position]
        self.size = 1

    def __iter__(self):
        for block in self.blocks:
            yield from block

    def add(self, position: int) -> None:
        at = min(bisect_left(self.lasts, position), len(self.blocks) - 1)
        block = self.blocks[at]
        block.insert(bisect_left(block, position), position)
        self.lasts[at] = block[-1]
        self.size += 1
        if len(block) > 2 * BLOCK:
            self.blocks[at : at + 1] = [block[:BLOCK], block[BLOCK:]]
            self.lasts[at : at + 1] = [block[BLOCK - 1], block[-1]]

    def around(self, position: int) -> tuple[int | None, int | None]:
        """The positions next to a member on both sides."""
        at = bisect_left(self.lasts, position)
        block = self.blocks[at]
        i = bisect_left(block, position)
        before = block[i - 1] if i else self.blocks[at - 1][-1] if at else None
        if i + 1 < len(block):
            return before, block[i + 1]
        return before, self.blocks[at + 1][0] if at + 1 < len(self.blocks) else None


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in an order that keeps equal beginnings together, and the words each shares with the next.

    The last word must occur once. Suffixes are told apart by their first 1, 2, 4, ...
    words; the classes of every step are kept to find the shared lengths.
    """
    classes = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    step, n = 1, len(words)
    while classes[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)  # past the end, where all suffixes differ already
        ahead[:-step] = classes[-1][step:]
        pairs = classes[-1].astype(np.int64) * n + ahead
        classes.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.empty(n, np.int64)
    order[classes[-1]] = np.arange(n)
    shared = np.zeros(n - 1, np.int64)
    for level in reversed(classes[:-1]):
        same = level[order[:-1] + shared] == level[order[1:] + shared]
        shared += same * step // 2
        step //= 2
    return order, shared


def find_runs(words: np.ndarray, min_length: int) -> list[Run]:
    """All runs of at least ``min_length`` words, in no order; the last word must occur once.

    A run is a stretch with smallest period q and at least 2q words that no
    neighbouring word extends.
    """
    order, shared = sorted_suffixes(words)
    joins = np.flatnonzero(shared >= max(1, (min_length + 1) // 2))
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    before = [None, *words[:-1].tolist()]
    classes: dict[int, OrderedPositions] = {}
    runs: list[Run] = []
    for a, b, length in zip(order[joins].tolist(), order[joins + 1].tolist(), shared[joins].tolist()):
        small = classes.get(a) or OrderedPositions(a)
        large = classes.get(b) or OrderedPositions(b)
        if small.size > large.size:
            small, large = large, small
        if large.size == 1:
            classes[next(iter(large))] = large
        new = list(small)
        for position in new:
            large.add(position)
        for position in new:
            left, right = large.around(position)
            for i, j, other in ((left, position, left), (position, right, right)):
                if other is None or classes.get(other) is not large:  # neighbours already, or just added as well
                    continue
                period = j - i
                if period <= length and period + length >= min_length and before[i] != before[j]:
                    runs.append((i, period + length, period))
        for position in new:
            classes[position] = large
    return runs


def _repeats(words: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """The numbers of all texts in which ``length`` words in a row seem to occur twice, and few others."""
    if len(words) <= length:
        return text[:0]
    with np.errstate(over="ignore"):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        codes = text[: len(words) - length + 1].astype(np.uint64)
        for i in range(length):
            codes = codes * np.uint64(0xD6E8FEB86659FD93) + mixed[i : len(words) - length + 1 + i]
    order = np.argsort(codes)
    twice = codes[order][1:] == codes[order][:-1]
    return np.unique(text[order[1:][twice]])


def _runs_of_texts(texts: list[list[bytes]], min_length: int) -> list[list[Run]]:
    """The runs of each text by start, then period."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(t) + 1 for t in texts])
    words = np.empty(lengths.sum(), np.int64)
    starts = np.append(0, np.cumsum(lengths))
    for words_of, start in zip(texts, starts.tolist()):
        words[start : start + len(words_of)] = list(map(numbers.__getitem__, words_of))
    # A word of its own ends every text.
    words[starts[1:] - 1] = len(numbers) + np.arange(len(texts))
    text = np.repeat(np.arange(len(texts)), lengths)
    found: list[list[Run]] = [[] for _ in texts]
    for i in _repeats(words, text, max(1, (min_length + 1) // 2)).tolist():
        found[i] = sorted(find_runs(words[starts[i] : starts[i + 1]], min_length), key=lambda r: (r[0], r[2]))
    return found


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words outside the repeats of runs, joined by one space."""
    if runs:
        covered = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            covered[start + period] += 1
            covered[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()
        words = [words[i] for i in kept]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repeats.

    Returns ``id_col, runs, collapsed``. ``runs`` lists ``start, length, period`` in
    words, numbered from 0, ordered by start, then period; each run has at least
    ``min_length`` words and two periods. ``collapsed`` joins the words by single
    spaces and leaves out those that a run holds after its first period.

    - Words are runs of characters other than ASCII blanks; upper and lower case differ.
    - A null text counts as empty: no runs and an empty text.
    - Ids pass through unchanged, null and repeated ones too; an empty table gives
      an empty result; other columns are not read.
    """

    def searched(texts: list[str]) -> dict[str, pa.Array]:
        runs: list[list[Run]] = []
        collapsed: list[bytes] = []
        part: list[list[bytes]] = []
        held = 0
        for i, text in enumerate(texts, 1):
            part.append(text.encode().split())  # of bytes: splits at ASCII blanks only
            held += len(part[-1])
            if held >= WORDS_AT_ONCE or i == len(texts):
                found = _runs_of_texts(part, min_length)
                runs += found
                collapsed += map(_collapsed, part, found)
                part, held = [], 0
        columns = np.array([r for rs in runs for r in rs], np.int64).reshape(-1, 3).T
        structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        offsets = np.append(0, np.cumsum([len(rs) for rs in runs]))
        return {
            "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
            "collapsed": pa.array(collapsed, pa.string()),
        }

    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_texts(docs, id_col, text_col, fields, searched).withColumnRenamed("id", id_col)
