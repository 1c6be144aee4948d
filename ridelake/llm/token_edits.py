"""Token counts of documents that are being edited, without encoding them again.

A document's pre-tokens (each run of characters with the white space before it)
are the leaves of a segment tree that sums characters and tokens. An edit finds
its leaves from the top by character position. Only they and one neighbour on
each side, with which the edit may have joined or parted them, are cut into
pre-tokens and encoded again; then the sums above them are brought up to date.

Leaves are spread out with free places between them. An edit that brings more
pre-tokens than there are free places spreads the leaves around it anew, over as
small a part of the tree as has room; moved leaves keep their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tokens import SPACE, RunEncoder, run_encoder

PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class CountedText:
    """A text as a segment tree over its pre-tokens; node i has the children 2i and 2i + 1."""

    def __init__(self, text: str, encoder: RunEncoder) -> None:
        self.encoder = encoder
        self.encoded = 0
        self._build(*self._counted(text))

    def _counted(self, text: str) -> tuple[list[str], np.ndarray]:
        """The pre-tokens of a text, and the characters and tokens of each."""
        found = PRE_TOKEN.findall(text)
        self.encoded += len(found)
        sums = np.zeros((len(found), 2), np.int64)
        sums[:, 0] = np.fromiter(map(len, found), np.int64, len(found))
        # One run for each pre-token, but for white space at the end, which has no ids.
        ids = self.encoder.coded(self.encoder.runs(text))
        sums[: len(ids), 1] = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return found, sums

    def _build(self, leaves: list[str], sums: np.ndarray) -> None:
        self.size = 2 << len(leaves).bit_length()
        self.leaves = [""] * self.size
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self._spread(0, self.size, leaves, sums)

    def _spread(self, start: int, stop: int, leaves: list[str], sums: np.ndarray) -> None:
        """Put leaves evenly into the places from ``start`` to ``stop`` and add up the nodes above."""
        places = start + np.arange(len(leaves)) * (stop - start) // max(len(leaves), 1)
        self.leaves[start:stop] = [""] * (stop - start)
        for place, leaf in zip(places.tolist(), leaves):
            self.leaves[place] = leaf
        first, last = self.size + start, self.size + stop - 1
        self.sums[first : last + 1] = 0
        self.sums[self.size + places] = sums
        while first > 1:
            first, last = first // 2, last // 2
            below = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = below[::2] + below[1::2]

    @property
    def char_count(self) -> int:
        return int(self.sums[1, 0])

    @property
    def token_count(self) -> int:
        return int(self.sums[1, 1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf(self, position: int) -> tuple[int, int]:
        """The place of the leaf that holds a character, and where that leaf starts in the text."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[node, 0])
            if position - start >= left:
                start += left
                node += 1
        return node - self.size, start

    def _filled(self, start: int, stop: int) -> np.ndarray:
        return start + self.sums[self.size + start : self.size + stop, 0].nonzero()[0]

    def _replace(self, first: int, stop: int, leaves: list[str], sums: np.ndarray) -> None:
        """Put leaves in place of those from ``first`` to ``stop``.

        Where they don't fit, leaves around them move too. The wider the part that
        is spread anew, the more of it must stay free, so that wide parts are rarely
        spread: the cost of an edit grows with the logarithm of the text.
        """
        around = 0
        while True:
            low, high = max(0, first - around), min(self.size, stop + around)
            before, after = self._filled(low, first), self._filled(stop, high)
            count = len(before) + len(leaves) + len(after)
            fits = count <= (high - low) * (1 - around.bit_length() / (2 * self.size.bit_length()))
            if fits or high - low == self.size:
                break
            around = 2 * around or 1
        leaves = [*map(self.leaves.__getitem__, before), *leaves, *map(self.leaves.__getitem__, after)]
        sums = np.concatenate([self.sums[self.size + before], sums, self.sums[self.size + after]])
        if fits:
            self._spread(low, high, leaves, sums)
        else:
            self._build(leaves, sums)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; positions past the end mean the end."""
        length = self.char_count
        start = min(max(start, 0), length)
        end = min(start + max(removed, 0), length)
        first, offset = self._leaf(max(0, start - 1)) if length else (0, 0)
        last = self._leaf(min(end, length - 1))[0] if length else 0
        touched = "".join(self.leaves[first : last + 1])
        changed = touched[: start - offset] + inserted + touched[end - offset :]
        self._replace(first, last + 1, *self._counted(changed))


def count_edited(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits"
) -> DataFrame:
    """Apply each document's edits in order and count its tokens before and after.

    ``edits_col`` is an array of ``start, removed, inserted``: how many characters
    to replace from which position, counted in the text as earlier edits left it,
    and by what. Returns ``id_col, edits, tokens_before, tokens_after,
    chars_after, encoded``, the last being the pre-tokens that were encoded.

    - A null text counts as empty, null edits as none; a null field of an edit
      counts as 0 or empty.
    - Positions outside the text mean its nearest end.
    - Rows that repeat an id are counted one by one; an empty table stays empty.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = CountedText(text or "", encoder)
                before = tree.token_count
                edits = [e for e in edits or [] if e]
                for e in edits:
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((len(edits), before, tree.token_count, tree.char_count, tree.encoded))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            names = ["edits", "tokens_before", "tokens_after", "chars_after", "encoded"]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **dict(zip(names, map(pa.array, columns)))})

    edit = "array<struct<start: bigint, removed: bigint, inserted: string>>"
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(edits_col).cast(edit).alias("edits")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        counted, f"id {kind}, edits long, tokens_before long, tokens_after long, chars_after long, encoded long"
    ).withColumnRenamed("id", id_col)
