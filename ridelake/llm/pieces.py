"""Encoding texts as SentencePiece BPE ids and decoding ids, in time linear in the text.

Byte-pair encoding merges neighbours, best score first. Its result has two
properties that avoid the merging: whatever follows, the ids of a prefix begin the
ids of the text up to the last id, and a row of pieces is the encoding of its text
whenever each pair of neighbours is the encoding of theirs. So every prefix has one
last piece. An automaton lists the pieces that end at each character; the one whose
neighbour before it is the last piece of the prefix before it, and which is
compatible with that neighbour, is entered in a table. The ids are read from the
table backwards.

A text is first cut into words where no piece of the vocabulary spans the cut, and
each worker process keeps the ids of words it has met.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import map_texts

BLANK = "▁"
# Words and pairs of pieces kept by one worker process: about 150 bytes each.
KEPT = 400_000
# Ways to cut a text into words, finest first: before blanks and between letters and other
# characters, before blanks only, not at all. No merge crosses a cut that leaves every piece whole.
CUTS = [
    regex.compile(cut)
    for cut in (
        rf"{BLANK}*\p{{L}}+|{BLANK}*[^\p{{L}}{BLANK}]+|{BLANK}+",
        f"{BLANK}*[^{BLANK}]+|{BLANK}+",
        r"[\s\S]+",
    )
]
# Kinds of pieces in a model file: normal, unknown, control, user-defined, unused, byte.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback and unchanged characters."""

    def __init__(self, model_file: str, kept: int = KEPT) -> None:
        from ahocorasick import Automaton
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        plain = rules.escape_whitespaces and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        kinds = {p.type for p in model.pieces}
        if (
            trained.model_type != trained.BPE
            or trained.treat_whitespace_as_suffix
            or rules.precompiled_charsmap
            or not plain
            or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or BYTE not in kinds
        ):
            raise ValueError(f"not a BPE model with byte fallback and unchanged characters: {model_file}")
        self.end_id = trained.eos_id
        self.kept = kept
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.spelled = [self._spelled(p, trained.unk_surface) for p in model.pieces]
        self.controls = {i for i, p in enumerate(model.pieces) if p.type == CONTROL}
        self.blank_first = {i for i, p in enumerate(model.pieces) if p.piece.startswith(BLANK)}
        self.cut = next(cut for cut in CUTS if all(cut.fullmatch(p) for p in self.ids))
        self.automaton = Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    @staticmethod
    def _spelled(piece, unknown: str) -> bytes:
        """The bytes that an id stands for."""
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        text = {CONTROL: "", UNKNOWN: unknown}.get(piece.type, piece.piece.replace(BLANK, " "))
        return text.encode()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, best score first, then leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when they meet."""
        return self.merged(left + right) == [left, right]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; characters that no piece holds stand for themselves."""
        last = [""] * (len(text) + 1)  # stays empty after an unknown character, which nothing merges with
        tested = self.fits
        for end, piece in self.automaton.iter(text):
            if last[end + 1]:
                continue
            before = last[end + 1 - len(piece)]
            if before:
                pair = (before, piece)
                fits = tested.get(pair)
                if fits is None:
                    fits = tested[pair] = self.compatible(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        found, end = [], len(text)
        while end:
            found.append(last[end] or text[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without an end id, as little-endian 32-bit integers."""
        if len(self.fits) > self.kept:
            self.fits.clear()
        if len(self.words) > self.kept:
            self.words.clear()
        words = self.cut.findall(BLANK + text.replace(" ", BLANK)) if text else []
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[w] for w in words])

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the blank that encoding puts in front is left out, as are control ids."""
        spelled = self.spelled
        while ids and ids[-1] in self.controls:
            ids = ids[:-1]
        runs = [ids] if ids else []
        if not self.controls.isdisjoint(ids):
            runs = [list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join([b"".join([spelled[i] for i in run]).decode("utf-8", "replace-each-byte") for run in runs])
        return text[1:] if runs and runs[0][0] in self.blank_first else text


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The process's model of a file; later tasks of the worker use it again."""
    return PieceModel(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the ids of each whole text, followed by the model's end id.

    - A null text counts as empty and has the end id only.
    - Characters outside the vocabulary become the ids of their bytes.
    - Ids of documents pass through unchanged, null and repeated ones too; an empty
      table gives an empty result; other columns are not read.
    """

    def encoded(texts: list[str]) -> dict[str, pa.Array]:
        model = piece_model(model_file)
        end = pack("<i", model.end_id)
        ids = [model.encode(t) + end for t in texts]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)}

    return map_texts(docs, id_col, text_col, "ids array<int>", encoded).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, ids, text``: the text that each row's ids stand for.

    - Null or no ids give an empty text; null ids inside a row stand for nothing.
    - Bytes that form no character become U+FFFD each.
    - Ids outside the vocabulary stop the job.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            rows = batch.column("ids")
            # One row's ids at a time become Python numbers. A null row is an empty one.
            ids, ends = rows.values.fill_null(model.end_id).to_numpy(), rows.offsets.to_numpy()
            texts = (model.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:]))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "ids": rows, "text": pa.array(texts, pa.string())})

    kind = tokens.schema[id_col].dataType.simpleString()
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decoded, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)
