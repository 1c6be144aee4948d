"""Token ids of whole texts, with the ids of repeated words kept between texts.

The byte-pair tokenizer used here never merges across white space, nor across
the pieces its pattern cuts (letters, single digits, other signs). So the ids of
a text are the ids of its runs between white space, one after the other, and the
ids of a run are those of its pieces. Most runs and pieces repeat: each worker
process keeps those it has met and asks the tokenizer's model only for new ones.
Runs outside plain Latin text go through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import regex

# Unicode white space, as the tokenizer's pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters that str.split() takes for white space although they are not.
SEPARATORS = re.compile("[\x1c-\x1f]")
RUN = re.compile(f"[^{SPACE}]+")

# The tokenizer's own split pattern.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Printable characters whose normal form and lower case depend on nothing around them.
PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
# What the names of special tokens begin with.
SPECIAL = "<|"
# Signs that most often end a run of letters.
STOPS = ".,:;!?)"

# Runs, and as many pieces, kept by one worker process: about 150 bytes each. Frequent
# ones soon come back after a clearing, and rare ones are seldom asked for again.
KEPT = 200_000


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class RunEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str, kept: int = KEPT) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.kept = kept
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def runs(text: str) -> list[str]:
        """The text's runs of characters other than white space."""
        return RUN.findall(text) if SEPARATORS.search(text) else text.split()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            found = self.model.tokenize(spelled)
            ids = pack(f"<{len(found)}I", *[t.id for t in found])
            self.pieces[piece] = ids
        return ids

    def _run(self, run: str) -> bytes:
        if PLAIN.fullmatch(run):
            if run.isalpha():
                return self._piece(run.lower())
            if run[-1] in STOPS and run[:-1].isalpha():
                return self._piece(run[:-1].lower()) + self._piece(run[-1])
            if SPECIAL not in run:
                return b"".join(map(self._piece, PIECE.findall(run.lower())))
        ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def coded(self, runs: list[str]) -> list[bytes]:
        """The ids of each run."""
        for kept in (self.known, self.pieces):
            if len(kept) > self.kept:
                kept.clear()
        known = self.known
        for run in set(runs).difference(known):
            known[run] = self._run(run)
        return [known[r] for r in runs]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(self.coded(self.runs(text)))


@lru_cache(maxsize=4)
def run_encoder(tokenizer_file: str) -> RunEncoder:
    """The process's encoder for a tokenizer file; reused by later tasks of the worker."""
    return RunEncoder(tokenizer_file)
