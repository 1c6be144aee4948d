"""SimHash near-duplicates, found by a self-join of binary tries.

A document's fingerprint has 64 bits; bit b is set when over half of the hashes
of its word shingles have it set. Fingerprints differing in few bits belong to
near-duplicates.

The self-join walks pairs of trie nodes together, adding up differing bits, and
leaves a pair as soon as the sum exceeds the budget. To deal the walk out, the
fingerprint is cut into more blocks of bits than may differ: with one more, two
linked fingerprints agree on at least one whole block, with two more on two. One
trie is rooted at each choice of so many blocks, and since its root pairs must be
equal, every root value is a run of its own. The more fingerprints there are, the
more blocks make up a root, so that runs do not grow; large runs are split further. A run returns at most one link per
fingerprint, enough to keep it connected, and never a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.runs import deal_runs, merge_labels, whole_runs
from ridelake.llm.text import map_texts
from ridelake.operators.algorithms import connected_components
from ridelake.sources.workspace import materialize

BITS = 64
SEED = 42
# Shingles of one text that are hashed and counted at a time.
SHINGLES_AT_ONCE = 1 << 15
# Node pairs of the walk held at a time.
PAIRS_AT_ONCE = 1 << 17


def _fingerprint(text: str, shingle_words: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    if len(words) > shingle_words:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        last = len(words) - shingle_words + 1
        spans = list(zip(starts[:last].tolist(), ends[shingle_words - 1 :].tolist()))
    else:
        joined = b" ".join(words)
        spans = [(0, len(joined))]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[i : i + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id, fingerprint``: the SimHash of each whole text as a signed 64-bit integer.

    Words are runs of characters other than ASCII blanks, A to Z in lower case.
    Every shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """

    def hashed(texts: list[str]) -> dict[str, pa.Array]:
        codes = np.array([_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"fingerprint": pa.array(codes.view(np.int64))}

    return map_texts(docs, id_col, text_col, "fingerprint long", hashed)


def roots_for(fingerprints: int, max_bits: int, run_rows: int) -> int:
    """How many blocks a root needs to keep runs of so many fingerprints under ``run_rows`` on average."""
    equal = 1
    while fingerprints >> (BITS * equal // (max_bits + equal)) > run_rows:
        equal += 1
    return equal


def roots(max_bits: int, equal: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each trie the bits of its root, and the fingerprint's ``(first bit, width)`` blocks with the root's in front.

    There are ``max_bits + equal`` blocks, and ``equal`` of them make up a root.
    """
    n = max_bits + equal
    blocks = [(BITS * i // n, BITS * (i + 1) // n - BITS * i // n) for i in range(n)]
    made = []
    for chosen in combinations(blocks, equal):
        made.append((sum(width for _, width in chosen), [*chosen, *[b for b in blocks if b not in chosen]]))
    return made


def _reordered(code: Column, blocks: list[tuple[int, int]]) -> Column:
    """The code's blocks of bits in another order."""
    made, at = F.lit(0).cast("long"), 0
    for first, width in blocks:
        block = F.shiftrightunsigned(F.shiftleft(code, first), BITS - width)
        at += width
        made = made.bitwiseOR(F.shiftleft(block, BITS - at))
    return made


def trie_links(codes: np.ndarray, side: np.ndarray, starts: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Label each code by the first code of its component, within runs that agree on the first ``depth`` bits.

    ``codes`` are unsigned and sorted within ``(run, side)``; ``starts`` holds the
    start of every run and the length. Where a run has two sides, only codes of
    different sides are compared. A trie node is a range of sorted codes with a
    common prefix, so its two children are found by counting set bits.
    """
    labels = np.arange(len(codes))
    if len(codes) < 2:
        return labels
    lo, hi = starts[:-1], starts[1:]
    changes = np.append(0, np.cumsum(side[1:] != side[:-1]))
    two = side[lo] != side[hi - 1]
    # The second side begins where the side first changes inside the run.
    middle = np.where(two, np.searchsorted(changes, changes[lo], side="right"), hi)
    pairs = np.stack([lo, middle, np.where(two, middle, lo), hi, np.zeros_like(lo)])
    stack = [(depth, pairs[:, hi - lo > 1])]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        a0, a1, b0, b1, differ = pairs
        same = a0 == b0
        leaf = ~same & (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            x, y = a0[leaf], b0[leaf]
            near = np.bitwise_count(codes[x] ^ codes[y]) <= max_bits
            merge_labels(labels, x[near], y[near])
        inner = ~leaf & ~(same & (a1 - a0 == 1))
        if bit == BITS:  # equal codes on both sides of a run
            merge_labels(labels, *_all_with_first(pairs[:, inner]))
            continue
        if not inner.any():
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((codes >> np.uint64(BITS - 1 - bit)) & np.uint64(1))).astype(np.int64)
        a0, a1, b0, b1, differ = pairs[:, inner]
        same, count = a0 == b0, ones[bit]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = ~same
        children = np.concatenate(
            [
                np.stack([a0, am, b0, bm, differ]),
                np.stack([am, a1, bm, b1, differ]),
                np.stack([a0, am, bm, b1, differ + 1]),
                np.stack([am, a1, b0, bm, differ + 1])[:, other],
            ],
            axis=1,
        )
        a0, a1, b0, b1, differ = children
        stack.append((bit + 1, children[:, (a1 > a0) & (b1 > b0) & (differ <= max_bits)]))
    return labels


def _all_with_first(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every position of both ranges with the first position of the first range."""
    a0, a1, b0, b1, _ = pairs
    n = (a1 - a0) + (b1 - b0)
    first = np.repeat(a0, n)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    in_a = step < np.repeat(a1 - a0, n)
    return first, np.where(in_a, first + step, np.repeat(b0 - (a1 - a0), n) + step)


def simhash_links(codes: DataFrame, max_bits: int, block_rows: int = 4096, equal: int = 1) -> DataFrame:
    """Links ``src, dst`` that join all of ``id, fingerprint`` whose fingerprints differ in at most ``max_bits`` bits.

    Fingerprints must be distinct; ``equal`` blocks make up the root of a trie. The links connect exactly the rows that a list
    of all such pairs would connect.
    """
    tries = roots(max_bits, equal)
    turned = [
        F.struct(F.lit(i).alias("trie"), _reordered(F.col("fingerprint"), blocks).alias("code"), F.lit(width).alias("width"))
        for i, (width, blocks) in enumerate(tries)
    ]
    rows = (
        codes.select("id", F.explode(F.array(*turned)).alias("t"))
        .select("id", "t.trie", "t.code", "t.width")
        .withColumn("root", F.expr("shiftrightunsigned(code, 64 - width)"))
    )
    shared = rows.groupBy("trie", "root").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trie", "root")
    dealt = deal_runs(rows.join(shared, ["trie", "root"], "left_semi"), ["trie", "root"], F.col("code"), block_rows)
    keys = ["trie", "root", "low", "high"]
    depth = min(width for width, _ in tries)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_runs(batches, keys, 1 << 17):
            run = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            code = frame["code"].to_numpy().view(np.uint64)
            side = frame["block"].to_numpy()
            order = np.lexsort((code, side, run))
            labels = trie_links(code[order], side[order], starts, depth, max_bits)
            ids = frame["id"].to_numpy()[order]
            linked = labels != np.arange(len(labels))
            yield pd.DataFrame({"src": ids[linked], "dst": ids[labels[linked]]})

    return dealt.select("id", "code", "block", *keys).mapInPandas(joined, "src long, dst long")


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    block_rows: int = 4096,
) -> DataFrame:
    """For every row, its fingerprint and the smallest id among its near-duplicates.

    Returns ``id_col, fingerprint, component_id``, the fingerprint as 16 hex
    digits. Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and near-duplicates are all that links connect.

    - A null text and a text without words have fingerprint 0, linked like any other.
    - Documents with the same fingerprint share a component without being paired.
    - Ids are integers; rows with a null id get the component of the other
      documents with their fingerprint, or null if there are none.
    - Rows that repeat an id with different texts join the components of both.
    - An empty table gives an empty result; other columns are not read.
    """
    hashed = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = materialize(hashed.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")))
    named = classes.where("id IS NOT NULL")
    # One vertex for each fingerprint: its smallest id.
    links = simhash_links(named, max_bits, block_rows, roots_for(named.count(), max_bits, block_rows))
    components = connected_components(named.select("id"), links)
    found = named.join(components, "id").select("fingerprint", F.col("component").alias("component_id"))
    return hashed.join(found, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
