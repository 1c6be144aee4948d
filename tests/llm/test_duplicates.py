"""Exact, SimHash and embedding deduplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.queries import EXACT_DUPLICATE_DOCUMENTS_SQL
from ridelake.llm.runs import merge_labels
from ridelake.llm.simhash import roots, roots_for, simhash_duplicates, simhash_links
from ridelake.llm.vector_dedup import hash_tables, near_duplicate_vectors

# Odd documents: null, empty, blank, repeated, and columns named like the results.
ODD = [
    (1, "Same TEXT", "x"), (2, "same text", "y"), (3, None, None), (4, "", "z"), (5, " \n", "z"),
    (6, "É stays", "z"), (7, "é stays", "z"), (8, "same text", "y"), (8, "same text", "y"), (9, "word " * 30_000, "z"),
]
DOCS = "doc_id long, text string, keep_id string"


def components(n: int, linked) -> list[int]:
    labels = np.arange(n)
    pairs = [(i, j) for i in range(n) for j in range(i) if linked(i, j)]
    merge_labels(labels, np.array([p[0] for p in pairs], int), np.array([p[1] for p in pairs], int))
    return labels.tolist()


def test_exact_duplicates_match_sql(spark):
    documents = spark.createDataFrame(ODD, DOCS).toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    expected = sorted(con.sql(EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall())
    assert sorted(map(tuple, exact_duplicates(spark.createDataFrame(ODD, DOCS), keep="largest").collect())) == expected


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    weak = exact_duplicates(docs, content_hash=lambda text: F.length(text) % 2)
    assert sorted(map(tuple, weak.collect())) == sorted(map(tuple, exact_duplicates(docs).collect()))


def test_empty_tables_stay_empty(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert simhash_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark):
    pick = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(300)]
        for _ in range(4):
            words[pick.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = [*((i, t, None) for i, t in enumerate(texts, 100)), *ODD[:8]]
    codes = [fingerprint(t) for _, t, _ in rows]
    labels = components(len(rows), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    smallest = {c: min(r[0] for r, x in zip(rows, labels) if x == c) for c in labels}
    expected = sorted((r[0], f"{code:016x}", smallest[c]) for r, code, c in zip(rows, codes, labels))
    assert sorted(map(tuple, simhash_duplicates(spark.createDataFrame(rows, DOCS)).collect())) == expected


@pytest.mark.parametrize("block_rows,equal", [(5, 1), (4096, 1), (5, 2), (4096, 3)])
def test_trie_join_finds_every_link_in_large_runs(spark, block_rows, equal):
    # Fingerprints around a few centres, so that many share whole blocks of bits.
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(4)]
    codes = list({pick.choice(centres) ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(7))) & (1 << 64) - 1 for _ in range(250)})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    named = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    links = simhash_links(named, 4, block_rows, equal).collect()
    labels = np.arange(len(codes))
    merge_labels(labels, np.array([r.src for r in links]), np.array([r.dst for r in links]))
    assert labels.tolist() == components(len(codes), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)


def test_runs_stay_small_as_tables_grow():
    for power in range(8, 45, 4):
        equal = roots_for(1 << power, 4, 4096)
        width = min(width for width, _ in roots(4, equal))
        assert (1 << power) / 2**width <= 4096 and len(roots(4, equal)) <= 126
        tables, bits = hash_tables(1 << power, 0.98, 2048)
        assert (1 << power) / 2**bits <= 4096 or bits == 31
        missed = (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** tables
        assert missed <= 1 / 1400 and tables <= 60


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_vectors_match_brute_force(spark, block_rows):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((8, 16))
    vectors = (centres[draw.integers(0, 8, 120)] + 0.06 * draw.standard_normal((120, 16))).astype(np.float32)
    vectors[10:14] = vectors[10]  # exact copies
    vectors[20] = 3 * vectors[21]
    rows = [(i, v.tolist(), int(i % 2) if i > 30 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0].tolist(), None)]
    schema = "vec_id long, embedding array<float>, label int"
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, schema), block_rows=block_rows).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in rows[:120]], [r[2] for r in rows[:120]])
    assert sum(got[i].n_links for i in range(120)) >= 0.99 * (near.sum() - 120)
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(120))
    assert [got[i].component_id for i in range(120)] == components(120, lambda i, j: near[i, j])
    assert all((got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True) for r in rows[120:])


def test_digest_is_of_the_lowered_text(spark):
    row = exact_duplicates(spark.createDataFrame([(1, "AbÉ", None)], DOCS)).first()
    assert row.text_sha256 == hashlib.sha256("abÉ".encode()).hexdigest()
