"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

from ridelake.llm.repetition import periodic_runs


def has_period(words: list[str], q: int) -> bool:
    return all(a == b for a, b in zip(words, words[q:]))


def every_run(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """All runs, by growing every stretch that repeats with each period."""
    runs = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if len(run) >= max(min_length, 2 * q) and not any(has_period(run, p) for p in range(1, q)):
                runs.add((start, len(run), q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeats = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def random_words(rng: random.Random) -> list[str]:
    words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randrange(40))
    if words and rng.random() < 0.5:  # a repeated end
        tail = words[rng.randrange(len(words)) :][: rng.randint(1, 9)]
        words += tail * rng.randint(1, 8)
    return words


def test_runs_equal_those_of_a_full_search(spark):
    rng = random.Random(1)
    texts = [random_words(rng) for _ in range(400)]
    docs = spark.createDataFrame([(i, "\n ".join(t), "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    for min_length in (12, 2, 5):
        for row in periodic_runs(docs, min_length=min_length).collect():
            words = texts[row.doc_id]
            expected = every_run(words, min_length)
            assert [tuple(r) for r in row.runs] == expected
            assert row.collapsed == without_repeats(words, expected)


def test_long_and_odd_rows(spark):
    period = [f"w{i}" for i in range(30_000)]
    rows = [(1, " ".join(["one"] * 100_000)), (2, " ".join(period * 3)), (None, None), (3, ""), (3, ""), (4, " \t")]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 100_000, 1)] and found[1].collapsed == "one"
    assert [tuple(r) for r in found[2].runs] == [(0, 90_000, 30_000)] and found[2].collapsed == " ".join(period)
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (None, 3, 4))
    assert periodic_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []
