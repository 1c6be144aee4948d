"""WARC archives, extraction, classifiers, mixing, packing and token counts on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridelake.llm.html_text import extract_text
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import fullest, pack_documents
from ridelake.llm.quality import score_quality
from ridelake.llm.queries import tokenizer_file
from ridelake.llm.token_edits import CountedText, count_edited
from ridelake.llm.tokens import RunEncoder, run_encoder
from ridelake.llm.toxicity import fit_toxicity, score_toxicity
from ridelake.llm.warc import mark_revisits, read_warc, write_warc

DOCS = "doc_id long, text string, source string, score string"
ODD_TEXTS = [None, "", " \n\t", "ÀÉ ﬁ İstanbul ΣΑΣ", "x\x1cy\x85z　q", "don't I'LL <|endoftext|>", "🙂 ok", "long " * 9000]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.parametrize("split_bytes", [50, 1000, 64 << 20])
def test_archives_come_back_whole_however_they_are_split(spark, split_bytes):
    pick = random.Random(1)
    # Random bytes with the gzip magic among them, which a reader must not take for a record.
    noisy = b"".join(pick.randbytes(40) + b"\x1f\x8b\x08" for _ in range(60))
    payloads = [noisy, b"a" * 200, b"a" * 200, b"short", b"short", None, b"\r\n\r\nWARC/1.1\r\n"]
    rows = [(i, None if i == 1 else f"http://made.up/{i} é", p) for i, p in enumerate(payloads)]
    folder = tempfile.mkdtemp(prefix="ridelake-warc-") + "/archives"
    write_warc(mark_revisits(spark.createDataFrame(rows, "record_id long, uri string, payload binary")), folder)
    got = {int(r.record_id): r for r in read_warc(spark, folder, split_bytes).collect()}
    assert len(got) == len(rows) == read_warc(spark, folder, split_bytes).count()
    assert (got[2].record_type, got[2].refers_to, got[2].payload_bytes) == ("revisit", "1", 200)
    assert got[2].payload_digest == got[1].payload_digest
    assert all(bytes(got[i].payload) == (p or b"") for i, p in enumerate(payloads) if i != 2)


def test_main_text_without_the_rest_of_the_page(spark):
    # Made-up pages.
    page = (
        '<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1>'
        "<p>First   part<br>goes on.<p>Second part.<script>x()</script></article><section class='comments'><p>Nice one, thanks!"
        "</p></section><footer>Imprint</footer></body></html>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "only &lt;text&gt;"), (5, "<div><p"), (5, "<ul></p></ul>")]
    got = [(r.page_id, r.text) for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()]
    assert got[0] == (1, "A & B\nFirst part goes on.\nSecond part.")
    assert got[1:4] == [(2, ""), (3, ""), (4, "only <text>")] and len(got) == 6


def test_attributes_count_by_their_whole_name(spark):
    # Made-up pages.
    text = "<p>A long way <a href='/hidden-gems' title='id=footer class=advert'>to the gems</a> of the valley, told in one go.</p>"
    starts = ['data-slug="hidden-valley"', 'data-hidden="false"', "class='post' data-class='footer'", "HIDDEN", "hidden=''"]
    rows = [(i, f"<article {start}>{text}</article>") for i, start in enumerate(starts)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    whole = "A long way to the gems of the valley, told in one go."
    assert got == {0: whole, 1: whole, 2: whole, 3: "", 4: ""}


def test_formulas_are_kept_once(spark):
    # Made-up pages: MathML alone, with a drawn form before or after it, a drawn form alone, and MathML behind a picture.
    math = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mi>b</mi></mrow><annotation>a=b</annotation></semantics></math>"
    read, drawn = f"<span class='katex-mathml'>{math}</span>", "<span aria-hidden='true'><span class='base'>a=</span>b</span>"
    pictured = f"<span class='mathml' style='display: none'>{math}</span><img aria-hidden='true'>"
    formulas = [math, *(f"<span class='katex'>{f}</span>" for f in (read + drawn, drawn + read, drawn, pictured))]
    rows = [(i, f"<article><p>It is known that {f} holds everywhere in the world.</p></article>") for i, f in enumerate(formulas)]
    got = [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()]
    assert got == ["It is known that a=b holds everywhere in the world."] * 5


def labelled(spark, bad, good, n=300):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(bad if i % 3 == 0 else good, k=40)), None, None) for i in range(n)]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)], "doc_id long, label int")
    return spark.createDataFrame(rows, DOCS), labels


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_classifiers_on_held_out_documents(spark, score):
    docs, labels = labelled(spark, ["HORRID!!", "of", "the"], [f"word{i}" for i in range(50)])
    got = {r.doc_id: r.score for r in score(docs, labels, F.col("doc_id") >= 100, label_col="label").collect()}
    assert len(got) == 308 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in range(100)]) > 0.95
    assert all(r.score == 0.5 for r in score(docs, labels, F.lit(False), label_col="label").collect())
    assert score(docs.limit(0), labels, F.lit(True), label_col="label").count() == 0


def test_identity_terms_get_no_weight_of_their_own(spark):
    # Made up so that one group is named in most toxic texts and the other in none.
    pick = random.Random(6)
    rows = []
    for i in range(400):
        toxic = i % 2
        words = [*pick.choices([f"w{k}" for k in range(40)], k=12), "muslims" if toxic and i % 10 else "jews"]
        rows.append((" ".join(words + ["vile"] * (toxic and pick.random() < 0.7)), toxic))
    texts = spark.createDataFrame(rows, "text string, label int")
    gap = {}
    for penalty in (0.0, 100.0):
        model = fit_toxicity(texts, counterfactual_penalty=penalty)
        one, other = model.scores(["the muslims next door", "the jews next door"], {})
        gap[penalty] = abs(one - other)
    assert gap[100.0] < 0.1 < gap[0.0]


def test_mix_meets_its_targets(spark):
    pick = random.Random(7)
    rows = [(i, "w " * pick.randint(0, 60), pick.choice(["a", "a", "a", "b", "c", None]), None) for i in range(900)]
    docs = spark.createDataFrame([*rows, (901, None, "empty", None)], DOCS)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    source = {r[0]: r[2] for r in rows} | {901: "empty"}
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("a", "b", "c", "empty", None)}
    weights, full = dict(zip(("a", "b", "c", "empty", None), (1, 2, 3, 1, 2))), set()
    while True:  # reshare what exceeds three times a source
        share = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in weights if s not in full and share * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in weights:
        target = 3 * sizes[s] if s in full else share * weights[s]
        own = [r for r in got if source[r.doc_id] == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(target) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=3)
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_draws_on_after_a_document_that_does_not_fit(spark):
    # Made-up sizes: every source is to give about half of its words, or one and a half times as many.
    rows = [(i, "w " * 25, f"s{i % 8}", None) for i in range(8000)]
    rows += [(9000 + i, "w " * (15_000 + i), f"s{i}", None) for i in range(8)]
    got = mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 3)).collect()
    source = {r[0]: r[2] for r in rows}
    for s in set(source.values()):
        own = [r for r in got if source[r.doc_id] == s]
        assert own[0].target > 20_000 and abs(own[0].target - sum(r.taken for r in own)) < 25


def test_documents_are_drawn_with_their_own_probabilities(spark):
    # 30 made-up sources with the same sizes are as many draws; half of each source's words is drawn.
    sizes = [4] * 1500 + [40] * 300 + [200] * 60
    rows = [(2000 * s + i, "w " * n, f"s{s}", None) for s in range(30) for i, n in enumerate(sizes)]
    got = mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 3)).collect()
    drawn = {n: [r.copies - int(r.target / r.source_size) for r in got if r["size"] == n] for n in set(sizes)}
    rates = {n: sum(copies) / len(copies) for n, copies in drawn.items()}
    likelihood = {4: 2**0.5, 40: 2**1.25, 200: 2**1.75}
    share = sum(sizes) / 2 / sum(n * likelihood[n] for n in sizes)
    assert rates == {n: pytest.approx(share * likelihood[n], abs=0.03) for n in set(sizes)}


def test_mix_takes_one_more_document_if_that_is_nearer_the_target(spark):
    # Made-up sizes: a is to give 0.9 times its only document, b 1.1 times its own.
    docs = spark.createDataFrame([(1, "w " * 1000, "a", None), (2, "w " * 1000, "b", None)], DOCS)
    got = {r.doc_id: (round(r.target), r.taken) for r in mix_sources(docs, weights=(9, 11)).collect()}
    assert got == {1: (900, 1000), 2: (1100, 1000)}


def test_packed_pieces_are_the_documents_tokens(spark, tokenizer):
    texts = ODD_TEXTS + ["same length here"] * 50
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = pack_documents(docs, tokenizer_file(), capacity=64).collect()
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 64):
            part = np.array(ids[at : at + 64], "<u4")
            assert pieces.pop((i, at // 64)) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    bins: dict[int, list] = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sum(bins.setdefault(r.sequence_id, []))
        bins[r.sequence_id].append(r.length)
    assert all(sum(b) <= 64 for b in bins.values()) and len(bins) <= -(-sum(r.length for r in got) // 64) + 1
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_fullest_combination_by_brute_force():
    pick = random.Random(8)
    for _ in range(50):
        items = [pick.randint(3, 30) for _ in range(9)]
        sums = {sum(x for k, x in enumerate(items) if m >> k & 1) for m in range(1 << 9)}
        taken = fullest({x: items.count(x) for x in items}, 60)
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= 60)
        assert all(n <= items.count(x) for x, n in taken.items())


def test_encoder_keeps_a_bounded_number_of_runs():
    encoder = RunEncoder(tokenizer_file())
    for start in range(0, 300_000, 10_000):
        encoder.encode(" ".join(f"w{i}" for i in range(start, start + 10_000)))
    # Several workers share a machine's memory, each with an encoder of its own.
    assert len(encoder.known) <= 220_000


def test_edited_counts_equal_encoding_again(spark, tokenizer):
    pick = random.Random(9)
    rows, expected = [], []
    for i in range(80):
        text = pick.choice(ODD_TEXTS[:-1] + ["one two, three's  four\nfive"] * 8)
        edits, now = [], text or ""
        for _ in range(pick.randint(0, 6)):
            start, removed, new = pick.randint(0, 40), pick.randint(0, 12), pick.choice(["", " ", "x", " new words ", "'s", "\n"])
            edits.append((start, removed, new))
            now = now[:start] + new + now[start + removed :]
        rows.append((i, text, edits))
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
        expected.append((i, len(edits), count(text or ""), count(now), len(now)))
    docs = spark.createDataFrame(
        [*rows, (99, "a b", None)], "doc_id long, text string, edits array<struct<start: long, removed: long, inserted: string>>"
    )
    got = [tuple(r)[:5] for r in count_edited(docs, tokenizer_file()).collect()]
    assert got == [*expected, (99, 0, 2, 2, 3)]


def test_edits_of_inserted_text_encode_only_their_surroundings(tokenizer):
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    tree, now = CountedText("a short text", run_encoder(tokenizer_file())), "a short text"
    words = " ".join(f"word{i % 97}" for i in range(5000))
    tree.edit(2, 0, words)
    now = now[:2] + words + now[2:]
    assert (tree.text(), tree.token_count) == (now, count(now))
    before = tree.encoded
    pick = random.Random(4)
    for step in range(2000):
        # Most edits hit the same spot, where free places run out first.
        start = 20_000 if step % 4 else pick.randint(0, len(now))
        removed, new = pick.randint(0, 9), pick.choice([" one two", "x", "", " and, then "])
        tree.edit(start, removed, new)
        now = now[:start] + new + now[start + removed :]
    assert (tree.text(), tree.char_count, tree.token_count) == (now, len(now), count(now))
    assert tree.encoded - before < 10 * 2000


def test_pipeline_stages_keep_the_columns(spark):
    pick = random.Random(10)
    texts = [" ".join(pick.choices([f"word{k}" for k in range(300)], k=80)) for _ in range(60)]
    rows = [(i, t, f"s{i % 3}", None) for i, t in enumerate([*texts, texts[0], texts[1].upper(), None, ""])]
    folder = tempfile.mkdtemp(prefix="ridelake-corpus-")
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", "score"]
    ids = {r.doc_id for r in docs.collect()}
    assert ids and not ids & {60, 61}


def test_exact_copies_leave_one_row_for_each_text(spark):
    rows = [(1, "A b"), (1, "a B"), (1, "c"), (2, "c"), (2, "c"), (2, "d"), (None, "a b"), (None, "e"), (None, "e"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "s", None) for r in rows], DOCS)
    kept = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [(0, "e"), (1, "a b"), (1, "c"), (2, "d"), (3, "")]


def test_whole_pipeline_packs_every_document_it_keeps(spark):
    pick = random.Random(12)
    texts = [" ".join(pick.choices([f"word{k}" for k in range(300)], k=80)) for _ in range(40)]
    rows = [(i, t, f"s{i % 3}", None) for i, t in enumerate([*texts, *texts[:5]])]
    folder = tempfile.mkdtemp(prefix="ridelake-corpus-")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= set(range(40))
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
