"""Piece ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ridelake.llm.pieces import PieceModel, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


PARTS = ["  ", "   ", " ", "e", "th", "in", "aa", "\n", "\t", "é", "é", "中", "😀", "▁", "...", "0", "12", "the ", "\x00"]
PARTS += ["</s>", "<0x0A>", "ß", "�", "==", "²", " " * 19]


def test_random_texts_have_the_librarys_ids(spark, model_file, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3000)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, model_file), model_file).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert row.ids == ids
        assert row.text == library.decode(ids)


def test_any_ids_decode_as_in_the_library(model_file, library):
    rng = random.Random(2)
    model = PieceModel(model_file)
    for _ in range(3000):
        pools = [range(3), range(3, 259), range(259, library.vocab_size())]
        ids = [rng.choice(rng.choice(pools)) for _ in range(rng.randrange(8))]
        assert model.decode(ids) == library.decode(ids)


def test_long_and_odd_rows(spark, model_file, library):
    long = "ab" * 100_000 + " " * 5_000 + "é\n" * 50_000
    rows = [(1, long), (1, long), (None, None), (2, ""), (3, None)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id int, text string"), model_file).collect()
    expected = [(i, library.encode(t or "", add_eos=True)) for i, t in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    empty = encode_texts(spark.createDataFrame([], "doc_id int, text string"), model_file)
    assert decode_ids(empty, model_file).collect() == []


def test_a_model_without_byte_fallback_is_refused(tmp_path):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    (tmp_path / "plain.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(str(tmp_path / "plain.model"))
