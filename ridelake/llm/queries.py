"""Jobs that apply the corpus operators to the tables of a dataset folder.

Each takes ``(spark, base_dir)`` and works on every row and whole text of its
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.html_text import extract_text
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.pieces import decode_ids, encode_texts
from ridelake.llm.quality import score_quality
from ridelake.llm.simhash import simhash_duplicates
from ridelake.llm.text import held_out
from ridelake.llm.toxicity import score_toxicity
from ridelake.llm.vector_dedup import near_duplicate_vectors
from ridelake.llm.warc import mark_revisits, read_warc, write_warc
from ridelake.sources.workspace import run_dir

# Documents scoring at least this count as showing the label.
THRESHOLD = 0.3


def tokenizer_file() -> str:
    """The tokenizer that packed sequences are made for, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_file() -> str:
    """The vocabulary of pieces that texts are encoded with, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    EXACT_DUPLICATE_DOCUMENTS_SQL states the same.
    """
    return exact_duplicates(_table(spark, base_dir, "documents"), keep="largest")


EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept,
    sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read all archives back.

    A page whose payload of at least 100 bytes is already archived becomes a
    revisit that refers to the first such page.
    """
    pages = _table(spark, base_dir, "pages")
    records = mark_revisits(
        pages.select(
            F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
        )
    )
    folder = f"{run_dir(spark, 'warc')}/pages"
    write_warc(records, folder)
    return read_warc(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, and components of those within 4 bits."""
    return simhash_duplicates(_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out of training."""
    return _scored(spark, base_dir, score_toxicity, folds=4, fold=2)


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out of training."""
    return _scored(spark, base_dir, score_quality, folds=5, fold=0)


def _scored(spark: SparkSession, base_dir: str, score, folds: int, fold: int) -> DataFrame:
    out = held_out(F.col("doc_id"), folds, fold)
    scores = score(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"), ~out)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file())


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    return mix_sources(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, base_dir, "pages")
    texts = extract_text(pages.withColumn("page", F.struct("page_id", "url")), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and digest of every document's piece ids, and the digest of the text they decode to."""
    ids = encode_texts(_table(spark, base_dir, "documents"), piece_file())
    return decode_ids(ids, piece_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
