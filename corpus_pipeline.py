"""Prepare a training corpus from ``documents``: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, base_dir)`` and works on what the stage before it
kept. ``run`` writes every stage as Parquet and reads it again, so a failure costs
one stage at most and no plan spans two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.mixing import plan_mix, with_copies
from ridelake.llm.packing import pack_documents
from ridelake.llm.quality import score_quality
from ridelake.llm.queries import THRESHOLD, tokenizer_file
from ridelake.llm.simhash import simhash_duplicates
from ridelake.llm.text import lower_ascii
from ridelake.sources.workspace import materialize, run_dir, stored


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("matched_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["matched_id"]), how)


def _drop(docs: DataFrame, decisions: DataFrame, stays: Column) -> DataFrame:
    """The documents without those ids of which no row ``stays``."""
    gone = decisions.groupBy("doc_id").agg(F.bool_or(stays).alias("stays")).where("NOT stays").select("doc_id")
    return _matching(docs, stored(gone, "decisions"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return _drop(docs, score_quality(docs, labels, F.lit(True)), F.col("score") >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: one with the smallest id.

    An id in several rows is looked at row by row, since its texts may differ.
    """
    found = materialize(exact_duplicates(docs).select("doc_id", "kept", "text_sha256"))
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.bool_and("kept").alias("kept"))
    others = stored(ids.where("rows > 1 OR NOT kept"), "decisions")
    rest, repeated = _matching(docs, others, "left_anti"), others.where("rows > 1")
    if repeated.isEmpty():
        return rest
    texts = stored(_matching(found.where("kept"), repeated, "left_semi").distinct(), "decisions")
    rows = _matching(docs, repeated, "left_semi").withColumn("digest", F.sha2(lower_ascii(F.col("text")), 256))
    same = rows["doc_id"].eqNullSafe(texts["doc_id"]) & (rows["digest"] == texts["text_sha256"])
    firsts = rows.join(texts, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select(*docs.columns)
    return rest.unionByName(firsts)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one that names it."""
    return _drop(docs, simhash_duplicates(docs), F.expr("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    mixed = with_copies(docs, plan_mix(docs))
    copies = F.sequence(F.lit(1), F.col("mixed.copies"))
    return mixed.where("mixed.copies > 0").withColumn("copy", F.explode(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
