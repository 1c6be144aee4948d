"""Packing tokenized documents into training sequences by minimum bin slack.

Minimum bin slack (Gupta and Ho, 1999) fills one bin at a time with the fullest
combination of the pieces that are left. Here the combination comes from a
subset sum over piece lengths, kept as a bitset. Lengths are at most one
sequence long, so the plan needs only the number of pieces of each length: a
table that doesn't grow with the corpus. A combination is repeated for as many
sequences as its lengths last, and Spark then deals the pieces out to the plan's
places by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tokens import run_encoder
from ridelake.sources.workspace import materialize

# Pieces of one length that are ranked together.
RANKED_TOGETHER = 4096


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, piece, start, length, ids_crc32``: every document as pieces of at most ``capacity`` tokens.

    A document is the ids of its whole text, then ``end_id``; a null text has
    that one id. The checksum covers the ids as little-endian unsigned 32-bit
    integers.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((i, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            source, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(pa.array(source)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(crc),
                }
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum of at most ``room``: pieces per length.

    Bit s of ``reach`` tells whether some combination sums to s. Each step adds
    one more piece; the way back takes a piece wherever the sum wasn't reachable
    without it.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: ``length, first_rank, last_rank, per_bin, first_bin, offset``.

    Each bin begins with the longest piece left and is filled up by ``fullest``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    places, bins = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = fullest(left, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in taken.items())
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            places.append((length, used[length], used[length] + n * repeats - 1, n, bins, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
            offset += n * length
        bins += repeats
    return places


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id, offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences hold at most ``capacity`` tokens and have no gaps between pieces.
    Equal lengths are ranked in parts of a bounded size, so a length that a third
    of all pieces share is no larger task than others. An empty table stays empty.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = spark.createDataFrame(
        [(length, -(-n // RANKED_TOGETHER)) for length, n in lengths.items()], "length long, parts long"
    )
    places = spark.createDataFrame(
        plan_bins(lengths, capacity),
        "length long, first_rank long, last_rank long, per_bin long, first_bin long, place long",
    )
    others = [c for c in pieces.columns if c != "length"]
    dealt = pieces.join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64(*others), F.col("parts")).cast("long")
    )
    before = Window.partitionBy("length").orderBy("part")
    parts_before = (
        dealt.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", (F.sum("n").over(before) - F.col("n")).alias("before"))
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("length", "part").orderBy(*others)) - 1
    ranked = dealt.join(parts_before, ["length", "part"]).withColumn("rank", rank)
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .select(
            *pieces.columns,
            (F.col("first_bin") + F.floor(nth / F.col("per_bin"))).cast("long").alias("sequence_id"),
            (F.col("place") + nth % F.col("per_bin") * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns per piece ``id_col, piece, start, length, ids_crc32, sequence_id,
    offset``. Only documents longer than a sequence are cut.

    - A null or empty text is its end token alone.
    - Rows that repeat an id are packed one by one.
    - An empty table gives an empty result; other columns are not read.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col))
    return pack_sequences(pieces, capacity).withColumnRenamed("id", id_col)
