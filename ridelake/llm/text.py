"""Expressions and helpers for text that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but these characters: the blank and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other character unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null.

    A word begins wherever a character follows a blank or the start, so counting
    them takes no list of words: every run of blanks becomes one space and the
    spaces are counted.
    """
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    spaces = F.length(spaced) - F.length(F.replace(spaced, F.lit(" ")))
    return F.when(spaced == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, fields: str, values: Callable[[list[str]], dict[str, pa.Array]]
) -> DataFrame:
    """``id`` and the ``fields`` that ``values`` makes of each whole text; a null text counts as empty.

    ``values`` gets the texts of one batch and returns a column for each field.
    Ids pass through unchanged, whatever their type.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = values([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **made})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(mapped, f"id {docs.schema[id_col].dataType.simpleString()}, {fields}")
