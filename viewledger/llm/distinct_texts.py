"""Deduplicate texts and assign IDs, so downstream steps do not process exact duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    md5,
    monotonically_increasing_id,
    octet_length,
    unhex,
)

from viewledger.sources.scratch import Scratch

# Typical word size in bytes, including the trailing space. Used only to size shuffles.
_BYTES_PER_WORD = 6


def text_digest() -> Column:
    """Return a 128-bit hash of the text, used as the key to join results back to documents."""
    return unhex(md5("text"))


def distinct_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per distinct `text`, with its minimum `doc_id` as `first_id`.

    Documents with a null ID or text are dropped. Each row also has `digest`, `n_bytes` and a unique
    `text_id`. The result is materialized so the IDs stay stable across recomputation. Map-side
    aggregation removes duplicates within each task before the shuffle.
    """
    texts = (
        docs.where(col("doc_id").isNotNull() & col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("doc_id").cast("long").alias("first_id"))
    )
    metadata_cols = {"digest": text_digest(), "n_bytes": octet_length("text")}
    return scratch.save(
        texts.withColumns(metadata_cols | {"text_id": monotonically_increasing_id()})
    )


def estimate_word_count(texts: DataFrame) -> int:
    return (texts.agg(F.sum("n_bytes")).first()[0] or 0) // _BYTES_PER_WORD
