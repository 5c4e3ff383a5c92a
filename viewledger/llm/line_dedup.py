"""Line-level deduplication to remove boilerplate: long lines shared by many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from viewledger.functions.reuse import let
from viewledger.llm.frames import ASCII_WHITESPACE, text_or_empty, with_lookup_fields
from viewledger.operators.skew import lookup, shared


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Add `kept_text` (repeated lines removed), `n_lines` (the original count) and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_length` characters that occurs under `min_documents` or more distinct
    `doc_id` values is kept only in the document with the highest id.

    A null or empty text is one empty line. Rows with the same `doc_id` count as one document, as do
    all rows with a null id, which sorts lowest. Each row keeps its own lines.

    Lines are shuffled as 128-bit hashes and pre-aggregated within each task, and a skew-aware join
    spreads hot keys across tasks. Texts are shuffled once, to join with their dropped positions.
    Each collected list holds the positions of a single text, however many rows share an id.
    """
    row_key = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    text_lines = split(text_or_empty(), "\n")
    lines = (
        docs.select("text", *(key.alias(name) for name, key in row_key.items()))
        .select(*row_key, posexplode(text_lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
    )
    line_hash = unhex(md5(_lower_ascii(col("line")))).alias("line_hash")
    long_lines = lines.where(length("line") >= min_length)
    occurrences = shared(long_lines.select(line_hash, *row_key, "position").distinct())
    repeated_lines = (
        occurrences.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(col("documents") >= min_documents)
    )
    dropped_positions = (
        lookup(occurrences, repeated_lines, ["line_hash"], "inner")
        .where(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*row_key)
        .agg(collect_list("position").alias("dropped"))
    )

    positions = coalesce("dropped", F.array().cast("array<int>"))
    result = struct(
        size(text_lines).cast("long").alias("n_lines"),
        size(positions).cast("long").alias("n_dropped"),
        array_join(_remove_positions(text_lines, positions), "\n").alias("kept_text"),
    )
    return with_lookup_fields(
        docs, row_key, dropped_positions, result, reading=["text"]
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but only correct for ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _remove_positions(items: Column, positions: Column) -> Column:
    """Remove the items at `positions` in linear time, preserving order."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining_positions, lambda position: array[position])

    return let(items, select_remaining)
