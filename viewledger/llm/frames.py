"""Helpers for adding result columns to documents and managing task resources."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_extract_all

from viewledger.llm.batches import text_slices
from viewledger.operators.skew import lookup
from viewledger.sources.scratch import Scratch

T = TypeVar("T")

# Word separators and line padding: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the `result` struct to `docs` as a top-level column."""
    return _restore_columns(docs, _stash_columns(docs, {"result": result}))


def with_lookup_fields(
    docs: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    result: Column,
    reading: Sequence[str] = (),
) -> DataFrame:
    """Left join `docs` to `lookup_df` on `join_keys` and add the fields of the `result` struct.

    `result` may reference the join keys, the document columns listed in `reading`, and the lookup
    columns, which are null for unmatched rows.
    """
    required_cols = {name: col(name) for name in reading} | dict(join_keys)
    joined_df = lookup(_stash_columns(docs, required_cols), lookup_df, list(join_keys))
    return _restore_columns(docs, joined_df.withColumn("result", result))


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, object]], fields_ddl: str
) -> Callable:
    """Create an Arrow UDF that maps text and any extra columns to a struct with `fields_ddl`.

    `batch_fn` receives Arrow arrays with a few megabytes of text at a time, with null texts
    replaced by empty strings, and returns one array or list per field.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_cols = batch if isinstance(batch, tuple) else [batch]
            texts = texts.fill_null("")
            for row_slice in text_slices(texts):
                results = batch_fn(
                    texts[row_slice], *(column[row_slice] for column in extra_cols)
                )
                yield pa.record_batch(dict(results)).to_struct_array()

    return arrow_udf(process_batches, fields_ddl)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that calls `factory(*args)` once per Python worker, shared across tasks.

    `args` are broadcast, so they must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup for a job that materializes each step's output.

    The files are never reread, so peak disk usage is that of the largest step, not of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a job's scratch directory, cleaning up its intermediate tables and shuffle files."""
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        yield scratch


def _stash_columns(docs: DataFrame, required_cols: Mapping[str, Column]) -> DataFrame:
    """Alias the input columns by position to avoid name collisions, and append `required_cols`."""
    aliases = (f"input_{i}" for i in range(len(docs.columns)))
    return docs.select("*", *required_cols.values()).toDF(*aliases, *required_cols)


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    result_fields = result_df.schema["result"].dataType.names
    name_by_alias = {
        f"input_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_fields
    }
    return result_df.select(*name_by_alias, "result.*").toDF(
        *name_by_alias.values(), *result_fields
    )
