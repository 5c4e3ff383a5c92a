"""Skew-tolerant joins, ranking and row numbering for data dominated by one key or file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

# Number of consecutive values processed together by one task.
_BLOCK_SIZE = 4096
# Number of salt buckets for rows of a group that tie on count.
_NUM_TIE_BLOCKS = 256
# Number of hash buckets that generate ids independently.
_NUM_ID_BUCKETS = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table so that a hot key is split across several tasks.

    Adaptive query execution only splits a skewed join when both sides read directly from a
    shuffle, which a table just aggregated by the join key does not. Packing the join keys into a
    struct gives each side its own shuffle. It also makes the join null-safe. A table that Spark
    measures as small is still broadcast.
    """
    if mismatched_keys := {
        name for name, _ in set(rows.dtypes) ^ set(table.dtypes)
    } & set(on):
        raise TypeError(
            f"both sides need the keys {sorted(mismatched_keys)} with the same types"
        )
    # The hash is redundant for matching, but sorting by a number is much faster than by a struct.
    key_hash = xxhash64(*on)
    join_key = struct(*on)
    value_cols = (name for name in table.columns if name not in on)
    keyed = table.select(
        key_hash.alias("lookup_digest"), join_key.alias("lookup_key"), *value_cols
    )
    keys_match = (key_hash == col("lookup_digest")) & (join_key == col("lookup_key"))
    joined = rows.join(keyed, keys_match if where is None else keys_match & where, how)
    return joined.drop("lookup_digest", "lookup_key")


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the input is not broadcast.

    Spark estimates table size from file size. Calls and slices compress so well that millions of
    rows can fall under the broadcast threshold and then take gigabytes of driver memory.
    """
    return table.hint("merge")


def shared(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that all uses of a DataFrame in a query reuse its last shuffle.

    Spark reuses an exchange only when the child plans are identical, and predicate pushdown or
    column pruning for one use makes them differ. The generator blocks both optimizations.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based rank in `place`.

    For limits up to 1,000, Spark applies the limit both before and after the shuffle, so each map
    task shuffles at most `limit` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= limit)


def with_unique_ids(
    rows: DataFrame, output_col: str, key_cols: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign unique ids greater than `after` to rows that are distinct on `key_cols`.

    Rows are hashed into buckets, and each bucket generates ids with a stride of the bucket count.
    The ids are deterministic, so a retried task assigns the same ones.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_NUM_ID_BUCKETS))
    position = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("long")
        - 1
    )
    return rows.withColumn(
        output_col, position * _NUM_ID_BUCKETS + bucket + (after + 1)
    )


def explode_range(
    rows: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from `first` through `last`, splitting long ranges across tasks."""
    block_starts = when(first <= last, sequence(first, last, lit(_BLOCK_SIZE)))
    blocks = rows.withColumn("block_start", explode(block_starts))
    start = col("block_start")
    numbers = explode(sequence(start, least(start + (_BLOCK_SIZE - 1), last)))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(output_col, numbers)
        .drop("block_start")
    )


def with_exclusive_running_total(
    rows: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_col: str,
    amount: Column,
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding rows, ordered by integer `order_col`."""
    return _with_running_total(
        rows,
        output_col,
        group_cols,
        floor(col(order_col) / _BLOCK_SIZE),
        order_col,
        amount,
    )


def with_rank_by_count(
    rows: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    count_col: str,
    key_col: str,
) -> DataFrame:
    """Rank each group's rows from 1 by descending `count_col`, breaking ties by `key_col` hash."""
    block = struct(-col(count_col), pmod(xxhash64(key_col), lit(_NUM_TIE_BLOCKS)))
    ranked = _with_running_total(rows, output_col, group_cols, block, key_col, lit(1))
    return ranked.withColumn(output_col, col(output_col) + 1)


def _with_running_total(
    rows: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    block: Column,
    order: str,
    amount: Column,
) -> DataFrame:
    """Add an exclusive prefix sum in blocks, so only a group's block totals go to a single task."""

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("amount").over(preceding_rows), lit(0))

    block_key = [*group_cols, "block"]
    rows = rows.withColumns({"block": block, "amount": amount})
    block_totals = rows.groupBy(*block_key).agg(F.sum("amount").alias("amount"))
    offsets = block_totals.select(
        *block_key, sum_preceding(group_cols, "block").alias("offset")
    )
    local_sums = rows.withColumn(output_col, sum_preceding(block_key, order))
    summed = lookup(local_sums, offsets, block_key).withColumn(
        output_col, col(output_col) + col("offset")
    )
    return summed.drop("block", "amount", "offset")
