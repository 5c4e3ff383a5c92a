"""Helpers for starting streaming queries and replaying static tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from viewledger.sources.files import SharedPath
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Table


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Scratch], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each non-empty micro-batch, materialised once, to `process_batch` with a scratch directory.

    A batch may be replayed after a restart, so `process_batch` must be idempotent. `every` is the
    trigger interval, e.g. '5 minutes'. If it is None, the query processes available data and stops.
    """

    def materialise_and_process(batch: DataFrame, _: int) -> None:
        with Scratch(stream.sparkSession) as scratch:
            materialised_batch = scratch.save(batch)
            if not materialised_batch.isEmpty():
                process_batch(materialised_batch, scratch)

    writer = stream.writeStream.foreachBatch(materialise_and_process)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", str(checkpoint)).start()


def update_summary(
    summary_table: Table,
    detail_table: Table,
    changed_keys: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the summary rows for `changed_keys` from all their detail rows."""
    distinct_keys = changed_keys.distinct()
    summary_table.replace(
        distinct_keys, summarise(detail_table.matching(distinct_keys))
    )


def start_summary_stream(
    stream: DataFrame,
    detail_table: Table,
    summary_table: Table,
    key_cols: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Append a stream's rows to `detail_table` and upsert the summary for each affected key.

    Rows can be delivered or replayed more than once, so `summarise` must ignore duplicates.
    """

    def process_batch(batch: DataFrame, _: Scratch) -> None:
        detail_table.append(batch.distinct())
        update_summary(summary_table, detail_table, batch.select(*key_cols), summarise)

    return for_each_batch(stream, process_batch, checkpoint, every)


def replay(
    df: DataFrame,
    start_query: Callable[[str, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` through the streaming query started by `start_query(folder, checkpoint)`.

    Rows arrive out of order in several batches. The query stops after each batch and resumes from
    its checkpoint. Use this to test a stream on historical data before deploying it.
    """
    batch_index = pmod(xxhash64(*df.columns), lit(num_batches))
    with Scratch(df.sparkSession) as scratch:
        staging_dir, landing_dir = (
            SharedPath(scratch.spark, scratch.new_path()) for _ in range(2)
        )
        checkpoint = scratch.new_path()
        batched_df = df.withColumn("delivery", batch_index)
        batched_df.write.partitionBy("delivery").parquet(str(staging_dir))
        for partition_name in staging_dir.names("delivery=*"):
            (staging_dir / partition_name).move_to(landing_dir / partition_name)
            start_query(str(landing_dir), checkpoint).awaitTermination()
