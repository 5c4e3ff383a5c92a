"""Batched shuffle of small per-word records, packed into binary rows called parcels.

With one row per record, the row overhead alone would be several times the size of the text.
Instead, each task packs its records into parcels by destination, Spark shuffles the parcels, and
each shard is unpacked back into arrays. Responses are routed back to their owners the same way.

The shard count grows with the corpus while the shard size stays fixed, so one parcel per shard
would degenerate to single records. The fan-out per batch is therefore capped, and records reach
their shard through a multi-hop shuffle, with one hop per digit of the shard id in that base.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.batches import RaggedArray, mix64, run_starts, text_slices

# Equal-length arrays keyed by field. `owner` is a record's source and `shard` its destination.
Records = dict[str, np.ndarray]

_RECORDS_PER_SHARD = 1 << 20
_PARCELS_PER_BATCH = 256
_SCATTERED_TOGETHER = 256
_ANSWER_FIELDS = {"owner": np.int64, "answer": np.int64}


def shard_count(texts: DataFrame, n_records: int) -> int:
    """Return a shard count that keeps shards small, with at least one per shuffle partition."""
    return max(shuffle_partitions(texts), ceil(n_records / _RECORDS_PER_SHARD))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map hashes to shards by their upper 32 bits, leaving the lower 32 for in-shard comparison."""
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(
        np.int64
    )


def assign_shards(
    hashes: np.ndarray, scatter_idx: np.ndarray, shards: int
) -> np.ndarray:
    """Like `hash_to_shard`, but distribute the records at `scatter_idx` round-robin in runs."""
    shard_ids = hash_to_shard(hashes, shards)
    shard_ids[scatter_idx] = (
        shard_ids[:1] + scatter_idx // _SCATTERED_TOGETHER
    ) % shards
    return shard_ids


def repeats(*key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate keys and, for each, the index of its first occurrence.

    The first key column must be a hash. Only records whose lower 32 bits collide are fully sorted.
    """
    low_bits = key[0].astype(np.uint32)
    order = _grouping_order(low_bits)
    is_first = run_starts(low_bits[order])
    candidates = order[~(is_first & np.roll(is_first, -1))]
    candidates = candidates[np.lexsort([column[candidates] for column in key])]
    is_first = run_starts(*(column[candidates] for column in key))
    return (
        candidates[~is_first],
        candidates[is_first][np.cumsum(is_first) - 1][~is_first],
    )


def exchange(
    texts: DataFrame,
    shards: int,
    emit: Callable[[pa.RecordBatch], Records],
    fields: Mapping[str, type],
    answer: Callable[[Records], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Map `texts` to records with `emit`, shuffle them to shards, and apply `answer` to each shard.

    `answer` returns owner ids and an integer response for each. The result has one row per `owner`
    with at least one response, listed in `answers`.

    `emit` must pre-aggregate or scatter equal keys so that no hot key overloads a shard. Records
    thus depend on their batch, so `texts` must be materialized or sorted for deterministic retries.
    """
    fields = {"owner": np.int64, **fields}
    span = 1
    while span * _PARCELS_PER_BATCH < shards:
        span *= _PARCELS_PER_BATCH

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                (origin,) = hash_to_shard(
                    mix64(batch["text_id"][rows][:1].to_numpy()), span
                )
                yield from _pack_by_next_hop(
                    emit(batch[rows]), fields, origin, span
                ).to_batches()

    def process_shard(records: Records, shard: int) -> pa.Table:
        owners, values = answer(records | {"shard": np.int64(shard)})
        responses = {
            "owner": owners,
            "answer": values,
            "shard": hash_to_shard(mix64(owners), shards),
        }
        return _pack_by_next_hop(responses, _ANSWER_FIELDS, shard, span)

    def group_by_owner(responses: Records, _: int) -> pa.Table:
        order = np.argsort(responses["owner"])
        starts = np.flatnonzero(run_starts(responses["owner"][order]))
        lists = RaggedArray(
            responses["answer"][order], np.append(starts, len(order))
        ).to_lists()
        return pa.table({"owner": responses["owner"][order[starts]], "answers": lists})

    requests_df = texts.mapInArrow(pack_requests, _hop_schema(fields, span))
    responses_df = _shuffle_to_shards(
        requests_df, fields, span, process_shard, _hop_schema(_ANSWER_FIELDS, span)
    )
    return _shuffle_to_shards(
        responses_df,
        _ANSWER_FIELDS,
        span,
        group_by_owner,
        "owner long, answers array<long>",
    )


def _shuffle_to_shards(
    parcels: DataFrame,
    fields: Mapping[str, type],
    span: int,
    shard_fn: Callable[[Records, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle parcels to within `span` of their target shards, then recurse for any later hops."""
    next_span = span // _PARCELS_PER_BATCH

    def process_hop(group: pa.Table) -> pa.Table:
        hop_id = group["stop"][0].as_py()
        records = {
            name: RaggedArray.of_bytes(group[name].combine_chunks(), dtype).values
            for name, dtype in _fields_for_hop(fields, span).items()
        }
        return (
            _pack_by_next_hop(records, fields, hop_id, next_span)
            if next_span
            else shard_fn(records, hop_id)
        )

    grouped = parcels.repartitionById(shuffle_partitions(parcels), "stop").groupBy(
        "stop"
    )
    result = grouped.applyInArrow(
        process_hop, _hop_schema(fields, next_span) if next_span else schema
    )
    return (
        _shuffle_to_shards(result, fields, next_span, shard_fn, schema)
        if next_span
        else result
    )


def _pack_by_next_hop(
    records: Records, fields: Mapping[str, type], origin: int, span: int
) -> pa.Table:
    """Pack one parcel per next hop id: the shard's high digits plus the origin's low digits."""
    hop_ids = records["shard"] // span * span + origin % span
    order = _grouping_order(hop_ids)
    starts = np.flatnonzero(run_starts(hop_ids[order]))
    offsets = np.append(starts, len(order))
    payloads = {
        name: RaggedArray(records[name].astype(dtype)[order], offsets).to_binary()
        for name, dtype in _fields_for_hop(fields, span).items()
    }
    return pa.table({"stop": hop_ids[order[starts]].astype(np.int32), **payloads})


def _fields_for_hop(fields: Mapping[str, type], span: int) -> Mapping[str, type]:
    """Add the `shard` routing field, except on the final hop where it is not needed."""
    return {**fields, "shard": np.int32} if span > 1 else fields


def _hop_schema(fields: Mapping[str, type], span: int) -> str:
    return ", ".join(
        ["stop int", *(f"{name} binary" for name in _fields_for_hop(fields, span))]
    )


def _grouping_order(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys of up to 32 bits, several times faster than `argsort`."""
    packed = (keys.astype(np.uint64) << np.uint64(32)) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed.astype(np.uint32).astype(np.int64)
