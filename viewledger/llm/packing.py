"""Pack documents into as few fixed-length training sequences as possible.

Spark builds a histogram of piece lengths, and `packing_plan` uses only that histogram to decide
which lengths share a sequence. Spark then ranks the pieces of each length and assigns them to slots
by rank. The plan is global rather than per partition.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from viewledger.llm.batches import RaggedArray, concat_ranges
from viewledger.llm.frames import cache_per_worker, make_text_udf, with_lookup_fields
from viewledger.llm.packing_plan import Configuration, plan_packing
from viewledger.llm.vocabulary import SegmentEncoder, read_byte_level
from viewledger.operators.skew import with_rank_by_count
from viewledger.sources.scratch import Scratch


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset, `length` and `ids`.

    Each document is encoded as byte-level token ids followed by `end_id`, so a null or empty text
    is one token. Documents longer than `capacity` are split, and only the first piece may be
    shorter. `ids` holds little-endian 32-bit integers. Rows are split independently of their ids.
    """
    definition = read_byte_level(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, SegmentEncoder.of_library, definition
    )

    def tokenize_and_split(texts: pa.Array) -> dict[str, pa.Array]:
        tokens = get_encoder().encode(texts)
        ids_with_eos = np.insert(tokens.values, tokens.offsets[1:], end_id)
        encoded = RaggedArray.of_lengths(ids_with_eos, tokens.lengths + 1)
        counts = -(-encoded.lengths // capacity)
        piece_idx = RaggedArray.of_lengths(
            concat_ranges(np.zeros_like(counts), counts), counts
        )
        doc_idx = piece_idx.owners()
        starts = np.maximum(
            encoded.lengths[doc_idx] - (counts[doc_idx] - piece_idx.values) * capacity,
            0,
        )
        ids = RaggedArray(
            encoded.values,
            np.append(encoded.offsets[doc_idx] + starts, len(encoded.values)),
        )
        pieces = pa.record_batch(
            {"start": starts, "length": ids.lengths, "ids": ids.to_binary()}
        )
        offsets = pa.array(piece_idx.offsets, pa.int32())
        return {"pieces": pa.ListArray.from_arrays(offsets, pieces.to_struct_array())}

    split_udf = make_text_udf(
        tokenize_and_split,
        "pieces array<struct<start: long, length: long, ids: binary>>",
    )
    doc_pieces = docs.select("doc_id", split_udf("text")["pieces"].alias("pieces"))
    # The arrays are never empty. An outer explode stops Spark from tokenizing twice to check that.
    pieces = doc_pieces.select(
        "doc_id", posexplode_outer("pieces").alias("piece", "content")
    )
    return pieces.select("doc_id", "piece", "content.*")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` within it. Sequences are contiguous from 0.

    Accepts any rows with a `length` from 1 to `capacity`; null or out-of-range lengths raise
    `ValueError`. Every row, including duplicates, gets its own position. Empty input stays empty.
    """
    spark, key = pieces.sparkSession, "piece_number"
    while key in map(str.lower, pieces.columns):
        key += "_"
    materialized = Scratch(spark).save(
        pieces.withColumn(key, monotonically_increasing_id())
    )
    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in materialized.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    slots = spark.sparkContext.broadcast(_build_slots(plan_packing(histogram)))
    bin_offsets = np.cumsum(histogram) - histogram

    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        first_piece, first_sequence, offset = slots.value
        piece_idx = bin_offsets[lengths.to_numpy()] + ranks.to_numpy() - 1
        slot = first_piece.searchsorted(piece_idx, "right") - 1
        sequences = first_sequence[slot] + piece_idx - first_piece[slot]
        return pa.record_batch(
            {"sequence_id": sequences, "offset": offset[slot]}
        ).to_struct_array()

    ranked = with_rank_by_count(
        materialized.select(key, "length"), "place", ["length"], "length", key
    )
    slot = arrow_udf(find_slot, "sequence_id long, offset long")("length", "place")
    assignments = ranked.select(key, slot.alias("slot"))
    return with_lookup_fields(
        materialized, {key: col(key)}, assignments, col("slot")
    ).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces in offset order, giving one row per `sequence_id`."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    return packed.groupBy("sequence_id").agg(concatenated.alias("ids"))


def _build_slots(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece index, first sequence id and offset of every configuration slot.

    Slots and pieces are ordered by length. A slot maps consecutive pieces to consecutive sequences.
    """
    lengths = RaggedArray.of_lists(pa.array(list(plan), pa.list_(pa.int64())))
    counts = np.array(list(plan.values()), np.int64)
    config_idx = lengths.owners()
    prefix_sums = np.cumsum(lengths.values) - lengths.values
    offsets = prefix_sums - prefix_sums[lengths.offsets[config_idx]]
    order = np.argsort(lengths.values, kind="stable")
    slot_counts = counts[config_idx[order]]
    return (
        np.cumsum(slot_counts) - slot_counts,
        (np.cumsum(counts) - counts)[config_idx[order]],
        offsets[order],
    )
