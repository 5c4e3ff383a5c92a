"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

1. Index. Split each text into non-overlapping blocks of half the window size, so every window
   contains a complete block.
2. Probe. Look up the rolling hash at each word position in the block index. A match between two
   texts becomes an anchor in both, so every duplicate window contains an anchor on both sides.
3. Extend. Expand each anchor to all windows that contain it. Windows that also occur in an earlier
   document are confirmed as duplicates, and overlapping or adjacent ones are merged into maximal
   spans. Candidate windows are grouped by fingerprint instead of compared pairwise, so the cost is
   linear rather than quadratic in the number of documents that share a passage.

Anchors are matched by short hashes, and false positives are discarded in the extend step. Windows
are confirmed with 96-bit fingerprints.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, sort_array, when

from viewledger.llm import parcels
from viewledger.llm.batches import (
    RaggedArray,
    coverage_mask,
    rolling_hashes,
    run_starts,
    window_starts,
    word_hashes,
    word_starts,
)
from viewledger.llm.distinct_texts import (
    distinct_texts,
    estimate_word_count,
    text_digest,
)
from viewledger.llm.frames import make_text_udf, with_lookup_fields, working_space
from viewledger.llm.parcels import Records
from viewledger.sources.scratch import Scratch

_PROBE_FIELDS = {"anchor": np.int32, "is_block": np.bool_, "is_hit": np.bool_}
_WINDOW_FIELDS = {
    "low": np.uint32,
    "high": np.uint64,
    "first_id": np.int64,
    "start": np.int32,
    "is_repeat": np.bool_,
}
_RESULT_FIELDS = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are delimited by ASCII whitespace and matched exactly, always against the original input.
    Adds `n_words`, `n_removed`, `repeats` (maximal duplicate spans as [`start`, `end`) word
    positions) and `kept_text` (the text without the removed words and their trailing whitespace).

    A null or empty text has no words and yields an empty string. Passages repeated only within one
    document, or across rows with the same id, are kept. Rows with a null id are left intact and do
    not cause removals from other rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with working_space(docs.sparkSession) as scratch:
        texts = distinct_texts(docs, scratch)
        anchors = scratch.save(_find_anchors(texts, window))
        starts = scratch.save(_find_repeated_windows(texts, anchors, window))
        starts_by_digest = texts.join(starts, "text_id", "left").select(
            "digest", "first_id", "starts"
        )
        starts_by_digest = Scratch(docs.sparkSession).save(starts_by_digest)

    dedup_udf = make_text_udf(partial(_remove_repeats, window=window), _RESULT_FIELDS)
    is_copy = coalesce(col("doc_id") > col("first_id"), lit(False))
    result = dedup_udf("text", when(col("doc_id").isNotNull(), col("starts")), is_copy)
    return with_lookup_fields(
        docs,
        {"digest": text_digest()},
        starts_by_digest,
        result,
        reading=["doc_id", "text"],
    )


def _find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's anchor hashes in the `anchors` column."""
    shards = parcels.shard_count(texts, estimate_word_count(texts))
    emit_probes = partial(_emit_probes, window=window, shards=shards)
    hits = parcels.exchange(
        texts.select("text_id", "text"),
        shards,
        emit_probes,
        _PROBE_FIELDS,
        _find_probe_hits,
    )
    return hits.select("owner", col("answers").cast("array<int>")).toDF(
        "text_id", "anchors"
    )


def _find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Return the `starts` of each text's windows that also occur in an earlier document."""
    (n_anchors,) = anchors.agg(F.sum(size("anchors"))).first()
    shards = parcels.shard_count(
        texts, (n_anchors or 0) * (window - _block_size(window) + 1)
    )
    repartitioned = texts.repartition(parcels.shuffle_partitions(texts), "text_id")
    anchored_texts = repartitioned.select("text_id", "first_id", "text").join(
        anchors, "text_id"
    )
    emit_candidates = partial(_emit_candidate_windows, window=window, shards=shards)
    confirmed = parcels.exchange(
        anchored_texts.sortWithinPartitions("text_id"),
        shards,
        emit_candidates,
        _WINDOW_FIELDS,
        _confirm_repeats,
    )
    starts = sort_array(col("answers").cast("array<int>"))
    return confirmed.select("owner", starts).toDF("text_id", "starts")


def _block_size(window: int) -> int:
    return (window + 1) // 2


def _emit_probes(batch: pa.RecordBatch, window: int, shards: int) -> Records:
    """Emit a probe at each word position, flagging those that are also index blocks.

    Duplicate probes within the batch are marked as hits immediately. One representative is routed
    by hash and the rest are spread across shards, so very common passages do not cause skew.
    """
    words = word_hashes(batch["text"])
    block_size = _block_size(window)
    starts = window_starts(words, block_size)
    starts = starts.where(np.repeat(words.lengths >= window, starts.lengths))
    row_indices = starts.owners()
    hashes = rolling_hashes(words.values, block_size)[starts.values]
    is_block = (starts.values - words.offsets[row_indices]) % block_size == 0

    duplicates, originals = parcels.repeats(hashes)
    is_block[originals[is_block[duplicates]]] = True
    is_hit = np.zeros(len(hashes), bool)
    is_hit[duplicates] = is_hit[originals] = True
    return {
        "shard": parcels.assign_shards(hashes, duplicates, shards),
        "owner": batch["text_id"].to_numpy()[row_indices],
        "anchor": hashes,
        "is_block": is_block,
        "is_hit": is_hit,
    }


def _find_probe_hits(probes: Records) -> tuple[np.ndarray, np.ndarray]:
    duplicates, originals = parcels.repeats(probes["anchor"])
    matches_index = np.zeros(len(probes["anchor"]), bool)
    matches_index[
        originals[probes["is_block"][duplicates] | probes["is_block"][originals]]
    ] = True
    matches_index[duplicates] = matches_index[originals]
    is_hit = matches_index | probes["is_hit"]
    return probes["owner"][is_hit], probes["anchor"][is_hit]


def _emit_candidate_windows(batch: pa.RecordBatch, window: int, shards: int) -> Records:
    """Emit the fingerprint of every window that contains an anchor.

    Windows that occur in an earlier document in the same batch are confirmed immediately and spread
    across shards.
    """
    words = word_hashes(batch["text"])
    block_size = _block_size(window)
    probes = window_starts(words, block_size)
    anchors = RaggedArray.of_lists(batch["anchors"])
    hashes = RaggedArray(
        rolling_hashes(words.values, block_size)[probes.values], probes.offsets
    )
    anchor_starts = probes.values[
        np.isin(_pack_owner_and_hash(hashes), _pack_owner_and_hash(anchors))
    ]
    is_candidate = coverage_mask(
        np.maximum(anchor_starts + block_size - window, 0),
        anchor_starts + 1,
        len(words.values),
    )
    starts = window_starts(words, window)
    starts = starts.where(is_candidate[starts.values])

    row_indices = starts.owners()
    low_hashes = rolling_hashes(words.values, window)[starts.values]
    windows = {
        "owner": batch["text_id"].to_numpy()[row_indices],
        "low": low_hashes,
        "high": rolling_hashes(word_hashes(batch["text"], seed=1).values, window)[
            starts.values
        ],
        "first_id": batch["first_id"].to_numpy()[row_indices],
        "start": starts.values - words.offsets[row_indices],
    }
    is_repeat = _occurs_in_earlier_doc(windows)
    shard_ids = parcels.assign_shards(low_hashes, np.flatnonzero(is_repeat), shards)
    return windows | {"shard": shard_ids, "is_repeat": is_repeat}


def _confirm_repeats(windows: Records) -> tuple[np.ndarray, np.ndarray]:
    is_repeat = windows["is_repeat"] | _occurs_in_earlier_doc(windows)
    return windows["owner"][is_repeat], windows["start"][is_repeat]


def _occurs_in_earlier_doc(windows: Records) -> np.ndarray:
    """Return a mask of windows whose fingerprint also occurs in a document with a smaller id."""
    duplicates, originals = parcels.repeats(windows["high"], windows["low"])
    min_doc_ids = windows["first_id"].copy()
    np.minimum.at(min_doc_ids, originals, windows["first_id"][duplicates])
    min_doc_ids[duplicates] = min_doc_ids[originals]
    return min_doc_ids < windows["first_id"]


def _pack_owner_and_hash(hashes: RaggedArray) -> np.ndarray:
    return (hashes.owners() << 32) | hashes.values.astype(np.uint32)


def _remove_repeats(
    texts: pa.Array, starts: pa.Array, is_copy: pa.Array, window: int
) -> dict[str, object]:
    """Merge confirmed windows into maximal spans and remove them from the text.

    Exact copies of an earlier document have all their words removed if they have at least `window`.
    """
    text = RaggedArray.of_bytes(texts)
    starts = RaggedArray.of_lists(starts)
    words = word_starts(text)
    flat_starts = starts.values + words.offsets[starts.owners()]
    remove_all = is_copy.to_numpy(zero_copy_only=False) & (words.lengths >= window)
    is_removed = coverage_mask(
        flat_starts, flat_starts + window, len(words.values)
    ) | np.repeat(remove_all, words.lengths)

    row_indices = words.owners()
    boundaries = np.append(
        np.flatnonzero(run_starts(row_indices, is_removed)), len(is_removed)
    )
    span_starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    span_ends = boundaries[1:][is_removed[boundaries[:-1]]]
    span_rows = row_indices[span_starts]
    row_offsets = words.offsets[span_rows]
    spans = pa.record_batch(
        {"start": span_starts - row_offsets, "end": span_ends - row_offsets}
    )
    span_offsets = pa.array(
        np.searchsorted(span_rows, np.arange(len(texts) + 1)), pa.int32()
    )

    next_word_starts = np.append(words.values, len(text.values))[span_ends]
    byte_ends = np.minimum(next_word_starts, text.offsets[span_rows + 1])
    is_removed_byte = coverage_mask(
        words.values[span_starts], byte_ends, len(text.values)
    )
    return {
        "n_words": words.lengths,
        "n_removed": words.sums(is_removed),
        "repeats": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
        "kept_text": text.where(~is_removed_byte).to_binary().view(pa.string()),
    }
