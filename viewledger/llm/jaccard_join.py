"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

Under any global ordering, two sufficiently similar sets share a shingle in their prefixes.
Ordering shingles by ascending corpus frequency keeps the number of candidates low. Texts are
joined on these prefix shingles, and pairs must pass the length, positional and suffix filters
before their sets are intersected (PPJoin+; Xiao, Wang, Lin and Yu).

Near duplicates share their prefix shingles, so enumerating all pairs in a cluster is quadratic.
Instead, each pass joins a shingle's postings to a small subset of them, the leaders. Texts already
in the same connected component are not paired again, and a shingle is done once its postings are
all connected or have all been leaders. No edge between two components can be missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from viewledger.llm import parcels
from viewledger.llm.batches import (
    RaggedArray,
    concat_ranges,
    rolling_hashes,
    window_starts,
    word_hashes,
)
from viewledger.llm.distinct_texts import (
    distinct_texts,
    estimate_word_count,
    text_digest,
)
from viewledger.llm.frames import with_lookup_fields, working_space
from viewledger.llm.parcels import Records
from viewledger.operators.graphs import connected_components
from viewledger.operators.skew import lookup, shared
from viewledger.sources.scratch import Scratch

# Factor by which the number of leaders per shingle grows on each pass.
_LEADER_GROWTH = 32
# Maximum recursion depth of the suffix filter.
_SUFFIX_DEPTH = 3
_WORDS_PER_BLOCK = 1 << 19
# Number of low bits in a token that store the shingle hash.
_HASH_BITS = 56
_HASH_MASK = (1 << _HASH_BITS) - 1


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Each document is represented as a set of `width`-word shingles, hashed to 64 bits. Words are
    split on ASCII whitespace and A-Z is lowercased. A text with fewer words yields one shingle. Two
    documents match if their Jaccard similarity is at least `threshold`.

    A text that is null or has no words has no shingles and matches nothing, not even its exact
    duplicates. Each row is clustered by its own text, even if ids are duplicated. Rows with a null
    id are excluded from clustering and get nulls.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and a shingle needs a word")
    similarity = JaccardThreshold(Fraction(threshold).limit_denominator(10_000))
    with working_space(docs.sparkSession) as scratch:
        texts = distinct_texts(docs, scratch)
        ranked = scratch.save(
            _order_shingles_by_frequency(texts, width, similarity, scratch)
        )
        components = _find_connected_components(ranked, similarity, scratch)
        members = ranked.drop("tokens", "centrality").join(
            components, "text_id", "left"
        )
        members = shared(
            members.withColumn("component", coalesce("component", "text_id"))
        )
        min_ids = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
        assignments = lookup(members, min_ids, ["component"]).select(
            "digest", "size", "least_id"
        )
        assignments = Scratch(docs.sparkSession).save(assignments)

    size = when(col("doc_id").isNotNull(), coalesce("size", lit(0)))
    component = when(size > 0, col("least_id")).otherwise(col("doc_id"))
    result = struct(size.alias("n_shingles"), component.alias("component_id"))
    return with_lookup_fields(
        docs, {"digest": text_digest()}, assignments, result, reading=["doc_id"]
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """Overlap and size constraints for a Jaccard threshold, in exact integer arithmetic."""

    threshold: Fraction

    def is_share(self, subset_size: Column, set_size: Column) -> Column:
        """Check that `subset_size` is at least the threshold fraction of `set_size`."""
        return (
            subset_size * self.threshold.denominator
            >= set_size * self.threshold.numerator
        )

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        min_ratio = self.threshold / (1 + self.threshold)
        return (
            overlap * min_ratio.denominator >= (size + other_size) * min_ratio.numerator
        )

    def verify(self, left: np.ndarray, right: np.ndarray, total_size: int) -> bool:
        """Check whether two sets match, given their sorted non-unique shingles and total size."""
        min_overlap = ceil(total_size * self.threshold / (1 + self.threshold))
        if min(len(left), len(right)) < min_overlap:
            return False
        prefix_end = min(left[-min_overlap], right[-min_overlap])
        i = left.searchsorted(prefix_end, "right")
        j = right.searchsorted(prefix_end, "right")
        min_overlap -= _overlap(left[:i], right[:j])
        suffixes = left[i:], right[j:]
        return (
            suffix_bound(*suffixes) >= min_overlap
            and _overlap(*suffixes) >= min_overlap
        )


def suffix_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return an upper bound on the overlap of two sorted sets, using recursive median splits."""
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    split = right.searchsorted(left[middle])
    found = int(split < len(right) and right[split] == left[middle])
    lower = suffix_bound(left[:middle], right[:split], depth - 1)
    return (
        lower
        + found
        + suffix_bound(left[middle + 1 :], right[split + found :], depth - 1)
    )


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text. Short texts are padded to one shingle."""
    words = word_hashes(pc.ascii_lower(texts))
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded = RaggedArray.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
    padded.values[concat_ranges(padded.offsets[:-1], words.lengths)] = words.values
    starts = window_starts(padded, width)
    hashes = RaggedArray(
        rolling_hashes(padded.values, width)[starts.values], starts.offsets
    )
    is_first = np.ones(len(hashes.values), bool)
    is_first[parcels.repeats(hashes.values, hashes.owners())[0]] = False
    return hashes.where(is_first)


def _order_shingles_by_frequency(
    texts: DataFrame, width: int, similarity: JaccardThreshold, scratch: Scratch
) -> DataFrame:
    """Compute each text's `size` and encode its shared shingles as sorted `tokens`.

    A token packs a 7-bit log-frequency band above the shingle hash. Shingles unique to a text
    implicitly sort first and are omitted. A text whose prefix has only unique shingles cannot match
    anything and gets no tokens. Within a near-duplicate cluster, the text with the highest
    `centrality` is the most similar to the others.

    Frequencies are requested per block of texts, and each block sends every distinct shingle once.
    """
    word_count = estimate_word_count(texts)
    shards = parcels.shard_count(texts, word_count)
    block_size = ceil(
        _WORDS_PER_BLOCK * max(texts.count(), 1) / max(word_count, _WORDS_PER_BLOCK)
    )
    texts = texts.withColumn("block", expr(f"text_id DIV {block_size}"))

    def rank_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles = _shingles(block["text"].combine_chunks(), width)
        banded_keys = pc.list_flatten(responses["answers"]).to_numpy()
        keys = _count_key(
            parcels.hash_to_shard(shingles.values, shards), shingles.values
        )
        indices = pc.index_in(keys, pa.array(banded_keys & _HASH_MASK))
        common = shingles.where(indices.is_valid().to_numpy(zero_copy_only=False))
        bands = banded_keys[indices.drop_null().to_numpy()] & ~_HASH_MASK
        tokens = RaggedArray(
            bands | (common.values.view(np.int64) & _HASH_MASK), common.offsets
        )
        can_match = similarity.is_share(tokens.lengths, shingles.lengths)
        candidate_tokens = tokens.where(np.repeat(can_match, tokens.lengths))
        features = [
            shingles.lengths,
            common.sums(bands >> _HASH_BITS),
            candidate_tokens.to_lists(),
        ]
        id_cols = ["text_id", "first_id", "digest"]
        return pa.table(
            [*block.select(id_cols), *features], [*id_cols, "size", "bands", "tokens"]
        )

    responses = scratch.save(_count_shared_shingles(texts, width, shards))
    blocks = texts.groupBy("block").cogroup(responses.groupBy("owner"))
    schema = "text_id long, first_id long, digest binary, size long, bands long, tokens array<long>"
    centrality = try_divide(col("bands") + _deterministic_uniform(), "size")
    ranked = blocks.applyInArrow(rank_block, schema).withColumn(
        "tokens", sort_array("tokens")
    )
    return ranked.withColumn("centrality", centrality).drop("bands")


def _count_shared_shingles(texts: DataFrame, width: int, shards: int) -> DataFrame:
    """Return, per block, the frequency band and key of each shingle found in multiple texts."""

    def emit_partial_counts(batch: pa.RecordBatch) -> Records:
        shingles = _shingles(batch["text"], width)
        hashes = shingles.values
        blocks = np.repeat(batch["block"].to_numpy(), shingles.lengths)
        duplicate_idx, first_idx = parcels.repeats(hashes, blocks)
        records = {
            "shard": parcels.hash_to_shard(hashes, shards),
            "owner": blocks,
            "shingle": hashes,
            "count": 1 + np.bincount(first_idx, minlength=len(hashes)),
        }
        return {
            name: np.delete(values, duplicate_idx) for name, values in records.items()
        }

    def compute_frequency_bands(records: Records) -> tuple[np.ndarray, np.ndarray]:
        duplicate_idx, first_idx = parcels.repeats(records["shingle"])
        totals = records["count"].astype(np.int64)
        np.add.at(totals, first_idx, totals[duplicate_idx])
        totals[duplicate_idx] = totals[first_idx]
        is_shared = totals > 1
        bands = (3 * np.log2(totals[is_shared])).astype(np.int64) << _HASH_BITS
        keys = _count_key(records["shard"], records["shingle"][is_shared])
        return records["owner"][is_shared], bands | keys

    fields = {"shingle": np.uint32, "count": np.uint32}
    return parcels.exchange(
        texts.select("text_id", "block", "text"),
        shards,
        emit_partial_counts,
        fields,
        compute_frequency_bands,
    )


def _count_key(shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build the shingle aggregation key. Collisions only inflate counts, equally for all texts."""
    return (shards << 32) | hashes.astype(np.uint32)


def _find_connected_components(
    ranked: DataFrame, similarity: JaccardThreshold, scratch: Scratch
) -> DataFrame:
    """Return the `component` of each `text_id` that has at least one match."""
    postings = _explode_prefixes(ranked, similarity).withColumn(
        "component", col("text_id")
    )
    components = postings.select("text_id", "component").limit(0)
    checked_pairs = ranked.sparkSession.createDataFrame(
        [], "a long, b long, linked boolean"
    ).limit(0)
    leader_quota = 0
    while True:
        postings = scratch.save(
            _select_active_postings(postings, leader_quota, similarity)
        )
        if postings.where("NOT in_largest").isEmpty():
            return components
        candidates = _generate_candidate_pairs(postings, similarity)
        pairs = scratch.save(candidates.join(checked_pairs, ["a", "b"], "left_anti"))
        newly_checked = scratch.save(_verified(pairs, ranked, similarity))
        checked_pairs = checked_pairs.union(newly_checked)
        if not newly_checked.where("linked").isEmpty():
            edges = checked_pairs.where("linked").select("a", "b")
            components = connected_components(edges, scratch).withColumnRenamed(
                "node", "text_id"
            )
        remaining = postings.where(~col("leads")).drop(
            "component", "leads", "in_largest"
        )
        postings = remaining.join(components, "text_id", "left")
        postings = postings.withColumn("component", coalesce("component", "text_id"))
        leader_quota = max(leader_quota, 1) * _LEADER_GROWTH


def _explode_prefixes(ranked: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return one row per prefix `token` of each text. `rest` counts that token and all after it."""
    with_counts = ranked.withColumn("n_tokens", F.size("tokens").cast("long"))
    exploded = with_counts.select("*", posexplode("tokens").alias("position", "token"))
    remaining_tokens = (col("n_tokens") - col("position")).alias("rest")
    postings = exploded.select(
        "token", "text_id", "size", "centrality", remaining_tokens
    )
    return postings.where(similarity.is_share(col("rest"), col("size")))


def _select_active_postings(
    postings: DataFrame, leader_quota: int, similarity: JaccardThreshold
) -> DataFrame:
    """Select postings of tokens that could still merge components, and flag leaders in `leads`.

    The smaller text of a matching pair also passes the positional filter against its own size, so
    only postings that pass it need to be leaders. The one with the highest centrality is selected,
    along with roughly `leader_quota` others.
    """
    size = col("size")
    remaining_tokens = col("rest")
    is_eligible = similarity.links(remaining_tokens, size, size)
    token_stats = (
        postings.groupBy("token", "component")
        .agg(
            count("*").alias("n_holders"),
            F.min("size").alias("least_size"),
            F.max(when(is_eligible, col("centrality"))).alias("most_central"),
        )
        .groupBy("token")
        .agg(
            count("*").alias("n_components"),
            max_by("component", "n_holders").alias("largest"),
            F.sum("n_holders").alias("n_holders"),
            F.min("least_size").alias("least_size"),
            F.max("most_central").alias("most_central"),
        )
        .where((col("n_components") > 1) & col("most_central").isNotNull())
    )
    is_selected = (col("centrality") == col("most_central")) | (
        _deterministic_uniform() * col("n_holders") < leader_quota
    )
    can_match = similarity.links(remaining_tokens, size, col("least_size"))
    return lookup(postings, token_stats, ["token"], "inner", can_match).select(
        *postings.columns,
        (is_eligible & is_selected).alias("leads"),
        (col("component") == col("largest")).alias("in_largest"),
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Pair leaders with postings in other components, applying length and positional filters.

    The length filter compares set sizes, and the positional filter uses the tokens remaining from
    the shared token onward. Leaders in a token's largest component are joined only to postings
    outside it, so pairs within that component are never generated.
    """
    in_largest = col("in_largest")
    size = col("size")
    other_size = col("leader.size")
    leaders = postings.where("leads").select(
        "token",
        in_largest.alias("led_from_largest"),
        struct("text_id", "component", "size", "rest").alias("leader"),
    )
    join_flags = when(in_largest, lit([False])).otherwise(lit([False, True]))
    probes = postings.withColumn("led_from_largest", explode(join_flags))
    join_condition = (
        (col("component") != col("leader.component"))
        & similarity.is_share(least(size, other_size), greatest(size, other_size))
        & similarity.links(least("rest", "leader.rest"), size, other_size)
    )
    joined = lookup(
        probes, leaders, ["token", "led_from_largest"], "inner", join_condition
    )
    id_cols = "text_id", "leader.text_id"
    return joined.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
    ).distinct()


def _verified(
    pairs: DataFrame, ranked: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    def verify(left: pa.Array, right: pa.Array, total_sizes: pa.Array) -> pa.Array:
        token_sets = RaggedArray.of_lists(left), RaggedArray.of_lists(right)
        return pa.array(
            map(similarity.verify, *token_sets, total_sizes.to_pylist()), pa.bool_()
        )

    endpoints = pairs.withColumn("text_id", explode(array("a", "b")))
    joined = lookup(
        endpoints, ranked.select("text_id", "size", "tokens"), ["text_id"], "inner"
    )
    pair_tokens = joined.groupBy("a", "b").agg(
        collect_list("tokens").alias("sets"), F.sum("size").alias("sizes")
    )
    is_match = arrow_udf(verify, "boolean")(col("sets")[0], col("sets")[1], "sizes")
    return pair_tokens.select("a", "b", is_match.alias("linked"))


def _deterministic_uniform() -> Column:
    """Hash `text_id` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64("text_id"), 11) / float(1 << 53)
