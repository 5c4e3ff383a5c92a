"""Document scoring with prediction by partial matching (PPM) and a word unigram baseline.

PPM predicts each byte from the longest context of up to `order` bytes seen in training. If the
byte never followed that context, the model applies an escape probability and backs off to a shorter
context, excluding bytes seen after the longer one. Escape probabilities use method C (Moffat).

Both models grow with the corpus and are stored as Spark tables. The trie is partitioned by the last
two bytes of the context, and each partition scores its own n-grams. The most frequent n-grams and
words are broadcast, up to a row limit, and the rest are joined. This avoids both shuffling the text
and join skew from frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    make_valid_utf8,
    octet_length,
    shiftright,
    struct,
)

from viewledger.llm.batches import (
    RaggedArray,
    dictionary_encode_lists,
    text_slices,
    window_starts,
    word_lists,
)
from viewledger.llm.distinct_texts import text_digest
from viewledger.llm.frames import (
    cache_per_worker,
    make_text_udf,
    with_lookup_fields,
    working_space,
)
from viewledger.operators.skew import lookup
from viewledger.sources.scratch import Scratch

# Extracts the items a model counts (n-grams or tokens) from each text.
ItemExtractor = Callable[[pa.Array], pa.ListArray]

# Pads the initial context and marks the end of a text. It cannot occur inside a word.
_BOUNDARY_MARKER = "\n"
_SMOOTHING = 0.1
# Maximum rows of partial counts that a task buffers before merging them.
_MAX_UNMERGED_ROWS = 1 << 20
# Longer words are never broadcast, which bounds the broadcast in bytes as well as in rows.
_BROADCAST_BYTES = 64


def score_documents(
    docs: DataFrame, learn_from: Column, order: int = 4, broadcast_rows: int = 1 << 19
) -> DataFrame:
    """Score every document using models trained on the rows where `learn_from` is true.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and given an end marker. Adds:

    - `score`: the PPM log10 probability of the bytes of the space-joined words and end marker;
    - `n_tokens`: the word count plus the end marker, of which `n_known` were seen in training;
    - `base_score`: the total unigram log10 probability, estimated from `train_tokens` tokens with
      add-0.1 smoothing.

    A null or empty text contains only the end marker. Duplicate rows are included in both scoring
    and training. With no training rows, all 256 bytes are equally likely. `broadcast_rows` limits
    the broadcast size and does not affect scores.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    spark = docs.sparkSession
    extract_ngrams = partial(_extract_ngrams, order=order)
    corpus = docs.select(
        make_valid_utf8("text").alias("text"), learn_from.alias("learn")
    )
    with working_space(spark) as scratch:
        ngram_counts = scratch.save(_count_items(corpus, extract_ngrams, "long"))
        ngram_scores = scratch.save(_score_ngrams(ngram_counts, order))
        token_counts = scratch.save(_count_items(corpus, _tokenize, "string"))
        token_scores, train_tokens = _score_tokens(token_counts)

        models = {
            "grams": (extract_ngrams, ngram_scores),
            "tokens": (_tokenize, token_scores),
        }
        sums = _sum_frequent_scores(models, broadcast_rows).alias("sums")
        partial_scores = docs.select(text_digest().alias("digest"), sums).select(
            "digest", "sums.*"
        )
        partial_scores = scratch.save(partial_scores.dropDuplicates(["digest"]))
        ppm_scores = _add_rare_scores(partial_scores, "grams", ngram_scores)
        baseline_scores = _add_rare_scores(partial_scores, "tokens", token_scores)
        scores = Scratch(spark).save(lookup(ppm_scores, baseline_scores, ["digest"]))

    train_tokens_col = lit(train_tokens).cast("long").alias("train_tokens")
    result = struct("n_tokens", "n_known", train_tokens_col, "base_score", "score")
    return with_lookup_fields(docs, {"digest": text_digest()}, scores, result)


@dataclass(frozen=True)
class TrieLevel:
    """One trie level: sorted n-grams (context in the high bytes, next byte lowest) and counts."""

    depth: int
    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, depth: int, ngrams: np.ndarray, counts: np.ndarray) -> TrieLevel:
        """Truncate n-gram contexts to `depth` bytes and aggregate their counts."""
        distinct, indices = np.unique(
            _truncate_context(ngrams[counts > 0], depth), return_inverse=True
        )
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, indices, counts[counts > 0])
        return cls(depth, distinct, totals)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return self._total(self.counts, _truncate_context(ngrams, self.depth), 1)

    def in_context(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Sum `values` (one per trie entry) over all bytes seen after each n-gram's context."""
        return self._total(values, _truncate_context(ngrams, self.depth) >> 8 << 8, 256)

    def _total(
        self, values: np.ndarray, start_keys: np.ndarray, width: int
    ) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        start, end = self.grams.searchsorted([start_keys, start_keys + width])
        return prefix_sums[end] - prefix_sums[start]


def log_probabilities(levels: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, given levels from depth 0 up."""
    result = np.zeros(len(ngrams))
    escaping = np.ones(len(ngrams), bool)
    excluded_symbols = excluded_count = 0
    for level in reversed(levels):
        all_symbols = level.in_context(np.ones_like(level.counts), ngrams)
        symbols = all_symbols - excluded_symbols
        total = level.in_context(level.counts, ngrams) - excluded_count
        count = level.count(ngrams)
        is_active = escaping & (symbols > 0)
        numerator = np.where(count > 0, count, symbols)
        result[is_active] += np.log10(
            numerator[is_active] / (total + symbols)[is_active]
        )
        escaping &= count == 0
        # A context's symbols include those of its longer contexts, so they are the exclusion set.
        excluded_symbols = all_symbols
        if level.depth:
            excluded_count = level.in_context(
                levels[level.depth - 1].count(level.grams), ngrams
            )
    result[escaping] -= np.log10(256 - excluded_symbols[escaping])
    return result


def _truncate_context(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & (256 ** (depth + 1) - 1)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and join words with single spaces. Texts with no words become null."""
    return pc.binary_join(word_lists(pc.ascii_lower(texts.cast(pa.string()))), " ")


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte of each text, with its preceding context, into a big-endian integer."""
    padded = pc.binary_join_element_wise(
        _BOUNDARY_MARKER * order,
        _normalize_texts(texts).fill_null(""),
        _BOUNDARY_MARKER,
        "",
    )
    text = RaggedArray.of_bytes(padded)
    starts = window_starts(text, order + 1)
    byte_windows = np.ndarray(
        len(text.values), ">u8", np.pad(text.values, (0, 8)), strides=(1,)
    )
    ngrams = byte_windows.astype(np.uint64)[starts.values] >> np.uint64(8 * (7 - order))
    return RaggedArray(ngrams.view(np.int64), starts.offsets).to_lists()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    terminated = pc.binary_join_element_wise(
        _normalize_texts(texts), _BOUNDARY_MARKER, " "
    ).fill_null(_BOUNDARY_MARKER)
    return pc.split_pattern(terminated, " ")


def _count_items(
    corpus: DataFrame, extract_items: ItemExtractor, item_type: str
) -> DataFrame:
    """Count each `item` in the training rows (`count`) and in the whole corpus (`used`)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("item", use_threads=False)
        sums = grouped.aggregate([("count", "sum"), ("used", "sum")])
        return sums.rename_columns({"count_sum": "count", "used_sum": "used"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            texts = batch["text"].fill_null("")
            is_train = batch["learn"].fill_null(False).to_numpy(zero_copy_only=False)
            for rows in text_slices(texts):
                codes, vocabulary = dictionary_encode_lists(extract_items(texts[rows]))
                train_codes = codes.values[np.repeat(is_train[rows], codes.lengths)]
                counts = (
                    np.bincount(c, minlength=len(vocabulary))
                    for c in (train_codes, codes.values)
                )
                buffer.append(
                    pa.table([vocabulary, *counts], ["item", "count", "used"])
                )
                if sum(map(len, buffer)) > _MAX_UNMERGED_ROWS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_UNMERGED_ROWS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = corpus.mapInArrow(
        count_partition, f"item {item_type}, count long, used long"
    )
    return partial_counts.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("count", "used"))
    )


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Score every n-gram. All partitions share the top two trie levels (at most 256^2 pairs)."""
    bigram_counts = counts.groupBy(col("item") % 256**2).sum("count").toArrow()
    shared_levels = [
        TrieLevel.of(depth, *(column.to_numpy() for column in bigram_counts))
        for depth in (0, 1)
    ]

    def score_partition(partition: pa.Table) -> pa.Table:
        ngrams = partition["item"].to_numpy()
        train_counts = partition["count"].to_numpy()
        levels = [
            *shared_levels,
            *(
                TrieLevel.of(depth, ngrams, train_counts)
                for depth in range(2, order + 1)
            ),
        ]
        scores = log_probabilities(levels, ngrams)
        return partition.select(["item", "used"]).append_column("score", [scores])

    partitions = counts.withColumn("part", shiftright("item", 8) % 256**2).groupBy(
        "part"
    )
    return partitions.applyInArrow(
        score_partition, "item long, used long, score double"
    )


def _score_tokens(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each token's contribution to the document metrics, and the training token count."""
    is_known = col("count") > 0
    total, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(is_known)
    ).first()
    probability = (col("count") + _SMOOTHING) / (total + _SMOOTHING * (vocab_size + 1))
    metrics = {"n_tokens": lit(1).cast("long"), "n_known": is_known.cast("long")}
    return (
        counts.withColumns(metrics | {"base_score": log10(probability)}).drop("count"),
        total,
    )


def _sum_frequent_scores(
    models: dict[str, tuple[ItemExtractor, DataFrame]], limit: int
) -> Column:
    """For each model, sum the metrics of a text's frequent items and list its `rare` items.

    All models share one UDF, so each task needs only one Python worker.
    """
    scorers = {
        name: _build_frequent_scorer(*model, limit) for name, model in models.items()
    }

    def apply_scorers(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            name: scorer(texts).to_struct_array()
            for name, (scorer, _) in scorers.items()
        }

    schema = ", ".join(
        f"{name} struct<{fields}>" for name, (_, fields) in scorers.items()
    )
    return make_text_udf(apply_scorers, schema)(make_valid_utf8("text"))


def _build_frequent_scorer(
    extract_items: ItemExtractor, prices: DataFrame, limit: int
) -> tuple[Callable[[pa.Array], pa.RecordBatch], str]:
    """Broadcast the frequent items' scores and return a function that sums them, and its schema."""
    dtypes = dict(prices.drop("used").dtypes)
    frequent = _select_most_frequent(prices, limit).select(*dtypes).toArrow()
    get_score_table = cache_per_worker(prices.sparkSession, _index_by_item, frequent)

    def score_batch(texts: pa.Array) -> pa.RecordBatch:
        codes, vocabulary = dictionary_encode_lists(extract_items(texts))
        row_indices = get_score_table().index.get_indexer(
            vocabulary.to_numpy(zero_copy_only=False)
        )
        rare_codes = codes.where((row_indices < 0)[codes.values])
        rare_items = pa.ListArray.from_arrays(
            rare_codes.to_lists().offsets, vocabulary.take(rare_codes.values)
        )
        sums = {
            name: codes.sums(np.append(metric, 0)[row_indices][codes.values])
            for name, metric in get_score_table().items()
        }
        return pa.record_batch({"rare": rare_items, **sums})

    return score_batch, ", ".join(
        [f"rare array<{dtypes.pop('item')}>", *map(" ".join, dtypes.items())]
    )


def _select_most_frequent(prices: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent items, using a histogram cutoff to avoid a sort."""
    eligible = prices.where(
        (col("used") > 1) & (octet_length("item") <= _BROADCAST_BYTES)
    )
    bucket = floor(4 * log2("used"))
    for bucket_id, n_rows in sorted(
        eligible.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            return eligible.where(bucket > bucket_id)
    return eligible


def _index_by_item(prices: pa.Table) -> pd.DataFrame:
    return prices.to_pandas().set_index("item")


def _add_rare_scores(
    partial_scores: DataFrame, model_name: str, prices: DataFrame
) -> DataFrame:
    """Look up the rare items in the `model_name` struct and add their scores to its sums."""
    metrics = prices.drop("item", "used").columns
    rare = lookup(
        partial_scores.select("digest", explode(f"{model_name}.rare").alias("item")),
        prices,
        ["item"],
    )
    frequent = partial_scores.select(
        "digest", *(f"{model_name}.{metric}" for metric in metrics)
    )
    combined = frequent.union(rare.select("digest", *metrics))
    return combined.groupBy("digest").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )
