"""Test document scores against a reference PPM model and a unigram baseline."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_words,
    split_words,
)
from viewledger.llm.ppm import TrieLevel, log_probabilities, score_documents


def context_symbol_pairs(text, order):
    data = b"\n" * order + " ".join(split_words(lower(text))).encode() + b"\n"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def ppm_score(trie, context, symbol):
    score, excluded = 0.0, set()
    for start in range(len(context) + 1):
        symbol_counts = {
            s: n for s, n in trie[context[start:]].items() if s not in excluded
        }
        total = sum(symbol_counts.values()) + len(symbol_counts)
        if symbol in symbol_counts:
            return score + log10(symbol_counts[symbol] / total)
        score += log10(len(symbol_counts) / total) if symbol_counts else 0
        excluded |= set(symbol_counts)
    return score - log10(256 - len(excluded))


@pytest.mark.parametrize("order, broadcast_rows", [(2, 0), (4, 100), (6, 10**6)])
def test_scores_match_reference(spark, order, broadcast_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        *EDGE_CASE_TEXTS[:5],
        *(" ".join(generate_words(n, 8**n)) for n in range(6)),
    ]
    rows = [*enumerate(texts), (4, "x"), (4, "x"), (None, "no id here")]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    train_filter = col("doc_id") % 3 != 0
    scored = score_documents(
        documents(spark, rows), train_filter, order, broadcast_rows
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    for row in scored:
        frequencies = [counts[token] for token in [*split_words(lower(row.text)), None]]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(log10((n + 0.1) / smoothed_total) for n in frequencies)
        )
        assert row.score == pytest.approx(
            sum(
                ppm_score(trie, *pair) for pair in context_symbol_pairs(row.text, order)
            )
        )


def test_next_byte_probabilities_sum_to_one():
    ngrams = np.random.default_rng(0).integers(97, 102, (60, 3)) @ [256**2, 256, 1]
    levels = [TrieLevel.of(depth, ngrams, np.ones_like(ngrams)) for depth in range(3)]
    for context in [*(ngrams >> 8), ord("a"), 0]:
        probabilities = 10 ** log_probabilities(levels, context * 256 + np.arange(256))
        assert probabilities.sum() == pytest.approx(1)


def test_untrained_model_has_uniform_byte_distribution(spark):
    (row,) = score_documents(documents(spark, [(1, "ab")]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-3 * log10(256))
