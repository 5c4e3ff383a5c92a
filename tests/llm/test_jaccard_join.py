"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_words,
    collect_row_counts,
    split_words,
)
from viewledger.llm import jaccard_join
from viewledger.llm.jaccard_join import (
    JaccardThreshold,
    group_near_duplicates,
    suffix_bound,
)


def shingles(text, width):
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force(rows, percent, width):
    shingled_docs = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    groups = [{index} for index in range(len(shingled_docs))]
    for (i, (_, left)), (j, (_, right)) in combinations(enumerate(shingled_docs), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    expected = [
        (doc_id, len(shingle_set), min(shingled_docs[member][0] for member in group))
        for (doc_id, shingle_set), group in zip(shingled_docs, groups)
    ]
    return Counter(expected + [(None, None, None)] * (len(rows) - len(shingled_docs)))


def collect_duplicate_groups(spark, rows, percent=80, width=5):
    groups = group_near_duplicates(documents(spark, rows), percent / 100, width)
    return collect_row_counts(groups, "doc_id", "n_shingles", "component_id")


def test_groups_exact_duplicates_transitive_matches_and_threshold_pairs(spark):
    chain_words = generate_words("chain", 400)
    boundary_words = generate_words("edge", 104)
    long_doc_words = generate_words("long", 30_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\ttwo ", "É", "é"]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 10)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[2000:])]
    rows = [*zip(range(len(texts), 0, -1), texts), (None, "x"), (3, "x"), (3, "x")]
    assert collect_duplicate_groups(spark, rows) == brute_force(rows, 80, 5)


@pytest.mark.parametrize("percent, width", [(80, 1), (50, 2)])
def test_dense_overlaps_match_brute_force(spark, settings, percent, width):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rng = random.Random(percent)
    alphabet = "abcdefghijklmnopq"[: 17 // width - 1]
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(3, 14))) for _ in range(300)]
    rows = list(enumerate(texts))
    expected = brute_force(rows, percent, width)
    assert 20 < len({component for _, _, component in expected}) < 295
    assert collect_duplicate_groups(spark, rows, percent, width) == expected


def test_verification_count_is_linear_in_group_size(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    original = generate_words("original", 150)
    variants = (
        [*original[: n % 150], f"edit{n}", *original[n % 150 + 1 :]] for n in range(600)
    )
    actual = collect_duplicate_groups(spark, enumerate(map(" ".join, variants)))
    assert {component for _, _, component in actual} == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * 600


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(*[strategies.frozensets(strategies.integers(0, 40), min_size=1)] * 2)
def test_suffix_filter_has_no_false_negatives(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert len(left & right) <= suffix_bound(*arrays) <= min(len(left), len(right))
    is_match = JaccardThreshold(Fraction(1, 4)).verify(*arrays, len(left) + len(right))
    assert is_match == (4 * len(left & right) >= len(left | right))
