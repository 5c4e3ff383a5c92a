"""Test packing plan bounds and document reconstruction from packed sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_row_counts,
)
from viewledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from viewledger.llm.packing_plan import best_fit, knapsack, plan_packing
from viewledger.llm.queries import packing_manifest
from viewledger.llm.vocabulary import default_tokenizer_path


def build_plan_and_baseline(lengths, capacity, scale_factor=1):
    histogram = np.bincount(lengths, minlength=capacity + 1) * scale_factor
    plan = plan_packing(histogram)
    packed_counts = np.zeros_like(histogram)
    for configuration, count in plan.items():
        assert 0 < sum(configuration) <= capacity and count > 0
        np.add.at(packed_counts, list(configuration), count)
    assert packed_counts.tolist() == histogram.tolist()
    return plan, best_fit(histogram, Counter())


@pytest.mark.parametrize(
    "least, most", [(1, 256), (1, 4), (65, 128), (100, 100), (129, 256)]
)
def test_plan_packs_all_pieces_and_is_no_worse_than_best_fit(least, most):
    plan, baseline = build_plan_and_baseline(
        np.random.default_rng(0).integers(least, most + 1, 3000), 256
    )
    assert plan.total() <= baseline.total()


def test_plan_is_near_optimal_and_beats_best_fit_at_scale():
    lengths = np.random.default_rng(0).integers(50, 112, 3000)
    scale_factor = 10**7
    plan, baseline = build_plan_and_baseline(lengths, 256, scale_factor)
    lower_bound = lengths.sum() * scale_factor / 256
    assert plan.total() < 1.002 * lower_bound < 1.04 * lower_bound < baseline.total()
    assert len(plan) < 50_000


def test_knapsack_allows_repeated_items_and_unused_capacity():
    best_values = knapsack(np.array([3, 5]), np.array([4.0, 7.0]), 11)
    assert best_values.tolist() == [0, 0, 0, 4, 4, 7, 8, 8, 11, 12, 14, 15]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, n)) for n in [*range(60), 20_000]),
    ]
    texts += [" a" * count for count in (62, 63, 64, 127)]
    packed = pack_pieces(split_into_pieces(documents(spark, enumerate(texts)), 64), 64)
    sequences = {
        n: np.frombuffer(ids, "<u4") for n, ids in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 64

    reconstructed = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id])
        assert row.piece == 0 or row.length == 64
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert list(reconstructed.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert len(sequences) <= sum(map(len, reconstructed.values())) / 64 + 2


def test_duplicate_rows_and_null_ids_get_distinct_offsets(spark):
    manifest = packing_manifest(documents(spark, [(1, None), (1, None), (None, "")]))
    assert collect_row_counts(manifest, "doc_id") == {(1,): 2, (None,): 1}
    assert sorted(collect_row_counts(manifest, "offset", "length", "ids_crc32")) == [
        (offset, 1, zlib.crc32(bytes(4))) for offset in range(3)
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 8)
