"""Test routing packed records to shards, and results back to texts, over any number of hops."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_words
from viewledger.llm import parcels, substring_dedup


@pytest.mark.parametrize("parcels_per_batch", [3, 8, 256])
def test_exchange_groups_records_by_shard(spark, monkeypatch, parcels_per_batch):
    monkeypatch.setattr(parcels, "_PARCELS_PER_BATCH", parcels_per_batch)

    def emit_record_per_shard(batch):
        shards = np.tile(np.arange(20), len(batch))
        return {
            "owner": batch["text_id"].to_numpy().repeat(20),
            "shard": shards,
            "n": shards,
        }

    def sum_shard(records):
        return records["owner"], np.full(len(records["n"]), records["n"].sum())

    texts = spark.range(50).selectExpr("id * 10000000000 AS text_id", "'' AS text")
    actual = parcels.exchange(
        texts, 20, emit_record_per_shard, {"n": np.int16}, sum_shard
    ).collect()
    assert [sorted(row.answers) for row in actual] == [list(range(0, 1000, 50))] * 50


def test_common_passage_does_not_cause_shard_skew():
    texts = [" ".join([*generate_words("everywhere", 50), str(n)]) for n in range(5000)]
    batch = pa.record_batch({"text_id": range(5000), "text": texts})
    shard_sizes = np.bincount(
        substring_dedup._emit_probes(batch, window=50, shards=100)["shard"]
    )
    assert shard_sizes.max() < 1.5 * shard_sizes.mean()
