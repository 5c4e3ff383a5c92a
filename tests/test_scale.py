"""Physical plan tests: predicate pushdown, shuffle reuse and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, spark_partition_id, xxhash64

from tests.samples import collect_row_counts, feb, listed
from viewledger.operators import photo_reports, skew, tags
from viewledger.queries import all_queries
from viewledger.schemas import STATS_PHOTOS
from viewledger.sources.scratch import Scratch
from viewledger.sources.tables import import_tables

QUERIES = all_queries()


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "name", ["photo_stats", "daily_totals", "photo_urls", "walk_contacts"]
)
def test_responses_are_filtered_at_scan_and_parsed_once(
    spark, data_dir, as_if_large, name
):
    plan = final_plan(QUERIES[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    payload_shuffles = re.findall(
        r"- Exchange hashpartitioning.*\n.*(?:payload|content)", plan
    )
    assert len(payload_shuffles) == 1
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(method,", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "walk_set_photos",
        "catalog_changes",
        "top_fans",
        "set_stats",
        "collection_rollup",
    ],
)
def test_reused_pages_are_scanned_once(spark, data_dir, as_if_large, name):
    plan = final_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[response_id", plan)) == 1


@pytest.mark.parametrize("name", ["fan_influence", "related_tags", "recommend_photos"])
def test_intermediate_plans_have_no_cartesian_or_nested_loop_joins(
    spark, data_root, monkeypatch, name
):
    plans, original_save = [], Scratch.save

    def capture_plan_and_save(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", capture_plan_and_save)
    plans.append(final_plan(QUERIES[name](spark, data_root / "sf0.001")))
    assert len(plans) > 1
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_referrer_categories_prunes_columns_and_shuffles_once(
    spark, data_dir, as_if_large
):
    plan = final_plan(QUERIES["referrer_categories"](spark, data_dir))
    assert "ReadSchema: struct<url:string,views:string>" in plan
    assert plan.count("Exchange") == 1


def test_daily_leaderboard_prunes_partitions(data_root, store, as_if_large):
    import_tables(store, data_root / "sf0.001", [STATS_PHOTOS])
    plan = final_plan(
        photo_reports.daily_leaderboard(store[STATS_PHOTOS].read(), feb(5))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2020-02-05", plan)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_for_hot_key(spark, as_if_large, how):
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id) k", "xxhash64(id) v"
    )
    lookup_df = skewed_df.where("k % 7 <> 0").groupBy("k").agg(F.max("v").alias("top"))

    def compute_checksum(joined_df):
        digests = joined_df.groupBy("k").agg(bit_xor(xxhash64("*")).alias("digest"))
        return digests.agg(count("*"), bit_xor("digest"))

    checksum_df = compute_checksum(skew.lookup(skewed_df, lookup_df, ["k"], how))
    assert "skew=true" in final_plan(checksum_df)
    assert listed(checksum_df) == listed(
        compute_checksum(skewed_df.join(lookup_df, "k", how))
    )


def test_tag_pairs_of_heavily_tagged_photos_are_evenly_partitioned(spark, as_if_large):
    photo_tags = spark.range(6000).selectExpr(
        "string(id % 3) AS photo_id",
        "string(id DIV 3) AS tag",
        "3 AS photos",
        "2000 AS tags",
    )
    pairs = tags.generate_tag_pairs(photo_tags)
    partition_sizes = [
        n for _, n in listed(pairs.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 64 and max(partition_sizes) < 2 * min(
        partition_sizes
    )
    pair_counts = pairs.groupBy("tag_a", "tag_b").agg(count("*").alias("photos"))
    assert listed(pair_counts.groupBy("photos").count()) == [(3, 2000 * 1999 // 2)]


def test_lookup_is_null_safe_and_rejects_mismatched_key_types(spark):
    df = spark.range(2).selectExpr("nullif(id, 0) AS k")
    assert skew.lookup(df, df, ["k"], "inner").count() == 2
    with pytest.raises(TypeError):
        skew.lookup(df, df.selectExpr("int(k) AS k"), ["k"])


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS k", "id")
    plan = final_plan(skew.top_n_per_group(df, ["k"], ["id"], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_running_totals_and_ranks_are_exact_across_blocks(spark):
    size = 10_000
    single_group_df = skew.explode_range(spark.range(1), "n", lit(1), lit(size))
    totals_df = skew.with_exclusive_running_total(
        single_group_df, "before", ["id"], "n", col("n")
    )
    assert collect_row_counts(totals_df, "n", "before") == Counter(
        (n, n * (n - 1) // 2) for n in range(1, size + 1)
    )

    fan_counts_df = single_group_df.withColumn("fans", col("n") % 3)
    ranked_df = skew.with_rank_by_count(fan_counts_df, "place", ["id"], "fans", "n")
    ranks = sorted(listed(ranked_df, "place", "fans"))
    assert [rank for rank, _ in ranks] == list(range(1, size + 1))
    assert [fans for _, fans in ranks] == sorted(
        (n % 3 for n in range(1, size + 1)), reverse=True
    )


def test_unique_ids_do_not_depend_on_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        dict(
            listed(
                skew.with_unique_ids(
                    spark.range(0, 20_000, 1, num_partitions), "n", ["id"], after=50
                )
            )
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert (
        len(set(single_partition_ids.values())) == 20_000
        and min(single_partition_ids.values()) > 50
    )
