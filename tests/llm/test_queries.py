"""Test the built-in corpus queries against reference SQL and check their physical plans."""

from collections import Counter

import duckdb
import pytest

from viewledger.llm import queries


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.dedup_lines, queries.DEDUP_LINES_SQL),
        (queries.dedup_substrings, queries.DEDUP_SUBSTRINGS_SQL),
        (queries.judge_quality, queries.JUDGE_QUALITY_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql)
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    "name", ["count_tokens", "bpe_round_trip", "identify_languages", "judge_quality"]
)
def test_per_document_queries_prune_columns_and_avoid_shuffles(spark, data_dir, name):
    plan = (
        getattr(queries, name)(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and plan.count("in_slices(") <= 1
