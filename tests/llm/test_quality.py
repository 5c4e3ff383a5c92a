"""Tests for quality metrics, rule ordering and short-circuit rule evaluation."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error, repeat, sha2, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_row_counts,
    split_words,
)
from viewledger.llm.quality import Rule, apply_rules, estimate_rules, first_failed_rule
from viewledger.llm.queries import judge_quality

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_are_exact_despite_hash_collisions(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "b ", "\n", "#\r"], k=n)) for n in range(80)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(map(str, range(300_000)))]
    result_df = apply_rules(
        documents(spark, enumerate(texts)), lambda _: [], METRIC_COLUMNS
    )
    expected = Counter(
        (doc_id, *expected_metrics(text), True) for doc_id, text in enumerate(texts)
    )
    assert collect_row_counts(result_df, "doc_id", *METRIC_COLUMNS, "kept") == expected


def test_default_rules_reject_low_quality_text_without_python_udfs(spark):
    words = generate_words(0, 60)
    texts = {
        None: " ".join(words),
        "too_short": None,
        "repeated_phrases": " ".join(words + words[:20]),
        "many_symbols": "# ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\nmenu\n".join(words),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "many_capitals": " ".join(words).upper(),
    }
    result_df = apply_rules(documents(spark, enumerate(texts.values())))
    expected = Counter(
        (rule_name, rule_name is None, text) for rule_name, text in texts.items()
    )
    assert collect_row_counts(result_df, "rejected_by", "kept", "text") == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    sample_df = documents(spark, [(n, str(n)) for n in range(200)])
    number = col("text").cast("int")
    slow_predicate = sha2(repeat("text", 3_000_000), 512) != ""
    rules = [
        Rule("never", number < 0),
        Rule("slow", when(slow_predicate, number < 110)),
        Rule("cheap", number < 100),
    ]
    estimates = [(e.rule.name, e.rejection) for e in estimate_rules(sample_df, rules)]
    assert estimates == [("cheap", 0.5), ("slow", 0.55), ("never", 0)]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = [
        Rule("first", col("text") == "x"),
        Rule("second", raise_error("reached").isNull()),
    ]
    assert collect_row_counts(
        documents(spark, [(1, "x")]), first_failed_rule(rules)
    ) == {("first",): 1}


def test_quality_filter_agrees_with_labels(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    result_df = (
        judge_quality(spark, large_data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    counts = collect_row_counts(result_df, "quality", "kept")
    assert counts[1, False] < 0.01 * counts[1, True]
    assert counts[0, True] < 0.05 * counts[0, False]
