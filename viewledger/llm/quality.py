"""Short-circuiting document quality rules, implemented with Spark built-in functions only.

A document is kept only if it passes every rule, so evaluation can stop at the first failure. For
independent rules, the expected cost is lowest when they run in descending order of rejection rate
per unit cost. Both are estimated on a sample. Rule order affects run time, not which rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from viewledger.functions.reuse import let
from viewledger.llm.frames import ASCII_WHITESPACE, text_or_empty, split_words
from viewledger.sources.scratch import Scratch

_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 5
# Lower bound on a rule's estimated cost, since shorter timings are within measurement noise.
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails where `broken` is true. Null counts as a pass."""

    name: str
    broken: Column


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and evaluation time in seconds, measured on a sample."""

    rule: Rule
    rejection: float
    seconds: float


def text_metrics() -> dict[str, Column]:
    """Return count expressions over the full `text`, by name. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace. `word_chars` counts their characters, `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered
    by any five-word window that occurs more than once in the text.
    """
    text = text_or_empty()
    words = split_words(text)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Build rules that reject short or repetitive text, from columns named as in `text_metrics`."""
    return [
        Rule("too_short", measures["n_words"] < 10),
        Rule(
            "repeated_phrases",
            100 * measures["n_repeat_words"] > 20 * measures["n_words"],
        ),
    ]


def prose_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Build rules that reject markup, menus, heavy uppercase, numeric tables and repeated lines."""
    n_words = measures["n_words"]
    n_chars = measures["word_chars"]
    n_letters = measures["n_letters"]
    return [
        Rule("many_symbols", 100 * measures["n_symbols"] > 10 * n_words),
        Rule("odd_word_length", ~n_chars.between(3 * n_words, 12 * n_words)),
        Rule(
            "repeated_lines", 100 * measures["n_dup_lines"] > 40 * measures["n_lines"]
        ),
        Rule("few_letters", 100 * n_letters < 50 * n_chars),
        Rule("many_capitals", 100 * measures["n_capitals"] > 40 * n_chars),
    ]


def standard_rules(measures: Mapping[str, Column]) -> list[Rule]:
    return [*base_rules(measures), *prose_rules(measures)]


def apply_rules(
    docs: DataFrame,
    rules: Callable[[Mapping[str, Column]], Sequence[Rule]] = standard_rules,
    reported: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add a `kept` flag and a `rejected_by` column naming the first failed rule, if any.

    `rules` builds conditions from `text_metrics` or directly from `text`. Metrics listed in
    `reported` are added as columns for every row, so rules can reuse them at almost no cost. Other
    metrics are computed only for rows that reach a rule that needs them.

    A sample of about `sample_rows` rows is used only to order the rules. Each row is evaluated on
    its full text, regardless of other columns and without a shuffle. If several rules fail, the one
    reported depends on the order. The standard rules reject null and empty texts as too short.
    """
    metrics = text_metrics()
    reported_cols = {name: metrics[name] for name in reported}
    rule_set = rules(metrics | {name: col(name) for name in reported})
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.save(
            docs.select("text").sample(fraction, seed=0).withColumns(reported_cols)
        )
        rejected_by = first_failed_rule(
            [estimate.rule for estimate in estimate_rules(sample, rule_set)]
        )
    evaluated = docs.withColumns(reported_cols).withColumn("rejected_by", rejected_by)
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def estimate_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[RuleEstimate]:
    """Profile each rule on the sample and sort by rejections per second, descending.

    A rule's cost is its job duration minus that of a baseline job that only scans the sample. Tied
    rules keep their input order; on an empty table, all rules tie.
    """

    def profile(predicate: Column) -> tuple[float, float]:
        start_time = time.perf_counter()
        (rejection_rate,) = sample.agg(
            try_divide(count_if(predicate), count("*"))
        ).first()
        return rejection_rate or 0.0, time.perf_counter() - start_time

    scan_seconds = min(profile(col("text") == "")[1] for _ in range(2))
    measurements = ((rule, *profile(rule.broken)) for rule in rules)
    estimates = [
        RuleEstimate(rule, rejection_rate, max(seconds - scan_seconds, _MIN_SECONDS))
        for rule, rejection_rate, seconds in measurements
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection / estimate.seconds
    )


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first failed rule, or null. Spark skips the remaining rules."""
    null_string = lit(None).cast("string")
    return coalesce(*(when(rule.broken, rule.name) for rule in rules), null_string)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows by sorting within the row, in O(n log n).

    Sorting integers is much cheaper than sorting strings, so each window is first packed into a
    long: a 32-bit hash in the high bits and its position in the low bits. Only windows with
    duplicate hashes are then compared by text.
    """

    def get_window(items: Column, start: Column) -> list[Column]:
        return [items[start + offset] for offset in range(_WINDOW)]

    def pack_windows(hashes: Column) -> Column:
        return transform(
            sequence(lit(0), size(words) - _WINDOW),
            lambda start: shiftleft(F.hash(*get_window(hashes, start)).cast("long"), 32)
            + start,
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(words, start)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(lit(_WINDOW), start - get(starts, i - 1))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    packed_windows = let(transform(words, lambda word: F.hash(word)), pack_windows)
    candidates = transform(
        _filter_duplicates_by_key(packed_windows, lambda x: shiftright(x, 32)),
        unpack_window,
    )
    duplicates = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["text"]
    )
    n_repeated = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > _WINDOW, n_repeated).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = get(sorted_items, i - 1)
            next_item = get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
