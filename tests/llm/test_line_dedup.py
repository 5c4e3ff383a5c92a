"""Test line-level deduplication across documents."""

import re
from collections import Counter

from tests.llm.corpus import documents, collect_row_counts
from viewledger.llm.line_dedup import drop_repeated_lines

NOTICE = "Tous droits réservés par l'auteur du site."


def collect_dedup_results(spark, rows):
    deduped = drop_repeated_lines(documents(spark, rows))
    return collect_row_counts(deduped, "doc_id", "n_lines", "n_dropped", "kept_text")


def test_keeps_duplicate_line_only_in_document_with_highest_id(spark):
    rows = [
        (1, f"a\n{NOTICE}\n\nb\n"),
        (2, f" \t{NOTICE.replace('site', 'SITE')}\r"),
        (3, f"{NOTICE}\nc\n{NOTICE}"),
        (4, NOTICE),
        (5, f"{NOTICE}\n{NOTICE}"),
        (6, NOTICE.upper()),
        (7, None),
        (8, ""),
    ]
    assert sorted(collect_dedup_results(spark, rows)) == [
        (1, 5, 1, "a\n\nb\n"),
        (2, 1, 1, ""),
        (3, 3, 2, "c"),
        (4, 1, 1, ""),
        (5, 2, 0, f"{NOTICE}\n{NOTICE}"),
        (6, 1, 0, NOTICE.upper()),
        (7, 1, 0, ""),
        (8, 1, 0, ""),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, "é" * 39) for doc_id in range(9)] + [
        (n % 4, NOTICE) for n in range(12)
    ]
    assert collect_dedup_results(spark, rows) == Counter(
        (doc_id, 1, 0, text) for doc_id, text in rows
    )


def test_rows_with_duplicate_or_null_ids_count_once_and_keep_unique_lines(spark):
    rows = [(None, NOTICE)] * 2 + [(1, f"x\n{NOTICE}"), (1, f"{NOTICE}\ny")]
    rows += [(doc_id, NOTICE) for doc_id in (2, 3, 4)]
    assert collect_dedup_results(spark, rows) == Counter(
        [(None, 1, 1, "")] * 2
        + [
            (1, 2, 1, "x"),
            (1, 2, 1, "y"),
            (2, 1, 1, ""),
            (3, 1, 1, ""),
            (4, 1, 0, NOTICE),
        ]
    )


def test_null_id_texts_are_not_aggregated_into_one_list(spark):
    rows = [(None, f"{number}\n{NOTICE}") for number in range(500)]
    rows += [(doc_id, NOTICE) for doc_id in range(4)]
    actual = collect_dedup_results(spark, rows)
    assert all((None, 2, 1, str(number)) in actual for number in range(500))
    assert (3, 1, 0, NOTICE) in actual

    plan = (
        drop_repeated_lines(documents(spark, rows))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    grouping_keys = re.findall(r"Aggregate \[(.*?)\], .*collect_", plan.toString())
    assert grouping_keys and all("text_hash" in keys for keys in grouping_keys)


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [str(number) for number in range(50_000)]
    rows = [(0, "\n".join(f"{line}\n{NOTICE}" for line in unique_lines))]
    actual = collect_dedup_results(
        spark, rows + [(doc_id, NOTICE) for doc_id in range(1, 5)]
    )
    assert (0, 100_000, 50_000, "\n".join(unique_lines)) in actual
