"""Test substring deduplication against a brute-force sliding-window implementation."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from viewledger.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, width):
    def windows(text):
        words = split_words(text)
        return enumerate(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, w in windows(text)
            if doc_id is not None and min_doc_ids[w] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, len(split_words(text)), len(removed), tuple(kept_words)


def assert_matches_brute_force(spark, rows, width):
    results = remove_repeated_passages(documents(spark, rows), width).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.kept_text)))
        for r in results
    )
    assert Counter(actual) == Counter(brute_force(rows, width))
    assert all(
        row.n_removed == sum(end - start for start, end in row.repeats)
        for row in results
    )
    return {row.doc_id: row for row in results}


def test_removes_duplicate_passages_of_at_least_fifty_words_at_any_offset(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, start=1000))
    for offset in range(52):
        passage = generate_words(
            f"passage {offset}", 49 + offset % 2 + offset // 26 * 7
        )
        rows.append(
            (
                offset,
                " ".join([*generate_words(f"a{offset}", offset), "<", *passage, ">"]),
            )
        )
        rows.append(
            (
                500 - offset,
                "\n".join([*generate_words(f"b{offset}", offset * 3), *passage]),
            )
        )
    words = generate_words("long", 40_000)
    rows += [
        (2000, " ".join(words)),
        (2001, " ".join([*words[:20_000], "NEW", *words[20_000:]])),
    ]
    rows += [
        (2000, " ".join(words[5:90])),
        (None, " ".join(words)),
        (-7, " ".join(words[-60:])),
    ] * 2
    results = assert_matches_brute_force(spark, rows, 50)
    assert results[2001].repeats == [(0, 20_000), (20_001, 40_001)]
    assert results[2001].kept_text == "NEW "


@pytest.mark.parametrize("width", [1, 6, 9])
def test_handles_overlapping_matches_with_two_word_vocabulary(spark, settings, width):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aA", k=rng.randint(0, 30))) for _ in range(80)]
    assert_matches_brute_force(
        spark, [(rng.randint(0, 60), text) for text in texts], width
    )
