"""Test every operator with empty input and with column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, generate_words
from viewledger.llm import bpe
from viewledger.llm.jaccard_join import group_near_duplicates
from viewledger.llm.language_id import identify_language
from viewledger.llm.line_dedup import drop_repeated_lines
from viewledger.llm.packing import split_into_pieces, pack_pieces
from viewledger.llm.ppm import score_documents
from viewledger.llm.quality import apply_rules
from viewledger.llm.substring_dedup import remove_repeated_passages
from viewledger.llm.token_counts import count_tokens

# Operators, keyed by one of the columns they add.
OPERATORS = {
    "n_tokens": count_tokens,
    "component_id": group_near_duplicates,
    "ids": bpe.round_trip,
    "decoded": lambda docs: bpe.decode(bpe.encode(docs)),
    "n_removed": remove_repeated_passages,
    "n_known": lambda docs: score_documents(docs, lit(True)),
    "lang_pred": lambda docs: identify_language(
        docs, {"aa": b"tane riso", "bb": b"other"}
    ),
    "n_dropped": drop_repeated_lines,
    "kept": apply_rules,
}
CONFLICTING_COLUMNS = [
    "result",
    "digest",
    "size",
    "input_0",
    "lookup_key",
    "line",
    "place",
    "first_id",
    "a.b",
]


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output(spark, added):
    result = OPERATORS[added](documents(spark, []))
    assert added in result.columns and result.collect() == []


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, added):
    docs = documents(spark, [(n, " ".join(generate_words(0, 60))) for n in range(5)])
    input_df = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, added.upper()], lit("mine"))
    )
    result = OPERATORS[added](input_df)
    assert [name.lower() for name in result.columns].count(added) == 1
    rows = result.collect()
    assert Counter(row[name] for row in rows for name in CONFLICTING_COLUMNS) == {
        "mine": 5 * len(CONFLICTING_COLUMNS)
    }
    assert all(row[added] not in ("mine", None) for row in rows)


def test_packing_handles_empty_input_and_conflicting_columns(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).collect() == []
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "offset", "slot", "piece_number", "pieces"], lit("mine")
    )
    pieces = split_into_pieces(documents(spark, [(1, "a")]).withColumns(extra_columns))
    (row,) = pack_pieces(pieces.withColumns(extra_columns)).collect()
    assert (row.length, row.offset, row.slot, row.piece_number) == (
        2,
        0,
        "mine",
        "mine",
    )
