"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from viewledger.llm import bpe
from viewledger.llm.vocabulary import (
    SegmentEncoder,
    default_tokenizer_path,
    read_tokenizer,
)

WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aeilnst'.,|<>=-019é日",
    " ",
    "  ",
    "'ll",
    "!\v",
    "<|endoftext|>",
]


@cache
def library():
    return Tokenizer.from_file(default_tokenizer_path())


@cache
def encoder():
    return bpe.BacktrackingEncoder(read_tokenizer(None))


@cache
def segment_encoder():
    return SegmentEncoder.of_library(read_tokenizer(None))


def expected_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "both_ways", [bpe.round_trip, lambda docs: bpe.decode(bpe.encode(docs))]
)
def test_encoding_matches_reference_and_round_trips(spark, both_ways):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(generate_words(1, 30_000))]
    rows = both_ways(documents(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == (expected_ids(row.text), row.text or "")


@settings(deadline=None, max_examples=600, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3))
)
def test_full_text_and_segmented_encoding_match_reference(fragments):
    text = "".join(fragments)
    assert encoder().encode(text) == expected_ids(text)
    segmented_ids = segment_encoder().encode(pa.array([text, "", text]))
    assert [ids.tolist() for ids in segmented_ids] == [
        expected_ids(text),
        [],
        expected_ids(text),
    ]


def test_token_pair_merges_match_reference_across_vocabulary():
    texts = library().decode_batch(
        [[token, token * 7 % 50_000] for token in range(50_000)]
    )
    assert list(map(encoder().encode, texts)) == list(map(expected_ids, texts))


@pytest.mark.parametrize("unit", ["a", "=", "ab", "0", " ", "thein", "-="])
def test_long_word_encoding_matches_reference(unit):
    assert encoder().encode(unit * 20_001) == expected_ids(unit * 20_001)


def test_decode_handles_null_invalid_and_truncated_ids(spark):
    partial_char_ids = expected_ids("𝄞")[:2]
    rows = [
        (0, None),
        (1, []),
        (2, [None, -1, 64, 10**6]),
        (3, [*partial_char_ids, 64]),
    ]
    decoded = bpe.decode(spark.createDataFrame(rows, "n int, ids array<int>")).orderBy(
        "n"
    )
    assert [row.decoded for row in decoded.collect()] == ["", "", "a", "�a"]


def test_rejects_unsupported_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        bpe.encode(documents(spark, []), path)
