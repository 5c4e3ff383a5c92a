"""Test chunked token counts against full-text counts from the tokenizer libraries."""

import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from viewledger.llm.token_counts import (
    PieceEncoder,
    WordEncoder,
    count_tokens,
    spliced_count,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"ab'l s1.\n\té́ 日𝄞",
    "  ",
    " the",
    "'ll",
    "ing",
    "<|endoftext|>",
    "a" * 40,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def encoder(name):
    encoder_cls = PieceEncoder if name.endswith(".model") else WordEncoder
    return encoder_cls(Path(get_tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_counts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(generate_words(1, 30_000))]
    results = count_tokens(
        documents(spark, enumerate(texts)), get_tokenizer_path(name), 200, 32
    ).collect()
    assert {row.doc_id: row.n_tokens for row in results} == {
        doc_id: whole_count(name)(text or "") for doc_id, text in enumerate(texts)
    }
    assert max(row.n_splices for row in results) > 500


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(
    fragments=strategies.lists(
        strategies.sampled_from(FRAGMENTS), min_size=20, max_size=120
    ),
    chunk=strategies.integers(3, 40),
    overlap=strategies.integers(1, 12),
)
def test_count_is_independent_of_chunk_boundaries(name, fragments, chunk, overlap):
    text = "".join(fragments)
    assert spliced_count(text, encoder(name).encode, chunk, overlap)[0] == whole_count(
        name
    )(text)


def test_overlap_expands_for_long_word_then_shrinks():
    text = "x" * 1000 + " and so on" * 200
    count, splices, expansions = spliced_count(
        text, encoder(TOKENIZER_FILES[0]).encode, 100, 64
    )
    assert count == whole_count(TOKENIZER_FILES[0])(text)
    assert expansions == 4 and splices > 8


def test_rejects_overlap_equal_to_chunk_size(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), chunk=10, overlap=10)
