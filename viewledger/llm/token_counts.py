"""Exact token counts for documents of any length, using overlap resynchronisation.

A tokenizer needs about 100 bytes of memory per token, so long texts are encoded in overlapping
chunks. Tokens near a chunk edge are unreliable, but adjacent chunks resynchronise within their
overlap. They are spliced at a token boundary that is

- stable: the tokenizer never merges across it;
- shared: both chunks have it at the same text offset; and
- verified: both chunks produce identical tokens up to the third stable boundary after it, so it
  is affected by neither the end of the first chunk nor the start of the second.

If an overlap has no such boundary, it is doubled until one is found or the text ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from viewledger.llm.frames import cache_per_worker, make_text_udf, with_struct_fields
from viewledger.llm.vocabulary import (
    SegmentEncoder,
    is_plain_byte_level,
    load_tokenizer,
    read_tokenizer,
)

# Number of stable boundaries after a splice point over which both chunks must match.
_PROOF_BOUNDARIES = 3


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text excluding BOS and EOS tokens.

    `tokenizer_path` points to a `tokenizers` `.json` file or a SentencePiece `.model` file.
    `chunk` and `overlap` are sizes in characters and do not affect the count. `n_splices` and
    `n_widenings` record how many times chunks were spliced and overlaps were doubled.

    Null and empty texts have 0 tokens. Each row is counted independently, regardless of its other
    columns, and no shuffle is required.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    encoder_cls = (
        PieceEncoder if str(tokenizer_path).endswith(".model") else WordEncoder
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, encoder_cls, read_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        is_single_chunk = pc.utf8_length(texts).to_numpy() <= chunk + overlap
        counts = np.zeros((3, len(texts)), np.int64)
        counts[0, is_single_chunk] = get_encoder().count(texts.filter(is_single_chunk))
        for row in np.flatnonzero(~is_single_chunk):
            counts[:, row] = spliced_count(
                texts[row].as_py(), get_encoder().encode, chunk, overlap
            )
        return dict(zip(["n_tokens", "n_splices", "n_widenings"], counts))

    count_udf = make_text_udf(
        count_batch, "n_tokens long, n_splices long, n_widenings long"
    )
    return with_struct_fields(docs, count_udf(make_valid_utf8("text")))


@dataclass(frozen=True)
class Chunk:
    """A tokenized span of a text."""

    ids: Sequence[int]
    # Maps a token index to its start offset in the full text.
    offset: Callable[[int], int]
    # Whether the boundary before a token is stable. Not defined for the first token.
    is_stable: Callable[[int], bool]

    def boundaries(self, token_indices: range, start: int, end: int) -> dict[int, int]:
        """Return stable boundaries as {offset: token index}, stopping once outside [start, end)."""
        stable_boundaries = {}
        for index in token_indices:
            offset = self.offset(index)
            if not start <= offset < end:
                break
            if self.is_stable(index):
                stable_boundaries[offset] = index
        return stable_boundaries


def spliced_count(
    text: str, encode: Callable[[str, int, int], Chunk], chunk: int, overlap: int
) -> tuple[int, int, int]:
    """Return the number of tokens, splices and overlap widenings for one text."""
    n_tokens = n_splices = n_widenings = 0
    left_start = 0
    right_start = chunk
    current_overlap = overlap
    left = encode(text, left_start, right_start + current_overlap)
    first_token = 0
    while right_start + current_overlap < len(text):
        next_start = right_start + current_overlap + chunk
        right = encode(text, right_start, next_start + overlap)
        if splice := _find_splice_point(
            left, first_token, right, right_start, right_start + current_overlap
        ):
            n_tokens = n_tokens + splice[0] - first_token
            n_splices = n_splices + 1
            left_start = right_start
            right_start = next_start
            current_overlap = overlap
            left, first_token = right, splice[1]
        else:
            current_overlap = 2 * current_overlap
            n_widenings = n_widenings + 1
            left = encode(text, left_start, right_start + current_overlap)
    return n_tokens + len(left.ids) - first_token, n_splices, n_widenings


def _find_splice_point(
    left: Chunk, first_token: int, right: Chunk, start: int, end: int
) -> tuple[int, int] | None:
    """Return each chunk's token index after the overlap's first verified boundary, or None."""
    left_bounds = left.boundaries(range(len(left.ids) - 1, first_token, -1), start, end)
    right_bounds = right.boundaries(range(1, len(right.ids)), start, end)
    shared_offsets = sorted(left_bounds.keys() & right_bounds.keys())
    for lo, hi in zip(shared_offsets, shared_offsets[_PROOF_BOUNDARIES:]):
        if (
            left.ids[left_bounds[lo] : left_bounds[hi]]
            == right.ids[right_bounds[lo] : right_bounds[hi]]
        ):
            return left_bounds[lo], right_bounds[lo]
    return None


class WordEncoder:
    """Encoder for tokenizers that pre-tokenize text into words. Word boundaries are stable."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        is_byte_level = is_plain_byte_level(json.loads(tokenizer_json))
        self._segments = (
            SegmentEncoder.of_library(tokenizer_json) if is_byte_level else None
        )

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Count tokens in single-chunk texts, which are not spliced and so need no offsets."""
        if self._segments:
            return self._segments.count(texts)
        return [len(self.encode(text, 0, len(text)).ids) for text in texts.to_pylist()]

    def encode(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        char_span = encoding.token_to_chars
        word_id = encoding.token_to_word
        return Chunk(
            encoding.ids,
            lambda i: start + char_span(i)[0],
            lambda i: word_id(i - 1) != word_id(i)
            and char_span(i - 1)[1] <= char_span(i)[0],
        )


class PieceEncoder:
    """SentencePiece encoder. A boundary is stable if no piece has the character pair around it."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._is_byte = self._model.is_byte(list(range(len(self._model))))
        self._neighbours = {pair for piece in self._pieces for pair in pairwise(piece)}

    def count(self, texts: pa.Array) -> Sequence[int]:
        return [len(self._model.encode(text)) for text in texts.to_pylist()]

    def encode(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._model.encode(text[start:end], out_type="offset_mapping")
        ids, spans = encoding["ids"], encoding["offsets"]

        def is_stable(i: int) -> bool:
            prev_id, next_id = ids[i - 1], ids[i]
            # With byte fallback, all but the last byte of a character have empty spans.
            if spans[i - 1][0] == spans[i - 1][1]:
                return False
            pair = self._pieces[prev_id][-1], self._pieces[next_id][0]
            return (
                self._is_byte[prev_id]
                or self._is_byte[next_id]
                or pair not in self._neighbours
            )

        return Chunk(ids, lambda i: start + spans[i][0], is_stable)
