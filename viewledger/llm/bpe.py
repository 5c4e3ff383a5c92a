"""Backtracking byte-pair encoding (BPE) and offset-table decoding.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the
encoding of its own text (van Antwerpen and Neubeck). At each position, the encoder takes the
longest Aho-Corasick match that is compatible with the previous token, falls back to shorter
matches, and backtracks when none is compatible. A position is never revisited after backtracking
from it, so the running time is linear in the word length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from viewledger.llm.batches import RaggedArray, slice_by_size
from viewledger.llm.frames import cache_per_worker, make_text_udf, with_struct_fields
from viewledger.llm.vocabulary import SegmentEncoder, read_byte_level

# Bytes that byte-level vocabularies map to their own code point. The rest map to 256 and above.
_DIRECT_MAPPED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Maximum number of entries in each worker's pair-compatibility cache.
_PAIR_CACHE_SIZE = 1 << 17
# Number of token IDs a task decodes at a time.
_DECODE_BATCH_SIZE = 1 << 19


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an `ids` column by encoding the full text with a byte-level BPE `.json` tokenizer.

    Special tokens are not added, but any that appear in the text map to their IDs. Null and empty
    texts produce an empty array. Each row is encoded independently, regardless of its other
    columns, without a shuffle.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_segment_encoder, read_byte_level(tokenizer_path)
    )
    encode_udf = make_text_udf(
        lambda texts: {"ids": get_encoder().encode(texts).to_lists()}, "ids array<int>"
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode(encoded_docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `decoded` column by decoding the `ids` array to text, including special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes become the replacement character.
    """
    offset_table = build_offset_table(read_byte_level(tokenizer_path))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).fill_null(0), _DECODE_BATCH_SIZE
            ):
                yield _decode_ids(ids[row_slice], offset_table)

    decoded_bytes = arrow_udf(decode_batches, "binary")("ids")
    return encoded_docs.withColumn(
        "decoded", make_valid_utf8(decoded_bytes.cast("string"))
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""
    definition = read_byte_level(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_segment_encoder, definition
    )
    offset_table = build_offset_table(definition)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_encoder().encode(texts).to_lists()
        return {"ids": ids, "decoded": _decode_ids(ids, offset_table).cast(pa.string())}

    return with_struct_fields(
        docs, make_text_udf(encode_and_decode, "ids array<int>, decoded string")("text")
    )


class BacktrackingEncoder:
    """BPE encoder that runs a backtracking search over a vocabulary's lookup tables."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._rank = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }

        # Map each token reachable by merging to (rank of its last merge, left part, right part).
        self._made = {
            token_id: (-1, token_id, token_id)
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made.setdefault(vocabulary[a + b], (rank, left, right))
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        # Store tokens reversed, so scanning a reversed word finds those starting at each position.
        self._automaton = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._made:
                self._automaton.add_word(token[::-1], (token_id, len(token)))
        self._automaton.make_automaton()

        self._splitter = ByteLevel(add_prefix_space=False)
        self.special_tokens = {
            entry["content"]: entry["id"] for entry in config["added_tokens"]
        }
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(text):
            if part in self.special_tokens:
                ids.append(self.special_tokens[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        matches = [[] for _ in word]
        for end, match in self._automaton.iter(word[::-1]):
            matches[-1 - end].append(match)

        ids, starts, position = [], [], 0
        is_dead_end = bytearray(len(word) + 1)
        while position < len(word):
            for token_id, length in matches[position]:
                if not is_dead_end[position + length] and (
                    not ids or self._compatible(ids[-1], token_id)
                ):
                    ids.append(token_id)
                    starts.append(position)
                    position += length
                    break
            else:
                is_dead_end[position] = True
                position = starts.pop()
                ids.pop()
        return ids

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Undoes their merges in reverse order, checking the pair at the boundary at each step.
        """
        while self._rank.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._made[left]
            right_rank, right_prefix, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Ties go to the leftmost merge, so an equal rank also crosses the boundary.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def build_offset_table(definition: bytes) -> RaggedArray:
    """Pack all token bytes into one buffer, with one row per token ID and a trailing empty row."""
    config = json.loads(definition)
    remapped_bytes = (byte for byte in range(256) if byte not in _DIRECT_MAPPED_BYTES)
    byte_by_code_point = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    bytes_by_id = {
        entry["id"]: entry["content"].encode() for entry in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(byte_by_code_point).encode(
                "latin-1"
            )
    return RaggedArray.of_bytes(
        pa.array([bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)])
    )


def _decode_ids(ids: pa.ListArray, offset_table: RaggedArray) -> pa.Array:
    empty_id = len(offset_table.offsets) - 2
    flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
    lookup_ids = np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    return RaggedArray.of_lengths(lookup_ids, lengths).expand(offset_table).to_binary()


def _build_segment_encoder(definition: bytes) -> SegmentEncoder:
    encoder = BacktrackingEncoder(definition)

    def encode_segments(segments: Sequence[bytes]) -> RaggedArray:
        ids = (encoder.encode(segment.decode(errors="replace")) for segment in segments)
        return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))

    return SegmentEncoder(encode_segments, encoder.special_tokens)
