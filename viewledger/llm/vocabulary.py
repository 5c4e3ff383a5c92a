"""Tokenizer loading and cached per-segment encoding for byte-level tokenizers."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from viewledger.llm.batches import RaggedArray

# Per-worker cache limits: number of segments (about 150 bytes each) and segment length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 600_000, 64
# Number of segments per encoder call.
_ENCODE_BATCH_SIZE = 512
# Texts are always split between these two characters, so no segment contains this sequence.
_SEPARATOR = "!\v"
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> bytes:
    """Read the tokenizer file. Only the submitting machine needs it; tasks get it by broadcast."""
    return Path(path or default_tokenizer_path()).read_bytes()


def read_byte_level(path: str | None) -> bytes:
    """Read the tokenizer file and validate that it is plain byte-level BPE."""
    tokenizer_json = read_tokenizer(path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    unsupported = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or not is_plain_byte_level(config)
    ):
        raise ValueError("the tokenizer must be plain byte-level BPE")
    return tokenizer_json


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a config uses the standard byte-level pre-tokenizer without normalisation."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class SegmentEncoder:
    """Encoder for plain byte-level tokenizers that deduplicates and caches text segments.

    The byte-level regex has no lookbehind, and a match never extends from non-whitespace into
    whitespace, or from a letter or digit into punctuation. Texts are split into segments at these
    positions, and a text's token ids are the concatenation of its segments' ids.
    """

    def __init__(
        self,
        encode_segments: Callable[[Sequence[bytes]], RaggedArray],
        special_tokens: Iterable[str],
    ):
        self._encode_segments = encode_segments
        self._known: dict[bytes, bytes] = {}
        # Lookup table of the byte pairs between which a text may be split.
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[ord("!") :, list(whitespace.encode())] = True
        alnum_bytes = list((ascii_letters + digits).encode())
        self._cuts[np.ix_(alnum_bytes, list(punctuation.encode()))] = True
        for token in special_tokens:
            for pair in pairwise(token.encode()):
                self._cuts[pair] = False

    @classmethod
    def of_library(cls, tokenizer_json: bytes) -> SegmentEncoder:
        """Build an encoder that batches cache misses to `tokenizers`, using a separator token."""
        tokenizer = load_tokenizer(tokenizer_json)
        special_tokens = list(map(str, tokenizer.get_added_tokens_decoder().values()))
        tokenizer.add_special_tokens([_SEPARATOR])

        def encode_segments(segments: Sequence[bytes]) -> RaggedArray:
            joined = _SEPARATOR.encode().join([*segments, b""]).decode(errors="replace")
            (encoding,) = tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
            return RaggedArray(
                ids, np.append(0, np.flatnonzero(is_separator) + 1)
            ).where(~is_separator)

        return cls(encode_segments, special_tokens)

    def encode(self, texts: pa.Array) -> RaggedArray:
        segment_indices, token_ids = self._look_up(texts)
        return segment_indices.expand(token_ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        segment_indices, token_ids = self._look_up(texts)
        return segment_indices.sums(token_ids.lengths[segment_indices.values])

    def _look_up(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's indices into the distinct segments, and those segments' token ids."""
        text_bytes = RaggedArray.of_bytes(texts)
        starts = self._segment_starts(text_bytes)
        dict_array = (
            RaggedArray(text_bytes.values, starts).to_binary().dictionary_encode()
        )
        segments = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, segments), object, len(segments))
        cache_misses = np.flatnonzero(pd.isna(packed_ids))
        for batch_start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            batch_indices = cache_misses[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            packed_ids[batch_indices] = self._learn(segments[batch_indices])
        indices = RaggedArray(
            dict_array.indices.to_numpy(), np.searchsorted(starts, text_bytes.offsets)
        )
        return indices, RaggedArray.of_bytes(
            pa.array(packed_ids, pa.large_binary()), np.int32
        )

    def _learn(self, segments: Sequence[bytes]) -> np.ndarray:
        packed_ids = (
            self._encode_segments(segments).to_binary().to_numpy(zero_copy_only=False)
        )
        # Frequent words tend to be cached first, so evict the newest entries (LIFO).
        for _ in range(len(self._known) + len(segments) - _REMEMBERED):
            self._known.popitem()
        self._known.update(
            entry
            for entry in zip(segments, packed_ids)
            if len(entry[0]) <= _REMEMBERED_BYTES
        )
        return packed_ids

    def _segment_starts(self, text_bytes: RaggedArray) -> np.ndarray:
        data = text_bytes.values
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        multibyte_pos = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80))
        is_start[
            multibyte_pos[np.isin(data[multibyte_pos], _MULTIBYTE_WHITESPACE_BYTES)] + 2
        ] = False
        is_start[text_bytes.offsets] = True
        return np.flatnonzero(is_start)
