"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of excerpts in that language. The predicted
language is the one whose dictionary compresses the text best. The full text is compressed in
independent segments, because on a long text the compressor's history would outweigh the dictionary.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    greatest,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_instr,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from viewledger.llm.frames import (
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

_SEGMENT_BYTES = 2048
_COMPRESSION_LEVEL = 6


def fit_dictionaries(
    labelled: DataFrame,
    excerpts: int = 512,
    excerpt_length: int = 400,
    max_languages: int = 250,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` from a bounded sample of its texts.

    Each language's texts are hashed into `excerpts` buckets, and one text per bucket contributes up
    to `excerpt_length` characters from its middle. Duplicate texts therefore count once, and the
    sample depends only on the set of rows. Rows with a null language or no letters are ignored.
    To bound the model size, more than `max_languages` languages raises `ValueError`.
    """
    start = greatest(lit(1), ((length("text") - excerpt_length) / 2).cast("int"))
    middle = substring("text", start, excerpt_length)
    # Start from the first letter instead if the middle excerpt has no letters.
    fallback = substring("text", regexp_instr("text", lit(r"\p{L}")), excerpt_length)
    excerpt = when(middle.rlike(r"\p{L}"), middle).otherwise(fallback)
    text_hash = xxhash64("text")
    sample = (
        labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", text_hash.alias("rank"), excerpt.alias("excerpt"))
        .groupBy("lang", pmod("rank", lit(excerpts)))
        .agg(
            F.min("rank").alias("rank"),
            _normalize_text(min_by("excerpt", "rank")).alias("excerpt"),
        )
    )
    sorted_excerpts = sort_array(collect_list(struct("rank", "excerpt")))["excerpt"]
    contents = (
        sample.groupBy("lang")
        .agg(array_join(sorted_excerpts, ""))
        .take(max_languages + 1)
    )
    if len(contents) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {language: content.encode() for language, content in sorted(contents)}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add `lang_pred`, its `score` and a `rejected` flag, based only on the text.

    The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best,
    or over no dictionary if there is only one. A prediction is rejected if that margin is below
    `min_margin`, as happens with mixed or unknown languages and very short texts. Ties go to the
    language that sorts first.

    A text that is null or has no letters is rejected as `und` with score 0, as is every text if
    there are no dictionaries. Rows are classified independently, without a shuffle.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]
    get_compressors = cache_per_worker(docs.sparkSession, _build_compressors, contents)

    def classify(texts: pa.Array) -> dict[str, object]:
        results = [
            _predict_language(text, languages, get_compressors())
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        predictions, scores = map(np.array, zip(*results))
        rejected = (scores < min_margin) | (predictions == UNDETERMINED)
        return {
            "lang_pred": predictions.tolist(),
            "score": scores,
            "rejected": rejected,
        }

    classify_udf = make_text_udf(
        classify, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, classify_udf(_normalize_text(text_or_empty())))


def _normalize_text(text: Column) -> Column:
    """Lowercase and space-prefix each word. Drop digits and symbols as language-neutral."""
    words = regexp_replace(concat(lit(" "), text), r"[^\p{L}\p{M}]\P{L}*", " ")
    return lower(rtrim(words))


def _build_compressors(contents: list[bytes]) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        compressors.append(zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary))
    return (
        compressors
        if len(compressors) > 1
        else [*compressors, zstandard.ZstdCompressor(_COMPRESSION_LEVEL)]
    )


def _predict_language(
    text: bytes, languages: list[str], compressors: list[zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not text or not languages:
        return UNDETERMINED, 0.0
    segments = [
        text[i : i + _SEGMENT_BYTES] for i in range(0, len(text), _SEGMENT_BYTES)
    ]
    sizes = [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]
    best_idx = min(range(len(languages)), key=sizes.__getitem__)
    best_size = sizes.pop(best_idx)
    return languages[best_idx], max(0.0, 1 - best_size / min(sizes))
