"""Queries that run each operator on the full `documents` or `embeddings` table in a data directory.

Texts and token ids are reported as digests so results are easy to compare across runs or tools.
Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from viewledger.llm import (
    bpe,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    pivot_search,
    ppm,
    quality,
    substring_dedup,
    token_counts,
)
from viewledger.llm.frames import text_or_empty, split_words

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_BLANKS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_LINES_SQL = "string_split(coalesce(text, ''), chr(10))"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def count_tokens(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Count bytes and tokens per document and flag those over a context length of `limit`."""
    return token_counts.count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    grouped = jaccard_join.group_near_duplicates(read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    digest = sha2(array_join(split_words(col("kept_text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


DEDUP_SUBSTRINGS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(every) AS word, generate_subscripts(every, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS every FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place,
           width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER behind AS removed FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on a 90% split."""
    held_out = in_fold(0, 10)
    scored = ppm.score_documents(read_documents(spark, data_dir), learn_from=~held_out)
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out))
    return language_id.identify_language(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize(col("embedding")).alias("vector")
    )
    return pivot_search.top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER best AS INT) AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5"""


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks, with token ids replaced by a checksum."""
    chunks = packing.split_into_pieces(docs)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


DEDUP_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(every) AS line, generate_subscripts(every, 1) AS place
    FROM (SELECT doc_id, {_LINES_SQL} AS every FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, {_BLANKS_SQL}), '{ascii_uppercase}', '{ascii_lowercase}') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id"""


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_rules(
        read_documents(spark, data_dir), reported=metric_cols
    )
    base_failed = quality.first_failed_rule(quality.base_rules(evaluated)).isNotNull()
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


JUDGE_QUALITY_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN {_LINES_SQL} IF trim(line, {_BLANKS_SQL}) <> ''] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * n_symbols <= 10 * n_words AND 100 * n_dup_lines <= 40 * len(lines)
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 100 * len(regexp_extract_all(whole, '[\pL\pM]')) >= 50 * word_chars
           AND 100 * len(regexp_extract_all(whole, '\p{{Lu}}')) <= 40 * word_chars AS kept
FROM parts LEFT JOIN covered USING (doc_id)"""
