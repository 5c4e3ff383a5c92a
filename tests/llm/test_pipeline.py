"""Test the pipeline on a small synthetic corpus with one case targeting each stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_words, collect_row_counts
from viewledger.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string"
OTHER_SYLLABLES = ("zy", "qu", "wix", "ph", "og")
NOTICE = " ".join(generate_words("notice", 12))
PASSAGE = " ".join(generate_words("passage", 60))
UNIQUE_TEXTS = {
    doc_id: " ".join([*generate_words(doc_id, 100), f"end{doc_id}"])
    for doc_id in range(20)
}


@pytest.fixture(scope="module")
def corpus(spark):
    texts = UNIQUE_TEXTS | {
        doc_id: f"{UNIQUE_TEXTS[doc_id]}\n{NOTICE}" for doc_id in range(5)
    }
    texts |= {doc_id: f"{UNIQUE_TEXTS[doc_id]} {PASSAGE}" for doc_id in (6, 7)}
    texts |= {
        20: UNIQUE_TEXTS[8],
        21: f"{UNIQUE_TEXTS[9]} more",
        22: "1 2 3",
        23: None,
        24: "",
    }
    rows = [
        (doc_id, text, None if doc_id == 10 else "aa", None)
        for doc_id, text in texts.items()
    ]
    lengths = {30: 20_000} | dict.fromkeys(range(31, 40), 99)
    rows += [
        (n, " ".join(generate_words(n, length, OTHER_SYLLABLES)), "bb", "web")
        for n, length in lengths.items()
    ]
    rows += [rows[11], (None, UNIQUE_TEXTS[12], "aa", None)]
    return spark.createDataFrame(rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_stages_clean_documents_and_preserve_schema(spark, corpus, scratch):
    conflicting_columns = [
        "score",
        "rejected",
        "kept_text",
        "component_id",
        "place",
        "n_removed",
    ]
    docs = input_df = corpus.withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
    rows = docs.collect()
    assert sorted(row.doc_id for row in rows) == [*range(20), *range(30, 40)]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row[name] for row in rows for name in conflicting_columns} == {"mine"}
    expected = UNIQUE_TEXTS | {
        4: f"{UNIQUE_TEXTS[4]}\n{NOTICE}",
        6: f"{UNIQUE_TEXTS[6]} {PASSAGE}",
        7: f"{UNIQUE_TEXTS[7]} ",
    }
    assert {row.doc_id: row.text for row in rows if row.doc_id < 20} == expected


@pytest.mark.parametrize("empty", [False, True])
def test_run_packs_retained_documents(spark, corpus, tmp_path, empty):
    corpus.where(lit(not empty)).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = [] if empty else [*range(20), *range(30, 40)]
    assert collect_row_counts(packed.where("piece = 0"), "doc_id") == {
        (doc_id,): 1 for doc_id in expected_ids
    }
    assert (
        packed.groupBy("sequence_id")
        .sum("length")
        .where("`sum(length)` > 2048")
        .isEmpty()
    )


def test_written_sequences_match_document_token_count(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.write_training_data(spark, str(tmp_path), f"{tmp_path}/out")
    docs = count_tokens(
        spark.read.parquet(f"{tmp_path}/out/documents.parquet")
    ).collect()
    sequences = spark.read.parquet(f"{tmp_path}/out/sequences.parquet").collect()
    assert len(docs) == 30
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        row.n_tokens + 1 for row in docs
    )
