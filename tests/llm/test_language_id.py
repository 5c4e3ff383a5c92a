"""Test language identification on synthetic languages and its accuracy on held-out documents."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_words, collect_row_counts
from viewledger.llm import queries
from viewledger.llm.language_id import fit_dictionaries, identify_language

SYLLABLES = {"aa": ["ta", "ne", "ri", "so", "lu"], "bb": ["жу", "ба", "ко", "ми", "ре"]}


def generate_text(language, seed, count):
    return " ".join(generate_words(seed, count, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, seed, 80), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [rows[0]] * 500 + [(None, "cc"), ("123", "dd"), ("unlabelled", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def predict_languages(spark, dictionaries, texts):
    predictions = identify_language(
        documents(spark, enumerate(texts)), dictionaries
    ).orderBy("doc_id")
    return [(row.lang_pred, row.rejected) for row in predictions.collect()]


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(labelled):
    dictionaries = fit_dictionaries(labelled, excerpts=8, excerpt_length=100)
    assert list(dictionaries) == ["aa", "bb"]
    assert all(len(content.decode()) <= 8 * 101 for content in dictionaries.values())
    assert dictionaries == fit_dictionaries(labelled.distinct().repartition(5), 8, 100)
    with pytest.raises(ValueError):
        fit_dictionaries(labelled, max_languages=1)


def test_classifies_full_text_and_rejects_low_confidence_predictions(spark, labelled):
    mixed_language_text = (
        f"{generate_text('aa', 'start', 1000)} {generate_text('bb', 'rest', 30_000)}"
    )
    texts = [
        generate_text("aa", "new", 30).upper(),
        mixed_language_text,
        None,
        "",
        "12 !? ́",
        "語",
    ]
    assert predict_languages(spark, fit_dictionaries(labelled), texts) == [
        ("aa", False),
        ("bb", False),
        *[("und", True)] * 3,
        ("aa", True),
    ]


def test_handles_one_or_zero_trained_languages(spark, labelled):
    texts = [generate_text("aa", "new", 30), generate_text("bb", "new", 30)]
    dictionaries = fit_dictionaries(labelled.where("lang = 'aa'"))
    assert predict_languages(spark, dictionaries, texts) == [
        ("aa", False),
        ("aa", True),
    ]
    assert predict_languages(spark, {}, texts) == [("und", True)] * 2


def test_held_out_accuracy(spark, large_data_dir):
    predictions = queries.identify_languages(spark, large_data_dir).where("held_out")
    labelled_predictions = predictions.join(
        queries.read_documents(spark, large_data_dir), "doc_id"
    )
    in_range = col("score").between(0, 1)
    counts = collect_row_counts(
        labelled_predictions, col("lang") == col("lang_pred"), "rejected", in_range
    )
    assert all(valid for _, _, valid in counts)
    assert counts[True, False, True] > 0.98 * counts.total()
