"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema and pass extra columns through unchanged. The last returns
the packing manifest, with the position of every document piece. Empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when, xxhash64

from viewledger.llm.frames import releasing_shuffles
from viewledger.llm.jaccard_join import group_near_duplicates
from viewledger.llm.language_id import fit_dictionaries, identify_language
from viewledger.llm.line_dedup import drop_repeated_lines
from viewledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from viewledger.llm.queries import in_fold, packing_manifest, read_documents
from viewledger.llm.substring_dedup import remove_repeated_passages
from viewledger.operators.skew import top_n_per_group
from viewledger.session import build_session
from viewledger.sources.scratch import Scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PIPELINE_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def _preserve_extra_columns(stage: Stage) -> Stage:
    """Temporarily rename pass-through columns so that the stage cannot overwrite them."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name.lower() in _PIPELINE_COLUMNS else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return run_stage


@_preserve_extra_columns
def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on two thirds of the labels.

    Null texts and texts with no letters are dropped, as is every row if there are no training
    labels. Unlabelled documents can still pass the filter, and `lang` is not modified.
    """
    dictionaries = fit_dictionaries(docs.where(~in_fold(1, 3)))
    return identify_language(docs, dictionaries).where(~col("rejected"))


@_preserve_extra_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by many documents. Rows are kept even if left empty."""
    return _apply_text_removals(drop_repeated_lines(docs), "n_dropped")


@_preserve_extra_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest `doc_id`.

    Texts with no words are not grouped and are kept. Rows with a null ID cannot be assigned to a
    group and are dropped.
    """
    docs = docs.withColumn("text_hash", xxhash64("text"))
    canonical_docs = group_near_duplicates(docs).where(
        col("doc_id") == col("component_id")
    )
    # Aggregate only the keys, so full rows are shuffled just once, by doc_id.
    canonical_keys = canonical_docs.groupBy("doc_id").agg(
        F.min("text_hash").alias("chosen_hash")
    )
    candidates = docs.join(canonical_keys, "doc_id")
    return top_n_per_group(
        candidates, ["doc_id"], [col("text_hash") != col("chosen_hash")], 1
    )


@_preserve_extra_columns
def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur in an earlier document. Rows are kept even if left empty."""
    return _apply_text_removals(remove_repeated_passages(docs), "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields only an EOS token."""
    return packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Run the stages on `documents`, materializing each output in shared scratch storage.

    A stage's input is released once its output is written, so at most two copies exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark), ExitStack() as cleanup_stack:
        for _, stage in stages:
            scratch = Scratch(spark)
            docs = scratch.save(stage(spark, docs, sf_dir))
            cleanup_stack.close()
            cleanup_stack.enter_context(scratch)
        cleanup_stack.pop_all()
    return docs


def write_training_data(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the cleaned `documents` and their `sequences` of token ids to a new data folder."""
    run(spark, data_dir, STAGES[:-1]).write.parquet(f"{output_dir}/documents.parquet")
    packed = pack_pieces(split_into_pieces(read_documents(spark, output_dir)))
    assemble_sequences(packed).write.parquet(f"{output_dir}/sequences.parquet")


def _apply_text_removals(docs: DataFrame, removal_count_col: str) -> DataFrame:
    """Update `text` and `n_chars` for rows that had content removed. Null text stays null."""
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    return docs.withColumns(
        {
            name: when(col(removal_count_col) > 0, new_value).otherwise(col(name))
            for name, new_value in updates.items()
            if name in docs.columns
        }
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=write_training_data.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir")
    folders = vars(parser.parse_args())
    write_training_data(build_session(), **folders)
