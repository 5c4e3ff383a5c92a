"""Jobs that build tables and reports directly from referrer pages, ignoring the load log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewledger.functions.traffic import DEFAULT_RULES, Rules
from viewledger.operators.daily_tables import extract_referrers
from viewledger.operators.paging import CurrentPages
from viewledger.operators.referrer_reports import referrer_categories
from viewledger.schemas import REFERRER_TABLES
from viewledger.session import run_together
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store


def build_referrer_tables(responses: DataFrame, store: Store) -> None:
    """Create the referrer table for each scope in a single pass over the pages."""
    with Scratch(store.spark) as scratch:
        referrers = scratch.save(extract_referrers(CurrentPages(responses)))
        run_together(
            store.spark,
            [
                partial(
                    store[spec].create,
                    referrers.where(col("scope") == scope).drop("scope"),
                )
                for scope, spec in REFERRER_TABLES.items()
            ],
        )


def write_referrer_report(
    responses: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write row and view counts per scope and traffic source to a new directory; read them back."""
    report = referrer_categories(
        extract_referrers(CurrentPages(responses)), rules, by=["scope"]
    )
    report.write.parquet(output_dir)
    return responses.sparkSession.read.schema(report.schema).parquet(output_dir)
