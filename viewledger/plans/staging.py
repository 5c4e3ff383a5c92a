"""The staging phase of every load: turn landed pages into snapshots that are ready to load."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from viewledger.operators.paging import deduplicate_and_label_pages
from viewledger.operators.snapshots import snapshot_pages, get_snapshot_slices
from viewledger.operators.validation import validate_for_storage, is_failure, is_success
from viewledger.plans.errors import record_errors
from viewledger.session import run_together
from viewledger.sources.numbered import ROW_ID_COLUMN, NumberedRows
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store


@dataclass(frozen=True)
class Snapshots:
    """Staged `pages` and the `slices` they cover, with each slice's run and load state."""

    pages: DataFrame
    slices: DataFrame


def stage_pages(responses: DataFrame, store: Store, scratch: Scratch) -> DataFrame:
    """Stage the pages of each latest complete run and record failed pages in the error table."""
    validated = NumberedRows(validate_for_storage(responses), scratch)
    deduped = validated.pick(deduplicate_and_label_pages(validated.rows, ROW_ID_COLUMN))

    def save_snapshot_pages() -> DataFrame:
        selected = validated.pick(
            snapshot_pages(deduped.where(is_success()), ROW_ID_COLUMN)
        ).drop(ROW_ID_COLUMN)
        # Sorted files let each table's builder skip the pages of other methods.
        return scratch.save(selected.sortWithinPartitions("method"))

    pages, _ = run_together(
        store.spark,
        [
            save_snapshot_pages,
            partial(record_errors, store, deduped.where(is_failure())),
        ],
    )
    return pages


def stage_slices(responses: DataFrame, store: Store, scratch: Scratch) -> Snapshots:
    """Stage the daily slices in `responses`, skipping those without a complete run."""
    pages = stage_pages(responses, store, scratch)
    return Snapshots(pages, scratch.save(get_snapshot_slices(pages, responses)))
