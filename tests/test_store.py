"""Tests for stored tables, landing files, SQL databases and scratch space."""

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.samples import collect_row_counts, feb, make_df, landed, listed
from viewledger.plans.status import bootstrap_status, mark_loaded
from viewledger.schemas import PHOTO_TAGS, SLICE_KEY, STATS_STATUS, STATS_STREAMS
from viewledger.sources.files import SharedPath
from viewledger.sources.scratch import Scratch, get_checkpoint_dir
from viewledger.sources.store import WriteStats, Store, Table

STORED_ROWS = [
    ("007", feb(1), 1),
    ("007", feb(1), 1),
    ("b", feb(1), 2),
    ("007", feb(2), 3),
]


def streams(spark, rows):
    return make_df(spark, "userid string, statdate date, views long", rows)


def slices(spark, rows):
    return make_df(spark, "userid string, statdate date", rows)


@pytest.fixture
def table(spark, store):
    store[STATS_STREAMS].create(streams(spark, STORED_ROWS))
    return store[STATS_STREAMS]


def test_replace_preserves_other_slices_and_is_idempotent(spark, table):
    keys_df = slices(spark, [("007", feb(1)), ("007", feb(1)), ("new", feb(3))])
    new_rows = [("007", feb(1), 9), ("new", feb(3), 8)]
    snapshot_df = table.read()
    assert table.replace(keys_df, streams(spark, new_rows)) == WriteStats(
        rows_deleted=2, rows_written=2
    )
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "statdate=2020-02-01"
    ]
    assert table.replace(keys_df, streams(spark, new_rows)) == WriteStats(
        rows_deleted=2, rows_written=2
    )
    assert collect_row_counts(table.read()) == Counter([*STORED_ROWS[2:], *new_rows])
    assert collect_row_counts(snapshot_df) == Counter(STORED_ROWS)


def test_replace_with_no_rows_deletes_slice(spark, table):
    assert table.replace(
        slices(spark, [("007", feb(2))]), streams(spark, [])
    ) == WriteStats(1, 0)
    assert collect_row_counts(table.read()) == Counter(STORED_ROWS[:3])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = streams(spark, STORED_ROWS).withColumn(
        "views", raise_error("the disk is full")
    )
    with pytest.raises(Exception, match="the disk is full"):
        table.replace(slices(spark, [("007", feb(1))]), failing_df.repartition(2))
    assert collect_row_counts(table.read()) == Counter(STORED_ROWS)


def test_delete_from_start_date(spark, table):
    start_dates = make_df(
        spark, "userid string, start date", [("007", feb(2)), ("b", None)]
    )
    assert table.delete(start_dates, since="start") == WriteStats(1, 0)
    assert table.delete(start_dates.limit(0), since="start") == WriteStats(0, 0)
    assert collect_row_counts(table.read()) == Counter(STORED_ROWS[:3])


def test_missing_table_reads_as_empty_and_delete_is_noop(spark, store):
    missing_table = store[STATS_STREAMS]
    assert missing_table.delete(slices(spark, [("a", feb(1))])) == WriteStats(0, 0)
    assert not missing_table.exists()
    assert missing_table.read().isEmpty()
    assert missing_table.read().dtypes == streams(spark, []).dtypes


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, store):
    tags = store[PHOTO_TAGS]
    for _ in range(2):
        tags.append(make_df(spark, "raw string, userid string", [("", "007")]))
    assert listed(tags.read()) == [("007", None, "", None, None, None)] * 2
    with pytest.raises(ValueError, match="colour"):
        tags.append(make_df(spark, "colour string", [("red",)]))


def test_append_new_skips_existing_keys_and_is_idempotent(spark, table):
    incoming_df = streams(spark, [("007", feb(1), 9), ("c", feb(1), 4)])
    assert [
        table.append_new(incoming_df, SLICE_KEY).rows_written for _ in range(2)
    ] == [1, 0]
    assert collect_row_counts(table.read()) == Counter([*STORED_ROWS, ("c", feb(1), 4)])


def test_compaction_merges_files_and_keeps_rows_with_null_dates(spark, table):
    new_rows = [("c", feb(1), 4), ("c", None, 5)]
    table.append(streams(spark, new_rows))
    table.compact()
    assert len(table.read().inputFiles()) == 3
    assert collect_row_counts(table.read()) == Counter(STORED_ROWS + new_rows)
    assert table.delete(slices(spark, [("c", None)])) == WriteStats(1, 0)


def test_bucket_config_is_set_once_and_persists_on_reopen(spark, split_store):
    split_store[STATS_STREAMS].create(streams(spark, [*STORED_ROWS, (None, None, 5)]))
    reopened = Store(spark, split_store.path)[STATS_STREAMS]
    assert reopened.delete(
        slices(spark, [("007", feb(1)), (None, None)])
    ) == WriteStats(3, 0)
    assert collect_row_counts(reopened.read()) == Counter(STORED_ROWS[2:])
    assert [Path(folder).name[:7] for folder in reopened.unused_folders()] == [
        "bucket="
    ] * 2
    with pytest.raises(FileExistsError):
        Store.create(spark, split_store.path)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = SharedPath(spark, tmp_path)
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert (folder / "1.json").read_text() == "first"


def test_partitions_before_start_date_are_pruned(spark, table, monkeypatch):
    table.append(streams(spark, [("007", None, 4), ("007", feb(10), 5)]))
    scanned, original_scan = [], Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda t, names: scanned.extend(names) or original_scan(t, names),
    )
    expected = Counter([("007", feb(2), 3), ("007", feb(10), 5)])
    assert collect_row_counts(table.read(since=feb(2))) == expected
    start_dates = make_df(spark, "userid string, from_date date", [("007", feb(2))])
    assert (
        collect_row_counts(table.matching(start_dates, since="from_date")) == expected
    )
    assert {Path(name).name for name in scanned} == {
        "statdate=2020-02-02",
        "statdate=2020-02-10",
    }
    assert table.read(since=feb(11)).isEmpty()


def test_log_sequence_numbers_are_not_reused_after_delete(spark, store):
    max_deleted_seq = (
        mark_loaded(store, streams(spark, STORED_ROWS), feb(2))
        .agg(F.max("seq"))
        .first()[0]
    )
    store[STATS_STATUS].delete(make_df(spark, "userid string", [("007",), ("b",)]))
    assert (
        store[STATS_STATUS].read().isEmpty()
        and store[STATS_STATUS].last_serial() == max_deleted_seq
    )
    new_entries = mark_loaded(store, streams(spark, STORED_ROWS), feb(3)).collect()
    assert (
        len(new_entries) == 3 and min(row.seq for row in new_entries) > max_deleted_seq
    )


def test_list_format_manifest_supports_read_and_append(spark, store):
    bootstrap_status(store, streams(spark, STORED_ROWS))
    log = store[STATS_STATUS]
    last_seq = log.last_serial()
    versions_dir = Path(store.path, STATS_STATUS.name, "_versions")
    folders = json.loads((versions_dir / "0000000001.json").read_text())["folders"]
    (versions_dir / "0000000002.json").write_text(json.dumps(folders))
    assert log.last_serial() == last_seq
    log.append(
        make_df(
            spark, "seq long, userid string, stats_date date", [(0, "early", feb(1))]
        )
    )
    assert (log.last_serial(), log.read().count()) == (last_seq, 4)


def test_bootstrap_fails_if_log_exists(spark, store):
    bootstrap_status(store, streams(spark, STORED_ROWS))
    rows_before = collect_row_counts(store[STATS_STATUS].read())
    with pytest.raises(FileExistsError):
        bootstrap_status(store, streams(spark, [("z", feb(9), 1)]))
    assert collect_row_counts(store[STATS_STATUS].read()) == rows_before


def test_scratch_dir_is_under_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        path = scratch.new_path()
        assert scratch.save(spark.range(3), path).count() == 3
        assert path.startswith(get_checkpoint_dir(spark))
    assert not SharedPath(spark, path).exists()
    assert SharedPath(spark, get_checkpoint_dir(spark)).exists()


def test_many_keys_in_a_small_file_are_not_broadcast(spark, store, scratch, exchanges):
    keys_df = spark.range(510_000).selectExpr(
        "string(id) userid", "DATE '2020-02-01' statdate"
    )
    store[STATS_STREAMS].create(keys_df.where("length(userid) = 1"))
    write_stats = store[STATS_STREAMS].delete(
        scratch.save(keys_df.where("userid <> '7'"))
    )
    assert write_stats.rows_deleted == 9
    assert listed(store[STATS_STREAMS].read(), "userid") == [("7",)]
    assert {kind for kind, _ in exchanges} == {"Exchange"}
