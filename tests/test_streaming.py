"""Streaming tests: late data, duplicates, runs spanning micro-batches, restarts and replays."""

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    NOON,
    TODAY,
    YESTERDAY,
    collect_row_counts,
    landed,
    listed,
    log_rows,
    page,
    photos_page,
    table,
    totals_page,
    complete_run_pages,
)
from viewledger.operators.load_log import get_current_status
from viewledger.plans.daily_load import DAILY_TABLES, load_pending
from viewledger.plans.status import get_slices_to_load
from viewledger.schemas import (
    ACCOUNTS,
    PAGE_ERRORS,
    PHOTO_FAVES,
    RESPONSES,
    STATS_PHOTOS,
    STATS_STATUS,
)
from viewledger.streaming import live, load, monitors


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows and runs a stream from its checkpoint until caught up."""

    def append_and_process(start_stream, rows, spec=RESPONSES):
        table(spark, spec, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        start_stream(tmp_path / "in", tmp_path / "checkpoint").awaitTermination()

    return append_and_process


def test_load_handles_multi_batch_runs_restart_and_late_pages(
    spark, store, deliver, monkeypatch
):
    store[ACCOUNTS].create(table(spark, ACCOUNTS, [{"userid": "a"}, {"userid": "b"}]))
    store[STATS_STATUS].create(
        table(spark, STATS_STATUS, log_rows(("b", YESTERDAY, "frozen")))
    )
    start_stream = partial(load.follow_load, store, clock=lambda: TODAY)
    first_run, second_run = (
        complete_run_pages({f"run{n}": n}, run_id=n, statdate=YESTERDAY) for n in (1, 2)
    )

    def collect_report():
        return sorted(listed(load.build_stream_report(store).drop("statdate")))

    deliver(
        start_stream,
        first_run[:5] + complete_run_pages({"late": 9}, "b", statdate=YESTERDAY),
    )
    ignored_row = ("b", 16, "ignored", None, None, None, None, None)
    assert collect_report() == [
        ("a", 5, "waiting", None, None, None, None, None),
        ignored_row,
    ]

    original_log_states = load.log_states

    def log_and_fail(*args):
        original_log_states(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(load, "log_states", log_and_fail)
        deliver(start_stream, first_run[3:])
    assert collect_report() == [("a", 16, "loaded", 1, 1, 1, 4, "frozen"), ignored_row]

    deliver(start_stream, [photos_page({}, pages=2, run_id=1, statdate=YESTERDAY)])
    assert collect_report() == [
        ("a", 17, "waiting", None, None, None, None, None),
        ignored_row,
    ]
    assert ("a", YESTERDAY) in listed(get_slices_to_load(store, TODAY))

    deliver(start_stream, second_run)
    assert collect_report() == [("a", 33, "loaded", 2, 1, 2, 4, "frozen"), ignored_row]
    assert listed(store[STATS_PHOTOS].read(), "id") == [("run2",)]


@pytest.mark.parametrize(
    "batches", [[[0, 1]], [[0], [1]], [[1], [0]], [[0], [1], [0, 1]]], ids=str
)
def test_stream_matches_batch_load_despite_order_and_duplicates(
    spark, store, split_store, deliver, batches
):
    page_groups = [
        complete_run_pages({"first": 1}, "broken")
        + complete_run_pages({"first": 1}, "a"),
        [
            photos_page({}, pages=2, userid="broken"),
            *complete_run_pages({"second": 2}, "a", run_id=2),
        ],
    ]
    for target_store in (store, split_store):
        seed_rows = [
            {"userid": userid, "statdate": TODAY, "id": "given"}
            for userid in ("a", "broken")
        ]
        target_store[ACCOUNTS].create(table(spark, ACCOUNTS, seed_rows))
        target_store[STATS_PHOTOS].create(table(spark, STATS_PHOTOS, seed_rows * 2))
        target_store[STATS_STATUS].create(
            table(spark, STATS_STATUS, log_rows(("a", TODAY, "live")))
        )
    load_pending(landed(spark, page_groups[0] + page_groups[1]), store, TODAY)
    for batch in batches:
        rows = [row for group_index in batch for row in page_groups[group_index]]
        deliver(partial(load.follow_load, split_store, clock=lambda: TODAY), rows)

    def collect_tables(target_store):
        states = get_current_status(target_store[STATS_STATUS].read()).drop(
            "seq", "log_rows"
        )
        return collect_row_counts(states), [
            collect_row_counts(target_store[daily.spec].read())
            for daily in DAILY_TABLES
        ]

    assert collect_tables(split_store) == collect_tables(store)
    assert collect_row_counts(store[STATS_PHOTOS].read(), "id") == {
        ("given",): 2,
        ("second",): 1,
    }


def test_staging_is_deferred_until_run_may_be_complete(
    spark, store, deliver, monkeypatch
):
    store[ACCOUNTS].create(table(spark, ACCOUNTS, [{"userid": "a"}]))
    staged_counts = []
    original_stage_slices = load.stage_slices

    def count_and_stage(pages, *args):
        staged_counts.append(pages.count())
        return original_stage_slices(pages, *args)

    monkeypatch.setattr(load, "stage_slices", count_and_stage)
    start_stream = partial(load.follow_load, store, clock=lambda: TODAY)
    delayed_page, *other_pages = complete_run_pages({"1": 1})
    deliver(start_stream, [*other_pages, totals_page(0, http_status=500)])
    assert listed(store[PAGE_ERRORS].read(), "http_status") == [(500,)]
    deliver(start_stream, [delayed_page])
    assert staged_counts == [1, 17]
    assert listed(store[STATS_PHOTOS].read(), "id") == [("1",)]


def test_unchanged_snapshot_writes_no_facts_or_log_rows(spark, store, deliver):
    store[ACCOUNTS].create(table(spark, ACCOUNTS, [{"userid": "a"}]))
    start_stream = partial(load.follow_load, store, clock=lambda: TODAY)
    rows, files = complete_run_pages({"1": 1}), []
    for batch in (rows, [rows[0], totals_page(5, run_id=2)]):
        deliver(start_stream, batch)
        files.append(
            [store[spec].read().inputFiles() for spec in (STATS_PHOTOS, STATS_STATUS)]
        )
    assert all(files[0]) and files[0] == files[1]


@pytest.mark.parametrize("stream", ["load", "new_faves", "sync_progress", "totals"])
def test_single_account_batch_touches_one_bucket(
    spark, split_store, deliver, buckets_used, stream
):
    def make_rows(userid, n):
        if stream == "sync_progress":
            return [log_rows((userid, TODAY, "live"))[0] | {"seq": n}]
        faves_body = {"photo": {"person": [{"nsid": f"fan{n}"}]}}
        faves_page = page(
            "photos.getFavorites",
            faves_body,
            userid=userid,
            statdate=None,
            photo_id="1",
        )
        failed_page = totals_page(0, userid=userid, http_status=500)
        return [
            *complete_run_pages({"1": n}, userid, run_id=n),
            faves_page,
            failed_page,
        ]

    start_stream = {
        "load": partial(load.follow_load, clock=lambda: TODAY),
        "new_faves": live.follow_new_faves,
        "sync_progress": partial(monitors.follow_sync_progress, clock=lambda: TODAY),
        "totals": live.follow_live_totals,
    }[stream]
    userids = "abcdefghijklmnop"
    spec = STATS_STATUS if stream == "sync_progress" else RESPONSES
    for seed_spec in (ACCOUNTS, PHOTO_FAVES):
        split_store[seed_spec].create(
            table(spark, seed_spec, [{"userid": userid} for userid in userids])
        )
    deliver(
        partial(start_stream, split_store),
        [row for uid in userids for row in make_rows(uid, 1)],
        spec,
    )
    assert len(buckets_used) == 4
    buckets_used.clear()
    deliver(partial(start_stream, split_store), make_rows("a", 2), spec)
    assert len(buckets_used) == 1


def test_leaderboard_stores_no_response_bodies_and_rewrites_one_bucket(
    split_store, deliver
):
    start_stream = partial(live.follow_leaderboard, split_store)
    candidates = split_store[live.CONTENDERS]
    deliver(
        start_stream,
        [photos_page({"1": 1}, userid=userid) for userid in "abcdefghijklmnop"],
    )
    files_before = set(candidates.read().inputFiles())
    deliver(start_stream, [photos_page({"1": 2}, run_id=2)])
    assert (
        len(files_before) == 4
        and len(files_before - set(candidates.read().inputFiles())) == 1
    )
    assert not {"body", "payload"} & set(split_store[live.PHOTO_PAGES].read().columns)


def test_sync_progress_rejects_input_that_is_not_a_load_log(store, deliver):
    with pytest.raises(StreamingQueryException, match="not a load log"):
        start_stream = partial(
            monitors.follow_sync_progress, store, clock=lambda: TODAY
        )
        deliver(start_stream, [totals_page(1)])


def test_fetch_health_counts_late_rows_and_ignores_duplicates(store, deliver):
    start_stream = partial(monitors.follow_fetch_health, store)
    late_event_time = NOON - timedelta(days=400)
    window_boundary = NOON + timedelta(minutes=10)
    timeout_page = page("m", None, http_status=None)
    deliver(
        start_stream,
        [
            timeout_page,
            page("m", "{}", fetched_at=window_boundary),
            page("m", "f()", format="jsonp"),
        ],
    )
    deliver(
        start_stream,
        [timeout_page, page("m", "{"), page("m", "{}", fetched_at=late_event_time)],
    )
    assert sorted(listed(store[monitors.FETCH_HEALTH].read().drop("fetch_date"))) == [
        (late_event_time, "m", 1, 0, 0),
        (NOON, "m", 2, 1, 1),
        (window_boundary, "m", 1, 0, 0),
    ]


def test_out_of_order_poll_updates_only_growth(store, deliver):
    start_stream = partial(live.follow_live_totals, store)
    oldest, refetched, latest = (
        totals_page(n, run_id=run) for n, run in [(1, 1), (4, 1), (9, 2)]
    )
    deliver(start_stream, [latest])
    deliver(start_stream, [refetched, latest, oldest])
    assert listed(store[live.LIVE_TOTALS].read()) == [("a", TODAY, 2, 2, 9, 5)]


def test_leaderboard_updates_only_when_poll_is_complete(store, deliver):
    start_stream = partial(live.follow_leaderboard, store, size=2)

    def collect_leaderboard():
        return sorted(listed(store[live.LEADERBOARD].read(), "place", "id", "views"))

    first_polls = [photos_page({"1": 50, "2": 40}), photos_page({"3": 30}, userid="b")]
    deliver(start_stream, [*first_polls, photos_page({"1": 2}, 2, run_id=2)])
    assert collect_leaderboard() == [(1, "1", 50), (2, "2", 40)]
    deliver(start_stream, [photos_page({"1": 3, "4": None}, 2, run_id=2, number=2)])
    assert collect_leaderboard() == [(1, "3", 30), (2, "1", 3)]


def test_new_fave_is_emitted_once(spark, store, deliver):
    def make_faves_pages(*nsids):
        body = {"photo": {"pages": 9, "person": [{"nsid": nsid} for nsid in nsids]}}
        return [page("photos.getFavorites", body, statdate=None, photo_id="1")]

    existing_faves = table(
        spark, PHOTO_FAVES, [{"userid": "a", "photo_id": "1", "nsid": "known"}]
    )
    store[PHOTO_FAVES].create(existing_faves)
    start_stream = partial(live.follow_new_faves, store)
    deliver(start_stream, make_faves_pages("known", "x", "x", None))
    deliver(start_stream, make_faves_pages("x", "y"))
    assert collect_row_counts(store[live.NEW_FAVES].read(), "nsid") == Counter(
        [("x",), ("y",)]
    )


def test_sync_progress_uses_latest_seq_and_advances_with_date(store, deliver):
    first_day = date(2020, 1, 19)
    older_row, newer_row, other_account_row = log_rows(
        ("a", first_day, "live"), ("a", first_day, "frozen"), ("b", first_day, "live")
    )

    def run_sync_progress(today, rows):
        start_stream = partial(
            monitors.follow_sync_progress, store, clock=lambda: today
        )
        deliver(start_stream, rows, STATS_STATUS)
        return sorted(listed(store[monitors.SYNC_PROGRESS].read().drop("as_of")))

    next_day = first_day + timedelta(1)
    expected = [("a", 1, 0, 28, next_day), ("b", 0, 1, 28, first_day)]
    assert run_sync_progress(TODAY, [newer_row, other_account_row]) == expected
    assert run_sync_progress(TODAY, [older_row]) == expected
    assert run_sync_progress(TODAY + timedelta(1), [older_row]) == [
        (userid, 0, 0, 29, next_day) for userid in "ab"
    ]
