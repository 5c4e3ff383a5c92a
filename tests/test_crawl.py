"""Test the crawler against a fake API service that runs inside Spark tasks."""

import json

from tests.samples import (
    TODAY,
    collect_row_counts,
    make_df,
    landed,
    listed,
    page,
    service,
    table,
    complete_run_pages,
    xml_page,
)
from viewledger.operators.calls import build_seed_calls, page_size_params
from viewledger.plans.crawl import Crawler, drain_queue, enqueue_calls
from viewledger.schemas import REQUESTS
from viewledger.sources.service import create_live_fetcher, create_recorded_fetcher


def read_journal_calls(log_path):
    return [line.split(" ", 1) for line in log_path.read_text().splitlines()]


def make_paged_responses(method, page_counts):
    return [
        page(method, {"list": {"pages": count}}, number=number)
        for number, count in enumerate(page_counts, start=1)
        if count is not None
    ]


def make_requests(spark, methods):
    rows = [page(method, None) | {"request_id": i} for i, method in enumerate(methods)]
    return table(spark, REQUESTS, rows)


def test_rate_limit_applies_across_connections(spark, scratch, tmp_path):
    fetcher = create_live_fetcher(
        service([], tmp_path / "calls"), connections=2, calls_per_second=20
    )
    crawler = Crawler(fetcher, str(tmp_path / "landing"), 1, scratch)
    crawler.fetch_pages(make_requests(spark, [f"method{i}" for i in range(22)]))
    timestamps = [
        float(timestamp) for timestamp, _ in read_journal_calls(tmp_path / "calls")
    ]
    assert len(timestamps) == 22
    assert max(timestamps) - min(timestamps) >= 0.95


def test_dry_run_stops_pagination_at_first_failed_page(spark, scratch, tmp_path):
    rows = make_paged_responses("breaks", [1000] * 70)
    rows[1]["http_status"] = 500
    crawler = Crawler(
        create_recorded_fetcher(landed(spark, rows), scratch),
        f"{tmp_path}/in",
        1,
        scratch,
    )
    fetched_df = crawler.fetch_pages(make_requests(spark, ["breaks"]))
    assert (
        collect_row_counts(fetched_df, "page")
        == collect_row_counts(crawler.landed(), "page")
        == {(1,): 1, (2,): 1}
    )


def test_pagination_handles_xml_and_deep_json_and_resumes_after_failure(
    spark, scratch, tmp_path
):
    nested_json = f'{{"p": {{"pages": 3, "x": {"[" * 20_000}{"]" * 20_000}}}}}'
    rows = [page("deep", nested_json, number=n) for n in (1, 2, 3)]
    rows += [xml_page("xml", '<list pages="2"/>', number=n) for n in (1, 2)]
    requests_df = table(
        spark, REQUESTS, [rows[0] | {"request_id": 1}, rows[3] | {"request_id": 2}]
    )
    for log_name, responses, n_calls in [
        ("first", rows[:2] + rows[3:], 5),
        ("second", rows, 1),
    ]:
        fetcher = create_live_fetcher(
            service(responses, tmp_path / log_name), 2, calls_per_second=5000
        )
        fetched_df = Crawler(fetcher, f"{tmp_path}/in", 1, scratch).fetch_pages(
            requests_df
        )
        assert len(read_journal_calls(tmp_path / log_name)) == n_calls
    assert collect_row_counts(fetched_df, "request_id", "good") == {
        (1, True): 3,
        (2, True): 2,
    }


def test_page_size_is_sent_only_for_paginated_methods(spark, scratch, tmp_path):
    methods = ["photos.getFavorites", "photos.getInfo", "photosets.getList"]
    fetcher = create_live_fetcher(
        service([], tmp_path / "calls"), 1, calls_per_second=5000
    )
    crawler = Crawler(fetcher, f"{tmp_path}/in", 1, scratch, page_size_params())
    crawler.fetch_pages(make_requests(spark, methods))
    calls = sorted(
        json.loads(call) for _, call in read_journal_calls(tmp_path / "calls")
    )
    assert [params for *_, params in calls] == [
        {"per_page": "50"},
        {},
        {"per_page": "100"},
    ]


def test_enqueue_deduplicates_calls_and_assigns_unique_ids(spark, store):
    def make_calls(*userids):
        slices_df = make_df(
            spark,
            "userid string, statdate date",
            [(userid, TODAY) for userid in userids],
        )
        return build_seed_calls(slices_df)

    assert [
        enqueue_calls(store, make_calls(*userids)) for userids in ("a", "a", "ab")
    ] == [10, 0, 10]
    assert len(collect_row_counts(store[REQUESTS].read(), "request_id")) == 20


def test_drain_queue_retains_only_incomplete_calls(spark, store, scratch, tmp_path):
    store[REQUESTS].create(make_requests(spark, ["done", "done", "breaks"]))
    rows = make_paged_responses("done", [2, 2]) + make_paged_responses(
        "breaks", [2, None]
    )
    fetcher = create_live_fetcher(
        service(rows, tmp_path / "calls"), 1, calls_per_second=5000
    )
    drain_queue(store, Crawler(fetcher, f"{tmp_path}/in", 1, scratch))
    assert listed(store[REQUESTS].read(), "method") == [("breaks",)]


def test_crawl_does_not_broadcast_call_tables(spark, scratch, tmp_path, exchanges):
    slices_df = scratch.save(
        make_df(spark, "userid string, statdate date", [("a", TODAY)])
    )
    fetcher = create_recorded_fetcher(
        landed(spark, complete_run_pages({"1": 5})), scratch
    )
    crawler = Crawler(fetcher, f"{tmp_path}/in", 7, scratch)
    crawler.walk(build_seed_calls(slices_df))
    assert listed(crawler.crawl(build_seed_calls(slices_df))) == [
        ("a", TODAY, 7, 10, 5, 0, True)
    ]
    assert {kind for kind, columns in exchanges if "params" in columns} == {"Exchange"}


def test_dry_run_replays_latest_run_without_shuffling_bodies(spark, scratch, exchanges):
    rows = make_paged_responses("gap", [5, 5, None, 5, 5]) + make_paged_responses(
        "midway", [5, None, 5, 5, 5, 6]
    )
    rows += (
        make_paged_responses("ends", [1, 3, 3])
        + make_paged_responses("rerun", [2, 2])
        + make_paged_responses("lost", [1])
    )
    rows += [
        page("rerun", {"list": {"pages": 2}}, run_id=2),
        page("lost", "", run_id=2),
    ]
    rows += [page("ends", "", http_status=500)]
    start_pages = {
        "gap": 1,
        "midway": 4,
        "ends": 1,
        "rerun": 1,
        "lost": 1,
        "unknown": 3,
    }
    requests_df = landed(
        spark, [page(method, None, number=n) for method, n in start_pages.items()]
    )
    fetcher = create_recorded_fetcher(landed(spark, rows * 2), scratch, kept_only=True)
    fetched_df = scratch.save(fetcher(requests_df))
    assert sorted(listed(fetched_df, "method", "page", "http_status")) == [
        ("ends", 1, 200),
        *[("gap", 1, 200), ("gap", 2, 200), ("gap", 3, None)],
        ("lost", 1, None),
        *[("midway", 4, 200), ("midway", 5, 200)],
        *[("rerun", 1, 200), ("rerun", 2, None)],
        ("unknown", 3, None),
    ]
    assert exchanges and not [columns for _, columns in exchanges if "body" in columns]
