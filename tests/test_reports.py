"""Example-based tests for reports, the load calendar and catalog operators."""

import itertools
import random
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.samples import (
    TODAY,
    collect_row_counts,
    feb,
    make_df,
    listed,
    log_rows,
    table,
)
from viewledger.operators import catalog, graphs, load_log, photo_reports, tags
from viewledger.schemas import ACCOUNTS, PHOTO_DETAILS, STATS_STATUS


@pytest.fixture(scope="module")
def stats(spark):
    rows = [
        ("a", "1", feb(16), 8, 3, 2),
        ("a", "1", feb(5), 10, 2, 0),
        ("a", "2", feb(5), 30, 0, 1),
        ("a", "1", feb(6), 5, 0, 0),
        ("a", "2", feb(6), 0, 0, 0),
        ("a", "2", feb(17), 100, 9, 0),
        ("b", "4", feb(5), None, None, None),
    ]
    schema = "userid string, id string, statdate date, views long, favorites long, comments long"
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def log(spark):
    rows = log_rows(
        ("a", date(2020, 1, 18), "frozen"),
        ("a", feb(13), "frozen"),
        ("a", feb(13), "frozen"),
        ("a", feb(14), "live"),
        ("a", feb(14), "frozen"),
        ("a", feb(15), "live"),
        ("stranger", feb(17), "live"),
    )
    return table(spark, STATS_STATUS, rows)


def test_leaderboard_and_history_are_sorted(stats):
    assert listed(photo_reports.daily_leaderboard(stats, feb(5))) == [
        ("2", 0, 30, 1),
        ("1", 2, 10, 0),
        ("4", None, None, None),
    ]
    assert listed(photo_reports.get_photo_history(stats, "1"), "views") == [
        (10,),
        (5,),
        (8,),
    ]


def test_daily_average_excludes_inactive_days_and_rounds_half_away_from_zero(stats):
    favorites = photo_reports.compute_daily_average(stats, "favorites", feb(1), TODAY)
    assert collect_row_counts(favorites) == Counter([("a", 2, 3), ("b", 0, None)])
    views = photo_reports.compute_daily_average(stats, "views", feb(1), TODAY)
    assert collect_row_counts(views) == Counter([("a", 3, 18), ("b", 0, None)])


def test_tag_performance_counts_photo_once_per_matching_tag(spark, stats):
    rows = [
        ("1", "drone"),
        ("1", "Drone shot"),
        ("2", "dronephoto"),
        ("2", None),
        ("3", "drone"),
    ]
    photo_tags = make_df(spark, "photo_id string, raw string", rows)
    assert listed(tags.tag_performance(photo_tags, stats, "drone")) == [
        ("1", 2, 46, 10, 23, 5),
        ("2", 1, 130, 9, 130, 9),
        ("3", 1, None, None, None, None),
    ]


def test_sync_calendar_spans_29_days_by_default(spark, log):
    accounts = table(spark, ACCOUNTS, [{"userid": "a"}])
    states = collect_row_counts(
        load_log.sync_calendar(accounts, log, TODAY), "stats_state"
    )
    assert states == {("frozen",): 3, ("live",): 2, ("unsynced",): 26}
    pending = collect_row_counts(
        load_log.get_dates_to_load(accounts, log, TODAY), "stats_state"
    )
    assert pending == {("live",): 1, ("unsynced",): 26}
    assert listed(load_log.sync_calendar(accounts, log, TODAY, days_back=1)) == [
        ("a", feb(15), "live"),
        ("a", TODAY, "unsynced"),
    ]


def test_future_live_date_does_not_trigger_refresh(log):
    assert collect_row_counts(load_log.get_refresh_dates(log, TODAY)) == Counter(
        [("a", feb(15)), ("a", TODAY)]
    )
    watermarks = collect_row_counts(
        load_log.last_frozen(log, TODAY), "userid", "last_frozen"
    )
    assert watermarks == {("a", feb(14)): 6, ("stranger", None): 1}


def test_search_requires_whole_tag_matches_and_valid_timestamps(spark):
    taken_by_id = {
        "first": "2019-01-01 00:00:00",
        "last": "2019-12-31 23:59:59",
        "late": "2020-01-01 00:00:00",
        "no such day": "2019-02-30 10:00:00",
        "no such hour": "2019-03-01 24:00:00",
        "no time": "2019-03-01",
        "unknown": None,
    }
    details = make_df(spark, "id string, taken string", taken_by_id.items())
    rows = [
        (photo_id, raw)
        for photo_id in taken_by_id
        for raw in (" DRONE ", "drone", "islands")
    ]
    photo_tags = make_df(
        spark, "photo_id string, raw string", [*rows, ("last", "Island")]
    )

    def search(mode):
        search_tags = ["drone", "island", "Drone"]
        date_range = (date(2019, 1, 1), date(2019, 12, 31))
        matches = catalog.search_photos(
            details, photo_tags, search_tags, mode, *date_range
        )
        return collect_row_counts(matches, "id", "matched_tags")

    assert search("any") == Counter([("first", 1), ("last", 2)])
    assert search("all") == Counter([("last", 2)])
    with pytest.raises(ValueError):
        search("some")


def test_merge_applies_only_newer_updates_and_preserves_dates(spark):
    existing_rows = [
        {
            "userid": "a",
            "id": photo_id,
            "title": "old",
            "posted": "1",
            "lastupdate": lastupdate,
        }
        for photo_id, lastupdate in [
            ("newer", "9"),
            ("same", "10"),
            ("undated", "n/a"),
            ("alone", "5"),
        ]
    ]
    update_rows = [
        ("a", photo_id, "new", 1, 10)
        for photo_id in ("newer", "same", "undated", "unseen")
    ]
    schema = "userid string, id string, title string, ispublic long, lastupdate long"
    updates = make_df(spark, schema, update_rows)
    merged = catalog.merge_updates(table(spark, PHOTO_DETAILS, existing_rows), updates)
    assert sorted(listed(merged, "id", "title", "posted", "action")) == [
        ("alone", "old", "1", "kept"),
        ("newer", "new", "1", "updated"),
        ("same", "old", "1", "kept"),
        ("undated", "new", "1", "updated"),
        ("unseen", "new", None, "inserted"),
    ]


@pytest.mark.parametrize("min_photos", [1, 2, 3, 4])
def test_related_tags_finds_all_pairs_with_heavily_tagged_photos(
    spark, scratch, min_photos
):
    rng = random.Random(3)
    vocabulary = [f"t{number}" for number in range(40)]
    tag_counts = [40, 35, 30, 12, *(rng.randint(1, 6) for _ in range(60))]
    rows = [
        (f"p{n}", tag)
        for n, count in enumerate(tag_counts)
        for tag in rng.sample(vocabulary, count)
    ]
    photos_by_tag = {
        term: {photo for photo, tag in rows if tag == term} for term in vocabulary
    }
    expected = Counter(
        (a, b, shared_count, shared_count / len(photos_by_tag[a] | photos_by_tag[b]))
        for a, b in itertools.combinations(sorted(vocabulary), 2)
        if (shared_count := len(photos_by_tag[a] & photos_by_tag[b])) >= min_photos
    )
    photo_tags = make_df(spark, "photo_id string, tag string", rows)
    assert (
        collect_row_counts(tags.related_tags(photo_tags, scratch, min_photos))
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_pairs(spark, scratch):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(50)] + [
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    labels = listed(
        graphs.connected_components(
            make_df(spark, "a string, b string", edges), scratch
        )
    )
    components = brute_force.group_rows(labels, lambda row: row[1]).values()
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    ).values()
    assert {frozenset(node for node, _ in rows) for rows in components} == set(
        map(frozenset, expected)
    )
    assert len(labels) == len(expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_cycles_sinks_and_pure_sources(spark, scratch, iterations):
    weights = {
        ("a", "b"): 2,
        ("b", "a"): 1,
        ("b", "sink"): 3,
        ("fan", "a"): 1,
        ("fan", "sink"): 5,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, "source string, target string, weight long", rows)
    scores = dict(listed(graphs.page_rank(edges, scratch, iterations)))
    assert scores == pytest.approx(brute_force.page_rank(weights, iterations))
