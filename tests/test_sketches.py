"""Compare sketch-based approximations with exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.brute_force import group_rows, number, rows_of
from tests.samples import make_df, listed
from viewledger.operators import sketches
from viewledger.queries import catalog, photo_reports, referrer_reports


@pytest.fixture(params=["large_data_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact):
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 1) for error, count in errors]) >= 0.99


def test_audience_estimates(spark, folder):
    def get_user_month_key(row):
        seconds = number(row["favedate"])
        if seconds is None or seconds > 253402300799:
            return row["userid"], "unknown"
        return row["userid"], f"{datetime.fromtimestamp(seconds, timezone.utc):%Y-%m}"

    faves = rows_of(folder, "photo_faves")
    faves_by_period = group_rows(faves, get_user_month_key) | group_rows(
        faves, lambda row: (row["userid"], "all")
    )
    result = listed(catalog.approx_audience(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in faves_by_period.items()
    }
    exact = {
        key: len({row["nsid"] for row in rows}) for key, rows in faves_by_period.items()
    }
    assert_close_counts({row[:2]: row[3] for row in result}, exact)


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    faves = spark.range(200_000).selectExpr(
        "'a' userid", "string(id) nsid", "'' favedate"
    )
    duplicated_faves = faves.union(faves.where("nsid LIKE '%7'")).repartition(5)
    (baseline,), (with_duplicates,) = (
        set(listed(sketches.estimate_audience(df), "fans"))
        for df in (faves, duplicated_faves)
    )
    assert baseline == with_duplicates
    assert math.isclose(baseline[0], 200_000, rel_tol=0.05)


def test_reach_estimates(spark, folder):
    rows_by_slice = group_rows(
        rows_of(folder, "stats_photos_domains"), lambda r: (r["userid"], r["statdate"])
    )
    exact = {}
    for userid, day in rows_by_slice:
        trailing_week = (
            rows_by_slice.get((userid, day - timedelta(offset)), [])
            for offset in range(7)
        )
        exact[userid, day] = len(
            {row["url"] for rows in trailing_week for row in rows} - {None}
        )
    result = listed(referrer_reports.approx_referrer_reach(spark, folder))
    assert_close_counts({row[:2]: row[2] for row in result}, exact)
    assert all(row[2] == 0 for row in result if exact[row[:2]] == 0)


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    rows = (row for row in rows_of(folder, "stats_photos") if row["views"] is not None)
    rows_by_day = group_rows(rows, lambda row: row["statdate"])
    result = listed(photo_reports.approx_view_quantiles(spark, folder))
    assert len(result) == len(rows_by_day)
    for day, count, max_views, *quantiles in result:
        views = sorted(row["views"] for row in rows_by_day[day])
        assert (count, max_views) == (len(views), views[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in views
            assert bisect_left(views, value) <= (probability + 0.002) * count + 1
            assert bisect_right(views, value) >= (probability - 0.002) * count - 1


def test_heavy_hitter_referrers_at_threshold_and_with_no_views(spark):
    def collect_heavy_hitters(rows):
        referrers = make_df(spark, "url string, views string", rows)
        return sorted(listed(sketches.find_heavy_hitter_referrers(referrers)))

    rows = [
        ("big", "991"),
        ("edge", "2"),
        ("edge", " 3"),
        ("Edge", "4"),
        (None, "9000"),
    ]
    assert collect_heavy_hitters(rows) == [("big", 991), ("edge", 5)]
    assert collect_heavy_hitters([("a", "0"), ("b", "n/a")]) == []
