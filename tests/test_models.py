"""Tests of model accuracy on held-out data and model behavior on small inputs."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import group_rows, nulls_lowest, number, rows_of
from tests.samples import collect_row_counts, feb, make_df, listed, table
from viewledger.models import fave_chance, forecast, recommendations, segments, themes
from viewledger.queries import models
from viewledger.queries.models import CUTOFF
from viewledger.schemas import (
    PHOTO_FAVES,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_TOTALS,
)
from viewledger.sources.tables import read_table


def with_altered_future_counts(df, *columns):
    after_cutoff = col("statdate") > CUTOFF
    return df.withColumns(
        {name: when(after_cutoff, 999).otherwise(col(name)) for name in columns}
    )


def test_forecast_outperforms_last_value_baseline(spark, large_data_dir):
    result = models.forecast_account_views(spark, large_data_dir).toPandas()
    assert set(result.groupby("userid").size()) == {7}
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    log_views = np.log1p(
        result.dropna()[["forecast", "baseline", "actual"]].astype(float)
    )
    errors = log_views.sub(log_views.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.85 * errors.baseline


def test_forecast_learns_weekly_seasonality_and_requires_two_weeks_of_history(
    spark, scratch
):
    def generate_totals(userid, num_days):
        for day in (CUTOFF - timedelta(offset) for offset in range(num_days)):
            yield {
                "userid": userid,
                "statdate": day,
                "total": 99 if day.weekday() > 4 else 9,
            }
            yield {"userid": userid, "statdate": day - timedelta(100), "total": -1}

    totals = table(
        spark,
        STATS_TOTALS,
        [*generate_totals("steady", 28), *generate_totals("young", 13)],
    )
    result = listed(forecast.forecast_week(totals, CUTOFF, scratch))
    assert {(row[0], row[3]) for row in result} == {("steady", 9)}
    expected = {feb(day): 99 if day in (8, 9) else 9 for day in range(6, 13)}
    assert {row[1]: row[2] for row in result} == pytest.approx(expected, rel=0.02)


def test_predictions_ignore_data_after_cutoff(spark, data_dir, scratch):
    totals, stats = (
        read_table(spark, data_dir, spec) for spec in (STATS_TOTALS, STATS_PHOTOS)
    )
    result = forecast.forecast_week(
        with_altered_future_counts(totals, "total"), CUTOFF, scratch
    )
    assert collect_row_counts(result) == collect_row_counts(
        forecast.forecast_week(totals, CUTOFF, scratch)
    )

    def predict_scores(df):
        return {
            row[:2]: row[2]
            for row in listed(
                fave_chance.predict_fave_probabilities(df, CUTOFF, scratch)
            )
        }

    assert predict_scores(
        with_altered_future_counts(stats, "views", "favorites")
    ) == pytest.approx(predict_scores(stats))


def test_fave_probabilities_meet_auc_and_calibration_thresholds(spark, large_data_dir):
    result = models.predict_faved_photos(spark, large_data_dir).toPandas()
    n_pos = result.faved.sum()
    n_neg = (~result.faved).sum()
    auc = (result.score.rank()[result.faved].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.75
    assert result.score.between(0, 1).all()
    assert result.score.mean() == pytest.approx(result.faved.mean(), abs=0.03)


def test_fave_probability_falls_back_to_base_rate_without_history(spark, scratch):
    rows = [
        {"userid": "a", "id": str(n), "statdate": CUTOFF, "favorites": n}
        for n in (None, 1)
    ]
    predictions = fave_chance.predict_fave_probabilities(
        table(spark, STATS_PHOTOS, rows), CUTOFF, scratch
    )
    assert collect_row_counts(predictions, "score") == {(0.5,): 2}


def test_clustering_converges_to_compact_segments(spark, large_data_dir):
    profiles = segments.traffic_profiles(
        read_table(spark, large_data_dir, STATS_PHOTOS_DOMAINS)
    )
    result = models.cluster_traffic_profiles(spark, large_data_dir)
    accounts = result.join(profiles, ["userid", "row_count"]).toPandas()
    assert len(accounts) == profiles.count()
    points = np.stack(accounts.profile)
    centroids = np.stack(
        [points[accounts.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        accounts.distance, distances[np.arange(len(points)), accounts.segment]
    )
    assert (distances.argmin(axis=1) == accounts.segment).mean() >= 0.98
    assert (accounts.distance**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rare_urls", [[], ["/groups/"], ["/groups/", "/search", None]])
def test_each_distinct_profile_gets_own_segment_up_to_cluster_limit(
    spark, scratch, rare_urls
):
    rows = [(f"u{n}", url) for n, url in enumerate(["/photos"] * 200 + rare_urls)]
    assignments = segments.traffic_segments(
        make_df(spark, "userid string, url string", rows), scratch
    )
    segment_counts = collect_row_counts(assignments, "segment", "distance")
    assert len(segment_counts) == len(rare_urls) + 1
    assert {distance for _, distance in segment_counts} == {0}


def test_recommendations_outperform_popularity_baseline(spark, large_data_dir):
    liked, held_out = {}, {}
    faves = rows_of(large_data_dir, "photo_faves")
    for user, rows in group_rows(faves, lambda row: row["nsid"]).items():
        liked[user] = {row["photo_id"] for row in rows}
        if len(liked[user]) >= 5:
            dated_faves = ((number(row["favedate"]), row["photo_id"]) for row in rows)
            held_out[user] = max(dated_faves, key=nulls_lowest)[1]
            liked[user].remove(held_out[user])
    fave_counts = Counter(photo for photos in liked.values() for photo in photos)
    popular = sorted(fave_counts, key=lambda photo: (-fave_counts[photo], photo))

    recs_by_user = group_rows(
        sorted(listed(models.recommend_photos(spark, large_data_dir))), lambda r: r[0]
    )
    assert {user: rows[0][3] for user, rows in recs_by_user.items()} == held_out
    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        photos = {row[2] for row in rows}
        assert [row[1] for row in rows] == list(range(1, 11))
        assert len(photos - liked[user]) == 10 and all(
            photo in fave_counts for photo in photos
        )
        unseen = [p for p in popular[: 10 + len(liked[user])] if p not in liked[user]]
        hits += held_out[user] in photos
        baseline_hits += held_out[user] in unseen[:10]
    assert hits >= 2 * baseline_hits


def test_recommendations_match_exhaustive_scoring(spark, scratch):
    rng = random.Random(5)
    pairs = {
        (f"n{rng.randrange(40)}", int(rng.paretovariate(0.3)) % 90) for _ in range(900)
    }
    rows = [(user, f"p{photo}", f"owner{photo % 7}") for user, photo in pairs]
    photo_faves = Counter(row[1] for row in rows)
    owner_faves = Counter(row[2] for row in rows)
    user_owner_faves = Counter((row[0], row[2]) for row in rows)
    owner_by_photo = {p: o for _, p, o in rows}

    def score(user, photo):
        owner = owner_by_photo[photo]
        site_prior = recommendations.SITE_PRIOR_FAVES / len(rows)
        return photo_faves[photo] * (
            user_owner_faves[user, owner] / owner_faves[owner] + site_prior
        )

    likes = make_df(spark, "nsid string, photo_id string, owner string", rows)
    recs_df = recommendations.recommend(likes, likes.select("nsid").distinct(), scratch)
    recs_by_user = group_rows(sorted(listed(recs_df)), lambda row: row[0])
    for user, user_rows in group_rows(rows, lambda row: row[0]).items():
        unseen = photo_faves.keys() - {row[1] for row in user_rows}
        top_scores = sorted((score(user, photo) for photo in unseen), reverse=True)[:10]
        assert [score(user, row[2]) for row in recs_by_user[user]] == pytest.approx(
            top_scores
        )


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, scratch
):
    likes = {"keen": "12345", "other": "157"}
    rows = [
        {"nsid": n, "photo_id": p, "userid": f"owner{p}"}
        for n in likes
        for p in likes[n] * 2
    ]
    recs_df = recommendations.backtest_recommendations(
        table(spark, PHOTO_FAVES, rows), scratch
    )
    assert collect_row_counts(recs_df.drop("place")) == Counter(
        [("keen", "5", "5"), ("keen", "7", "5")]
    )


def test_common_tag_does_not_merge_distinct_themes(spark, scratch):
    rows = [(f"coast{n}", tag) for n in range(6) for tag in ("Sea ", "boat", "nice")]
    rows += [(f"town{n}", tag) for n in range(4) for tag in ("city", "tram", "nice")]
    photo_tags = make_df(
        spark, "photo_id string, raw string", [*rows, ("lone", "odd"), ("x", None)]
    )
    stats = table(spark, STATS_PHOTOS, [{"id": "town0", "views": 8}])
    report = themes.theme_report(photo_tags, stats, scratch)
    assert collect_row_counts(
        report, "top_tags", "photos", "views_per_photo"
    ) == Counter([("nice, boat, sea", 6, 0.0), ("city, tram", 4, 2.0), (None, 1, 0.0)])


def test_recovers_synthetic_themes_despite_noisy_tags(spark, scratch):
    rng, rows = random.Random(5), set()
    for photo in range(1500):
        theme_tag_ids = rng.choices(
            range(12), weights=range(12, 0, -1), k=rng.randint(2, 6)
        )
        tags = [f"{photo % 10}:{tag}" for tag in theme_tag_ids]
        tags += [f"{rng.randrange(10)}:{rng.randrange(12)}"] * (rng.random() < 0.3)
        rows |= {(str(photo), tag) for tag in tags}
    photo_tags = make_df(spark, "photo_id string, tag string", sorted(rows))
    tag_themes = themes.learn_themes(photo_tags, scratch)
    assert {
        (tag[0], theme[0]) for tag, theme in listed(tag_themes, "tag", "theme")
    } == {(digit, digit) for digit in "0123456789"}
    assert len(collect_row_counts(tag_themes, "theme")) <= 12
    photo_themes = listed(themes.assign_photo_themes(photo_tags, tag_themes))
    assert sum(photo[-1] == theme[0] for photo, theme in photo_themes) >= 0.98 * 1500
