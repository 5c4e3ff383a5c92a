"""Predict which photos will gain a favourite in the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from viewledger.schemas import PHOTO_KEY
from viewledger.sources.scratch import Scratch

_WEEK = timedelta(7)
_COUNTERS = ["views", "favorites", "total_views", "total_favorites"]


def predict_fave_probabilities(
    stats: DataFrame, cutoff: date, scratch: Scratch
) -> DataFrame:
    """Return each photo's `score`, the probability of a favourite in the week after `cutoff`.

    Trains a logistic regression on features as of one week before the cutoff, with labels from
    that final week, then scores the features as of the cutoff. Later rows are not read.
    """
    daily_stats = (
        stats.where(col("statdate") <= cutoff)
        .groupBy(*PHOTO_KEY, "statdate")
        .agg(
            *(
                greatest(F.max(name), lit(0)).cast("double").alias(name)
                for name in _COUNTERS
            )
        )
    )
    features = scratch.save(
        daily_stats.groupBy(*PHOTO_KEY).agg(
            (F.min("statdate") <= cutoff - _WEEK).alias("has_history"),
            _build_features(cutoff - _WEEK).alias("then"),
            _faved_in_week_after(cutoff - _WEEK).cast("double").alias("label"),
            _build_features(cutoff).alias("now"),
        )
    )
    distinct_label_count = count_distinct(when(col("has_history"), col("label")))
    n_classes, base_rate = features.agg(distinct_label_count, avg("label")).first()
    if n_classes < 2:
        return features.select(*PHOTO_KEY, lit(base_rate).cast("double").alias("score"))

    training = features.where("has_history").select(
        array_to_vector(col("then")).alias("features"), "label"
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25).fit(training)
    logit_terms = (
        col("now")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))
    return features.select(*PHOTO_KEY, F.round(probability, 6).alias("score"))


def backtest_fave_probabilities(
    stats: DataFrame, cutoff: date, scratch: Scratch
) -> DataFrame:
    """Join the scores as of `cutoff` to the following week's actual outcome, `faved`."""
    actuals = stats.where(_gains_in_week_after(cutoff)).select(
        *PHOTO_KEY, lit(True).alias("faved")
    )
    return (
        predict_fave_probabilities(stats, cutoff, scratch)
        .join(actuals.distinct(), PHOTO_KEY, "left")
        .fillna(False)
    )


def _gains_in_week_after(day: date) -> Column:
    return col("statdate").between(day + timedelta(1), day + _WEEK) & (
        col("favorites") > 0
    )


def _faved_in_week_after(day: date) -> Column:
    return bool_or(_gains_in_week_after(day))


def _build_features(as_of: date) -> Column:
    """Aggregate daily photo stats into features. Fixed-length windows keep dates comparable."""
    age_days = datediff(lit(as_of), "statdate")

    def trailing_sum(metric: Column, days: int) -> Column:
        return F.sum(when(age_days.between(0, days - 1), metric).otherwise(0.0))

    def max_to_date(col_name: str) -> Column:
        return F.max(when(age_days >= 0, col(col_name)).otherwise(0.0))

    views = col("views")
    favorites = col("favorites")
    features = [
        trailing_sum(views, 2),
        trailing_sum(views, 7),
        trailing_sum(views, 28),
        trailing_sum(signum(views), 28),
        trailing_sum(favorites, 7),
        trailing_sum(favorites, 28),
        trailing_sum(signum(favorites), 28),
        max_to_date("total_views"),
        max_to_date("total_favorites"),
    ]
    return array(*(log1p(feature) for feature in features))
