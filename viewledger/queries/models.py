"""Queries that train models on the stored tables and return results with evaluation data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.models.fave_chance import backtest_fave_probabilities
from viewledger.models.forecast import backtest_week
from viewledger.models.recommendations import backtest_recommendations
from viewledger.models.segments import traffic_segments
from viewledger.models.themes import theme_report
from viewledger.schemas import (
    PHOTO_FAVES,
    PHOTO_TAGS,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_TOTALS,
)
from viewledger.sources.scratch import Scratch
from viewledger.sources.tables import read_table, read_tables

# Default training cutoff date (inclusive).
CUTOFF = date(2020, 2, 5)


def forecast_account_views(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each account's forecast and actual views for the week after `cutoff`."""
    return backtest_week(
        read_table(spark, data_dir, STATS_TOTALS), cutoff, Scratch(spark)
    )


def predict_faved_photos(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each photo's favorite probability and actual outcome for the week after `cutoff`."""
    return backtest_fave_probabilities(
        read_table(spark, data_dir, STATS_PHOTOS), cutoff, Scratch(spark)
    )


def cluster_traffic_profiles(
    spark: SparkSession, data_dir: str, num_segments: int = 4
) -> DataFrame:
    """Cluster accounts into segments by their traffic sources."""
    referrers_df = read_table(spark, data_dir, STATS_PHOTOS_DOMAINS)
    return traffic_segments(referrers_df, Scratch(spark), num_segments)


def recommend_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended photos per active user, along with their held-out favorite."""
    return backtest_recommendations(
        read_table(spark, data_dir, PHOTO_FAVES), Scratch(spark)
    )


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn themes from tag co-occurrence and compare them by photo traffic."""
    return theme_report(
        *read_tables(spark, data_dir, PHOTO_TAGS, STATS_PHOTOS), Scratch(spark)
    )
