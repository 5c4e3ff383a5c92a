"""Distinct counts, quantiles and heavy hitters computed with bounded-size sketches."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from viewledger.functions.dates import epoch_date
from viewledger.functions.text import as_number
from viewledger.operators.referrer_reports import views_as_number
from viewledger.schemas import SLICE_KEY, daily_table_spec

URL_SKETCHES = daily_table_spec("referrer_url_sketches", urls=BinaryType())

# Sketches keep 2**13 entries or registers, for a standard error of about 1.1%.
_LOG_SKETCH_SIZE = 13
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
_URL_BUCKETS = 1 << 14


def estimate_audience(faves: DataFrame) -> DataFrame:
    """Estimate each account's distinct fans per UTC month and overall (period 'all').

    Theta sketches are exact at low cardinality and independent of row order.
    """
    month = epoch_date(as_number("favedate")).cast("string").substr(1, 7)
    periods = explode(array(coalesce(month, lit("unknown")), lit("all")))
    distinct_fans = theta_sketch_estimate(theta_sketch_agg("fan", _LOG_SKETCH_SIZE))
    return (
        faves.select("userid", xxhash64("nsid").alias("fan"), periods.alias("period"))
        .groupBy("userid", "period")
        .agg(count("*").alias("row_count"), distinct_fans.alias("fans"))
    )


def build_url_sketches(referrers: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of referring URLs per slice, to store and merge later."""
    url_hash = when(col("url").isNotNull(), xxhash64("url"))
    return referrers.groupBy(*SLICE_KEY).agg(
        hll_sketch_agg(url_hash, _LOG_SKETCH_SIZE).alias("urls")
    )


def estimate_referrer_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate distinct URLs per slice over a trailing `days` window."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    merged = exploded.groupBy(
        "userid", date_add("statdate", "age").alias("statdate")
    ).agg(
        hll_sketch_estimate(hll_union_agg("urls")).alias(f"urls_{days}d"),
        F.min("age").alias("age"),
    )
    return merged.where("age = 0").drop("age")


def estimate_view_quantiles(stats: DataFrame) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentile of views per photo row."""
    quantiles = percentile_approx("views", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        stats.where(col("views").isNotNull())
        .groupBy("statdate")
        .agg(
            count("*").alias("row_count"),
            F.max("views").alias("max_views"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def find_heavy_hitter_referrers(
    referrers: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return URLs with at least `min_share` of all referred views, with exact view counts.

    The first pass sums views into a fixed number of hash buckets. A URL can only meet the
    threshold if its bucket does, so the second pass shuffles only the few URLs in those buckets.
    """
    visits = referrers.select(
        "url",
        views_as_number(referrers).alias("views"),
        pmod(xxhash64("url"), lit(_URL_BUCKETS)).alias("bucket"),
    ).where("url IS NOT NULL")
    buckets = visits.groupBy("bucket").agg(
        F.sum(col("views").cast("decimal(19,0)")).alias("sum")
    )
    # The grand total sorts first, and at most 1 / min_share buckets can meet the threshold.
    totals = buckets.rollup("bucket").agg(F.sum("sum").alias("sum"))
    top_totals = (
        totals.where("sum > 0").orderBy(desc("sum")).take(math.ceil(1 / min_share) + 1)
    )
    min_views = (
        math.ceil(top_totals[0]["sum"] * Decimal(str(min_share))) if top_totals else 1
    )
    heavy_buckets = [row["bucket"] for row in top_totals if row["sum"] >= min_views]
    candidate_urls = visits.where(col("bucket").isin(heavy_buckets)).groupBy("url")
    return candidate_urls.agg(F.sum("views").alias("views")).where(
        col("views") >= min_views
    )
