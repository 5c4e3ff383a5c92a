"""Forecast each account's daily views."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    sequence,
    struct,
)

from viewledger.schemas import SLICE_KEY
from viewledger.sources.scratch import Scratch

# Half-life of the exponential weights used to estimate an account's level.
_HALF_LIFE_DAYS = 10.0
# Strength of the site-wide weekday prior, in equivalent days of an account's own data.
_SITE_PRIOR_DAYS = 8.0


def get_valid_totals(totals: DataFrame) -> DataFrame:
    """Return the maximum total per slice as `value`, ignoring nulls and negatives."""
    return (
        totals.where("total >= 0")
        .groupBy(*SLICE_KEY)
        .agg(F.max("total").alias("value"))
    )


def forecast_week(
    totals: DataFrame, cutoff: date, scratch: Scratch, min_days: int = 14
) -> DataFrame:
    """Forecast the seven days after `cutoff` for accounts with at least `min_days` of history.

    On the ln(1 + views) scale, the forecast is the account's level plus its weekday effect.
    The level is an exponentially weighted mean. Weekday effects are shrunk towards the site-wide
    effects because a few weeks of one account's data are noisy. `baseline` is the last known value.
    """
    age_days = datediff(lit(cutoff), "statdate")
    # The floor prevents weights from underflowing to zero for accounts inactive for decades.
    weight = greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), lit(1e-12))
    weekday_stats = (
        get_valid_totals(totals.where(col("statdate") <= cutoff))
        .groupBy("userid", (7 - age_days % 7).alias("ahead"))
        .agg(
            count("*").alias("days"),
            F.sum(log1p("value")).alias("logs"),
            F.sum(weight).alias("weight"),
            F.sum(weight * log1p("value")).alias("weighted_logs"),
            F.max(struct("statdate", "value")).alias("last"),
        )
    )

    # From here on, each account partition and the broadcast site effects have at most seven rows.
    account_window = Window.partitionBy("userid")
    mean = F.sum("logs").over(account_window) / F.sum("days").over(account_window)
    weekday_stats = scratch.save(
        weekday_stats.withColumn("excess", col("logs") - col("days") * mean)
    )
    site_effects = weekday_stats.groupBy("ahead").agg(
        (F.sum("excess") / F.sum("days")).alias("site_effect")
    )
    horizon = (
        weekday_stats.groupBy("userid")
        .agg(F.sum("days").alias("known"), F.max("last")["value"].alias("baseline"))
        .where(col("known") >= min_days)
        .withColumn("ahead", explode(sequence(lit(1), lit(7))))
        .join(weekday_stats.drop("last"), ["userid", "ahead"], "left")
        .join(broadcast(site_effects), "ahead", "left")
        .fillna(0)
    )
    weekday_effect = (col("excess") + _SITE_PRIOR_DAYS * col("site_effect")) / (
        col("days") + _SITE_PRIOR_DAYS
    )
    deseasonalized = col("weighted_logs") - col("weight") * weekday_effect
    level = F.sum(deseasonalized).over(account_window) / F.sum("weight").over(
        account_window
    )
    return horizon.select(
        "userid",
        date_add(lit(cutoff), col("ahead")).alias("statdate"),
        F.round(greatest(expm1(level + weekday_effect), lit(0.0)), 6).alias("forecast"),
        "baseline",
    )


def backtest_week(totals: DataFrame, cutoff: date, scratch: Scratch) -> DataFrame:
    """Join the forecast as of `cutoff` to the `actual` values, which are null where unknown."""
    in_horizon = col("statdate").between(cutoff + timedelta(1), cutoff + timedelta(7))
    actuals = get_valid_totals(totals.where(in_horizon)).withColumnRenamed(
        "value", "actual"
    )
    return forecast_week(totals, cutoff, scratch).join(actuals, SLICE_KEY, "left")
