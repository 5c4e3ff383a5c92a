"""Traffic source reports. Each referrer row represents one referrer URL in a slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    trim,
    try_divide,
    unix_date,
)

from viewledger.functions.dates import week_start
from viewledger.functions.text import (
    as_number,
    normalize_term,
    contains_text,
    sum_or_zero,
)
from viewledger.functions.traffic import DEFAULT_RULES, Rules, categorize_url
from viewledger.schemas import TEXT


def views_as_number(df: DataFrame, column: str = "views") -> Column:
    """Return a view counter as a numeric column, casting it if it is stored as a string."""
    return as_number(column) if df.schema[column].dataType == TEXT else col(column)


def referrer_categories(
    referrers: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum views per traffic source and any additional grouping columns in `by`."""
    return referrers.groupBy(*by, categorize_url("url", rules).alias("cat")).agg(
        count("*").alias("row_count"), F.sum(views_as_number(referrers)).alias("views")
    )


def get_referrer_dates(referrers: DataFrame) -> DataFrame:
    return referrers.select("statdate").distinct()


def search_referrers(referrers: DataFrame, text: str) -> DataFrame:
    """Return the rows whose URL contains `text`, ignoring ASCII case."""
    return referrers.where(contains_text("url", text))


def domain_counts(referrers: DataFrame) -> DataFrame:
    """Count rows per referrer domain, sorted by ascending count."""
    domains = referrers.groupBy("domain").agg(count("*").alias("row_count"))
    return domains.orderBy("row_count", "domain")


def aggregate_search_terms(referrers: DataFrame) -> DataFrame:
    """Return the row count, views, distinct accounts and date range per normalised search term."""
    searches = referrers.where(trim("searchterm") != "")
    return searches.groupBy(normalize_term("searchterm").alias("term")).agg(
        count("*").alias("row_count"),
        sum_or_zero(views_as_number(referrers)).alias("views"),
        count_distinct("userid").alias("accounts"),
        F.min("statdate").alias("first_date"),
        F.max("statdate").alias("last_date"),
    )


def compute_weekly_traffic_mix(
    referrers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly views, share of views and week-over-week change per account and traffic source."""
    weekly = referrers.groupBy(
        "userid",
        week_start("statdate").alias("week_start"),
        categorize_url("url", rules).alias("cat"),
    ).agg(sum_or_zero(views_as_number(referrers)).alias("views"))
    week_window = Window.partitionBy("userid", "week_start")
    category_window = Window.partitionBy("userid", "cat").orderBy(
        unix_date("week_start")
    )
    views = col("views")
    # After aggregation each account has only a few rows per week, so one shuffle can serve both windows.
    return weekly.repartition("userid").withColumns(
        {
            "share": try_divide(views, F.sum(views).over(week_window)),
            "views_change": views
            - F.max(views).over(category_window.rangeBetween(-7, -7)),
        }
    )


def find_new_referrer_domains(
    landed_domains: DataFrame, referrers: DataFrame
) -> DataFrame:
    """Return newly landed domains, lowercased, that are not in the account's stored referrers."""
    domain = lower("domain").alias("domain")
    incoming_domains = (
        landed_domains.where(col("domain").isNotNull())
        .groupBy("userid", domain)
        .agg(F.min("statdate").alias("first_date"), sum_or_zero("views").alias("views"))
    )
    existing_domains = referrers.select("userid", domain).distinct()
    return incoming_domains.join(existing_domains, ["userid", "domain"], "left_anti")
