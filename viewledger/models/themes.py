"""Cluster tags into themes and assign photos to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from viewledger.functions.text import sum_or_zero
from viewledger.operators.graphs import connected_components
from viewledger.operators.skew import lookup, top_n_per_group
from viewledger.operators.tags import (
    normalize_tags,
    aggregate_photo_traffic,
    related_tags,
)
from viewledger.sources.scratch import Scratch


def learn_themes(
    normalized_tags: DataFrame, scratch: Scratch, similarity_ratio: float = 0.7
) -> DataFrame:
    """Return the `theme` and `photos` count of each `tag` that frequently co-occurs with another.

    Each tag has an edge to its nearest neighbour by Jaccard similarity. Two tags also share an edge
    if their similarity is at least `similarity_ratio` times the maximum of each. Themes are the
    connected components, so their number need not be specified. A tag applied to every photo has a
    single edge and does not merge themes. Each theme is named after its most frequent tag.
    """
    tag_pairs = scratch.save(
        related_tags(normalized_tags, scratch).drop("photos").toDF("a", "b", "jaccard")
    )
    nearest = (
        tag_pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "jaccard")
        .groupBy("a")
        .agg(
            F.max(struct("jaccard", "b"))["b"].alias("b"),
            F.max("jaccard").alias("best"),
        )
    )
    for tag_col in "ab":
        thresholds = nearest.select(
            col("a").alias(tag_col), (similarity_ratio * col("best")).alias("bar")
        )
        tag_pairs = lookup(
            tag_pairs, thresholds, [tag_col], "left_semi", col("jaccard") >= col("bar")
        )
    edges = nearest.select("a", "b").union(tag_pairs.select("a", "b"))
    tag_counts = normalized_tags.groupBy("tag").agg(count("*").alias("photos"))
    components = connected_components(scratch.save(edges), scratch)
    tags = components.withColumnRenamed("node", "tag").join(tag_counts, "tag")
    most_frequent_tag = min_by("tag", struct(-col("photos"), "tag"))
    theme_names = tags.groupBy("component").agg(most_frequent_tag.alias("theme"))
    return scratch.save(lookup(tags, theme_names, ["component"]).drop("component"))


def assign_photo_themes(normalized_tags: DataFrame, themes: DataFrame) -> DataFrame:
    """Assign each tagged photo the `theme` with the most matching tags, or null if none match."""
    themed_tags = lookup(normalized_tags, themes.select("tag", "theme"), ["tag"])
    votes = themed_tags.groupBy("photo_id", "theme").agg(count("theme").alias("votes"))
    top_theme = min_by("theme", struct(-col("votes"), "theme"))
    return votes.groupBy("photo_id").agg(top_theme.alias("theme"))


def theme_report(
    photo_tags: DataFrame, stats: DataFrame, scratch: Scratch, n_top_tags: int = 5
) -> DataFrame:
    """Return top tags and traffic per theme. Photos without a theme are grouped under null."""
    normalized_tags = scratch.save(normalize_tags(photo_tags))
    themes = learn_themes(normalized_tags, scratch)
    traffic = (
        assign_photo_themes(normalized_tags, themes)
        .join(aggregate_photo_traffic(stats), "photo_id", "left")
        .groupBy("theme")
        .agg(
            count("*").alias("photos"),
            sum_or_zero("views").alias("views"),
            sum_or_zero("favorites").alias("favorites"),
        )
    )
    sorted_tags = sort_array(collect_list(struct("place", "tag")))["tag"]
    top_tags = (
        top_n_per_group(themes, ["theme"], [desc("photos"), "tag"], n_top_tags)
        .groupBy("theme")
        .agg(array_join(sorted_tags, ", ").alias("top_tags"))
    )
    theme_sizes = themes.groupBy("theme").agg(count("*").alias("tags"))
    report = (
        top_tags.join(theme_sizes, "theme").join(traffic, "theme", "full").fillna(0)
    )
    return report.withColumn("views_per_photo", try_divide("views", "photos"))
