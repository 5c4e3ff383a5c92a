"""Tag reports: photo traffic by tag, and tag co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    sequence,
    trim,
    xxhash64,
)

from viewledger.functions.text import normalize_term, contains_text, sum_or_zero
from viewledger.operators.skew import lookup, shared, top_n_per_group
from viewledger.sources.scratch import Scratch

_PAIR_COLUMNS = ["tag_a", "tag_b", "photos_a", "photos_b"]
_TAGS_PER_BLOCK = 32


def normalize_tags(photo_tags: DataFrame) -> DataFrame:
    """Return distinct (`photo_id`, `tag`) rows, with tags trimmed and lowercased."""
    tagged = photo_tags.where(trim("raw") != "")
    return tagged.select("photo_id", normalize_term("raw").alias("tag")).distinct()


def aggregate_photo_traffic(stats: DataFrame) -> DataFrame:
    """Sum views and favourites per `photo_id` over all days."""
    return stats.groupBy(col("id").alias("photo_id")).agg(
        F.sum("views").alias("views"), F.sum("favorites").alias("favorites")
    )


def tag_performance(
    photo_tags: DataFrame, stats: DataFrame, search_term: str
) -> DataFrame:
    """Return traffic for photos with a tag containing `search_term`, by descending favourites.

    `views` and `favorites` count a photo once per matching tag; the `_once` columns count it once.
    """
    matches = (
        photo_tags.where(contains_text("raw", search_term))
        .groupBy("photo_id")
        .agg(count("*").alias("matching_tags"))
    )
    matched_stats = stats.join(matches.selectExpr("photo_id AS id"), "id", "left_semi")
    photos = matches.join(
        aggregate_photo_traffic(matched_stats), "photo_id", "left"
    ).select(
        "photo_id",
        "matching_tags",
        (col("views") * col("matching_tags")).alias("views"),
        (col("favorites") * col("matching_tags")).alias("favorites"),
        col("views").alias("views_once"),
        col("favorites").alias("favorites_once"),
    )
    return photos.orderBy(desc_nulls_last("favorites"), "photo_id")


def build_tag_leaderboard(photo_tags: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate the photo count, views and favourites for each tag."""
    tag_totals = (
        lookup(normalize_tags(photo_tags), aggregate_photo_traffic(stats), ["photo_id"])
        .groupBy("tag")
        .agg(
            count("*").alias("photos"),
            sum_or_zero("views").alias("views"),
            sum_or_zero("favorites").alias("favorites"),
        )
    )
    return tag_totals.withColumn("views_per_photo", col("views") / col("photos"))


def related_tags(
    normalized_tags: DataFrame, scratch: Scratch, min_photos: int = 3
) -> DataFrame:
    """Return tag pairs that co-occur on at least `min_photos` photos, with their Jaccard index.

    Tags on fewer than `min_photos` photos cannot qualify and are pruned first. Prefix filtering,
    as in set-similarity joins, comes next: any `min_photos - 1` of a tag's photos can be excluded
    from candidate generation without losing a pair, so those with the most tags are excluded.
    They are only checked against candidate pairs from other photos. All counts remain exact.
    """
    frequent_tags = normalized_tags.groupBy("tag").agg(count("*").alias("photos"))
    frequent_tags = frequent_tags.where(col("photos") >= min_photos)
    eligible = shared(lookup(normalized_tags, frequent_tags, ["tag"], "inner"))
    tags_per_photo = eligible.groupBy("photo_id").agg(count("*").alias("tags"))
    tagged = scratch.save(lookup(eligible, tags_per_photo, ["photo_id"]))
    most_tagged = top_n_per_group(
        tagged, ["tag"], [desc("tags"), "photo_id"], min_photos - 1
    )
    pairs = _count_pairs_with_skew_split(
        tagged, scratch.save(most_tagged.select("photo_id", "tag")), scratch
    )
    jaccard = col("photos") / (col("photos_a") + col("photos_b") - col("photos"))
    frequent_pairs = pairs.where(col("photos") >= min_photos)
    return frequent_pairs.select("tag_a", "tag_b", "photos", jaccard.alias("jaccard"))


def generate_tag_pairs(tagged: DataFrame) -> DataFrame:
    """Generate each photo's tag pairs from `photo_id`, `tag` and the counts `photos` and `tags`.

    A photo's tags are hashed into blocks, and each pair of blocks is a separate join key. This
    spreads the self-join for a heavily tagged photo across all tasks.
    """
    num_blocks = ceil(col("tags") / _TAGS_PER_BLOCK)
    join_keys = ["photo_id", "block_a", "block_b"]
    # An explicit count stops Spark from coalescing partitions with small input but large output.
    num_partitions = int(tagged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        tagged.select(
            "photo_id",
            col("tag").alias(f"tag_{side}"),
            col("photos").alias(f"photos_{side}"),
            pmod(xxhash64("tag"), num_blocks).alias(f"block_{side}"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"block_{other_side}"),
        ).repartition(num_partitions, *join_keys)
        for side, other_side in ("ab", "ba")
    )
    return left.join(right, join_keys).where(col("tag_a") < col("tag_b"))


def _count_pairs_with_skew_split(
    tagged: DataFrame, excluded: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count candidate pairs from rows not in `excluded`, then add matches on excluded photos."""
    pairs = generate_tag_pairs(tagged.join(excluded, ["photo_id", "tag"], "left_anti"))
    candidates = scratch.save(
        pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("photos"))
    )

    def match_excluded_photos(tag_col: str, other_col: str) -> DataFrame:
        probes = lookup(
            candidates, excluded.withColumnRenamed("tag", tag_col), [tag_col], "inner"
        )
        other_tags = tagged.select("photo_id", col("tag").alias(other_col))
        return lookup(probes, other_tags, ["photo_id", other_col], "left_semi").select(
            *_PAIR_COLUMNS, "photo_id"
        )

    matches = match_excluded_photos("tag_a", "tag_b").union(
        match_excluded_photos("tag_b", "tag_a")
    )
    counts = candidates.union(matches.distinct().select(*_PAIR_COLUMNS, lit(1)))
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("photos").alias("photos"))
