"""Recommend photos to users based on their favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, struct, when

from viewledger.functions.text import as_number
from viewledger.operators.skew import (
    lookup,
    top_n_per_group,
    explode_range,
    with_rank_by_count,
)
from viewledger.sources.scratch import Scratch

# Strength of the site-wide popularity prior, as an equivalent number of a user's own favourites.
SITE_PRIOR_FAVES = 8.0


def liked_photos(faves: DataFrame) -> DataFrame:
    """Deduplicate on (`nsid`, `photo_id`), keeping the photo's `owner` and latest `favedate`."""
    return faves.groupBy("nsid", "photo_id").agg(
        F.min("userid").alias("owner"), F.max(as_number("favedate")).alias("favedate")
    )


def recommend(
    likes: DataFrame, users: DataFrame, scratch: Scratch, limit: int = 10
) -> DataFrame:
    """Return the top photos that each `nsid` in `users` has not liked yet, ranked by `place`.

    Users tend to return to owners they have liked. A user is modelled as choosing a candidate pool
    (`shelf`), either one owner's photos, weighted by past likes, or the whole site, and then a
    photo from it by popularity. A pool's order is the same for all users, so a user's top photos
    are among the first `limit` unseen in each of their pools. The ranking is therefore exact
    without scoring every user-photo pair.
    """
    photos = scratch.save(
        likes.groupBy("photo_id").agg(
            F.min("owner").alias("shelf"), count("*").alias("fans")
        )
    )
    # A null `shelf` denotes the site-wide pool.
    owner_and_site_pools = explode(array("shelf", lit(None)))
    pool_photos = photos.withColumn("shelf", owner_and_site_pools)
    user_likes = likes.select("nsid", "photo_id").join(users, "nsid", "left_semi")
    user_pool_counts = scratch.save(
        user_likes.join(photos, "photo_id")
        .withColumn("shelf", owner_and_site_pools)
        .groupBy("nsid", "shelf")
        .agg(count("*").alias("seen"))
    )
    pool_totals = pool_photos.groupBy("shelf").agg(F.sum("fans").alias("shelf_fans"))
    ranked_photos = with_rank_by_count(
        pool_photos, "position", ["shelf"], "fans", "photo_id"
    )
    total_likes = photos.agg(F.sum("fans")).scalar()

    affinity = when(col("shelf").isNull(), 0.0).otherwise(
        col("seen") / col("shelf_fans")
    )
    pool_weights = lookup(user_pool_counts, pool_totals, ["shelf"]).select(
        "nsid",
        "shelf",
        "seen",
        (affinity + SITE_PRIOR_FAVES / total_likes).alias("pull"),
    )
    candidate_positions = explode_range(
        pool_weights, "position", lit(1), col("seen") + limit
    )
    candidates = (
        lookup(candidate_positions, ranked_photos, ["shelf", "position"], "inner")
        .select("nsid", "photo_id", (col("pull") * col("fans")).alias("score"))
        .join(user_likes, ["nsid", "photo_id"], "left_anti")
    )
    order_by = [desc("score"), "photo_id"]
    # Each photo is in two pools, so twice the limit leaves enough photos after deduplication.
    top_candidates = top_n_per_group(candidates, ["nsid"], order_by, 2 * limit)
    deduped = top_candidates.groupBy("nsid", "photo_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(deduped, ["nsid"], order_by, limit).select(
        "nsid", "place", "photo_id"
    )


def backtest_recommendations(
    faves: DataFrame, scratch: Scratch, min_likes: int = 5
) -> DataFrame:
    """Return recommendations and the `held_out` latest like for users with at least `min_likes`."""
    likes = scratch.save(liked_photos(faves))
    latest_photo = F.max(struct("favedate", "photo_id"))["photo_id"].alias("photo_id")
    user_stats = likes.groupBy("nsid").agg(latest_photo, count("*").alias("likes"))
    holdout = scratch.save(user_stats.where(col("likes") >= min_likes).drop("likes"))
    training = likes.join(holdout, ["nsid", "photo_id"], "left_anti")
    recommendations = recommend(training, holdout.select("nsid"), scratch)
    return recommendations.join(
        holdout.withColumnRenamed("photo_id", "held_out"), "nsid"
    )
