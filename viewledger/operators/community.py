"""Social graph analysis of account contacts and fans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from viewledger.operators.graphs import connected_components, page_rank
from viewledger.operators.paging import Pages
from viewledger.operators.skew import lookup, top_n_per_group
from viewledger.operators.walks import parse_contact_pages
from viewledger.sources.scratch import Scratch


def count_faves_by_fan(faves: DataFrame) -> DataFrame:
    """Count distinct favourited `photos` per owner (`userid`) and fan (`nsid`), excluding self-favourites."""
    fan_faves = faves.where(col("nsid") != col("userid"))
    return fan_faves.groupBy("userid", "nsid").agg(
        count_distinct("photo_id").alias("photos")
    )


def top_fans(faves: DataFrame, pages: Pages, limit: int = 10) -> DataFrame:
    """Return each account's top fans by number of photos favourited.

    `is_contact` is null when the account's contact list is unknown.
    """
    fans = top_n_per_group(
        count_faves_by_fan(faves), ["userid"], [desc("photos"), "nsid"], limit
    )
    contact_pages = parse_contact_pages(pages)
    contacts = contact_pages.select(
        "userid", explode("records._nsid").alias("nsid")
    ).distinct()
    list_owners = contact_pages.select("userid").distinct()
    fans = lookup(fans, contacts.withColumn("listed", lit(True)), ["userid", "nsid"])
    fans = lookup(fans, list_owners.withColumn("has_list", lit(True)), ["userid"])
    is_contact = when(col("has_list"), col("listed").isNotNull())
    return fans.select(
        "userid", "place", "nsid", "photos", is_contact.alias("is_contact")
    )


def fan_influence(
    faves: DataFrame, scratch: Scratch, iterations: int = 20
) -> DataFrame:
    """Compute each person's fan count and PageRank over fan-to-owner edges weighted by favourites."""
    edges = scratch.save(count_faves_by_fan(faves).toDF("target", "source", "weight"))
    fan_counts = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("fans")
    )
    scores = page_rank(edges, scratch, iterations).join(fan_counts, "node", "left")
    return scores.fillna(0, ["fans"]).withColumnRenamed("node", "person")


def find_mutual_contacts(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the pairs (`a`, `b`) of accounts that list each other as contacts."""
    # Both members of a mutual pair appear as `userid`, so one semi join filters both.
    account_contacts = lookup(
        contacts, accounts.select("userid"), ["userid"], "left_semi"
    )
    pairs = (
        account_contacts.where(col("userid") != col("nsid"))
        .groupBy(
            least("userid", "nsid").alias("a"), greatest("userid", "nsid").alias("b")
        )
        .agg(expr("bool_or(userid < nsid) AND bool_or(userid > nsid) AS mutual"))
    )
    return pairs.where("mutual").select("a", "b")


def find_contact_circles(
    accounts: DataFrame, contacts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Group accounts into connected components of mutual contacts, labelled by minimum `userid`."""
    edges = scratch.save(find_mutual_contacts(accounts, contacts))
    members = connected_components(edges, scratch).withColumnRenamed("node", "userid")
    circles = members.groupBy("component").agg(
        F.min("userid").alias("circle"), count("*").alias("circle_size")
    )
    endpoints = edges.select(explode(array("a", "b")).alias("userid"))
    return (
        accounts.join(lookup(members, circles, ["component"]), "userid", "left")
        .join(
            endpoints.groupBy("userid").agg(count("*").alias("ties")), "userid", "left"
        )
        .select(
            "userid",
            coalesce("circle", "userid").alias("circle"),
            "circle_size",
            "ties",
        )
        .fillna({"circle_size": 1, "ties": 0})
    )
