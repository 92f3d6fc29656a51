"""Families of listings that are variations of one product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.operators.merge import left_join_skipping_null_keys
from flipline.sources.tables import materialize


def variation_families(listings: DataFrame) -> DataFrame:
    """``asin``, ``family`` and ``members`` of each listing.

    The family is the first ASIN up the chain of ``var_parent``s that has no parent
    (null or empty) or isn't listed.  Where the chain runs into a loop, it is the
    smallest ASIN of the loop.  ``members`` counts the listings of the family.

    Each round doubles how far every open listing sees, so a chain of a thousand
    takes ten.  When a round brings no listing to an end, the open ones run into loops.
    """
    parent = F.nullif(F.col("var_parent"), F.lit(""))
    listed = listings.select(F.col("asin").alias("at"), F.lit(True).alias("is_listed"))
    # ``at`` is the listing reached so far, ``least`` the smallest one passed before it.
    reached = listings.select("asin", parent.alias("at"), F.col("asin").alias("least"))
    reached = materialize(left_join_skipping_null_keys(reached, listed.withColumnRenamed("at", "__at"), F.col("at"), "__at").select(
        "asin", F.coalesce("at", "asin").alias("at"), "least", F.col("is_listed").isNull().alias("done")))
    seen, last_open = 1, None
    while (still_open := reached.where("not done").count()) and not (still_open == last_open and seen >= still_open):
        ahead = reached.select(F.col("asin").alias("at"), F.col("at").alias("further"), F.col("least").alias("least_ahead"), F.col("done").alias("ends"))
        moved = reached.where("not done").join(ahead, "at").select(
            "asin", F.col("further").alias("at"), F.least("least", "least_ahead").alias("least"), F.col("ends").alias("done"))
        reached = materialize(reached.where("done").unionByName(moved))
        seen, last_open = seen * 2, still_open
    # What is still open sees past the whole length of its loop, and what it has reached lies in it.
    loops = reached.where("not done").select(F.col("asin").alias("at"), F.col("least").alias("family"))
    families = materialize(reached.where("done").select("asin", F.col("at").alias("family")).unionByName(
        reached.where("not done").join(loops, "at").select("asin", "family")))
    return families.join(families.groupBy("family").agg(F.count("*").alias("members")), "family").select("asin", "family", "members")
