"""Upkeep of duplicate-UPC flags: what each reply changes, without flagging the catalog anew.

A flag can change only where an item moves to another UPC, and where a UPC's number
of holders crosses between one and two.  At such a crossing a single other item is
concerned: the one that was, or is now, alone.  The exclusive or of the holders' ids
names it, so no join of a UPC's items with each other is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flipline.operators.merge import OVERWRITE, latest_per_key, merge


def item_moves(holders: DataFrame, items: DataFrame) -> DataFrame:
    """Each reply (``seq``) that gives an item (``wm_id``) a UPC other than the one ``held`` before; ``upc`` is the new one."""
    known = holders.join(items.select("wm_id").distinct(), "wm_id", "left_semi").select(
        F.lit(None).cast("bigint").alias("seq"), "wm_id", "upc")
    in_order = Window.partitionBy("wm_id").orderBy(F.col("seq").asc_nulls_first())
    held = items.select("seq", "wm_id", "upc").unionByName(known).withColumn("held", F.lag("upc").over(in_order))
    return held.where(F.col("seq").isNotNull() & ~F.col("upc").eqNullSafe(F.col("held")))


def flag_changes(holders: DataFrame, items: DataFrame) -> DataFrame:
    """``seq``, ``wm_id``, ``upc`` and ``dup`` after each reply that changes an item's flag.

    ``holders`` is the state before all replies: ``wm_id``, ``upc``, ``dup``.  ``items`` has one row
    for each ``seq`` and ``wm_id`` with the ``upc`` it gives.  New items had no flag.
    """
    moves = item_moves(holders, items)
    steps = moves.select("seq", "wm_id", F.inline(F.array(
        F.struct(F.col("held").alias("upc"), F.lit(-1).alias("step")), F.struct(F.col("upc").alias("upc"), F.lit(1).alias("step")))))
    steps = steps.where(F.col("upc").isNotNull())
    # Holders before the first reply, then all steps of a reply as one.
    start = holders.join(steps.select("upc").distinct(), "upc", "left_semi").select(
        F.lit(None).cast("bigint").alias("seq"), "wm_id", "upc", F.lit(1).alias("step"))
    sums = steps.unionByName(start).groupBy("upc", "seq").agg(F.sum("step").alias("step"), F.bit_xor("wm_id").alias("ids"))
    in_order = Window.partitionBy("upc").orderBy(F.col("seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.select("upc", "seq", F.sum("step").over(so_far).alias("n"), F.bit_xor("ids").over(so_far).alias("ids"))
    sums = sums.select("*", F.lag("n", 1, 0).over(in_order).alias("n_before"), F.lag("ids").over(in_order).alias("ids_before")).where("seq is not null")
    crossed = sums.where("(n_before = 1 and n > 1) or (n_before > 1 and n = 1)").select(
        "seq", F.when(F.col("n") > 1, F.col("ids_before")).otherwise(F.col("ids")).alias("wm_id"), "upc", (F.col("n") > 1).alias("dup"), F.lit(0).alias("own"))
    moved = moves.select("seq", "wm_id", "upc").join(sums.select("seq", "upc", "n"), ["seq", "upc"], "left").select(
        "seq", "wm_id", "upc", F.coalesce(F.col("n") > 1, F.lit(False)).alias("dup"), F.lit(1).alias("own"))
    # An item that moved in the same reply is judged by where it went.
    after = latest_per_key(moved.unionByName(crossed), ["seq", "wm_id"], ["own"], ["upc", "dup"])
    flags = holders.join(after.select("wm_id").distinct(), "wm_id", "left_semi").select(F.lit(None).cast("bigint").alias("seq"), "wm_id", "upc", "dup")
    per_item = Window.partitionBy("wm_id").orderBy(F.col("seq").asc_nulls_first())
    changed = after.unionByName(flags).withColumn("before", F.lag("dup", 1, False).over(per_item))
    return changed.where(F.col("seq").isNotNull() & (F.col("dup") != F.col("before"))).select("seq", "wm_id", "upc", "dup")


def new_holders(holders: DataFrame, items: DataFrame, changes: DataFrame) -> DataFrame:
    """The state after all replies: newest UPC and flag of every item."""
    upcs = latest_per_key(items, ["wm_id"], ["seq"], ["upc"])
    flags = latest_per_key(changes, ["wm_id"], ["seq"], ["dup"])
    moved = merge(holders, upcs, ["wm_id"], {"upc": OVERWRITE})
    return merge(moved, flags, ["wm_id"], {"dup": OVERWRITE}).withColumn("dup", F.coalesce("dup", F.lit(False)))
