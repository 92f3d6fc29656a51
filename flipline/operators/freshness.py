"""Freshness ledger and work lists: what each stage should fetch next.

The ledger holds, per ASIN, the last time each stage ran (floored to the
second).  Work lists are plain filters and joins over it for an explicit
``as_of`` or run ``start``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flipline.functions.timefn import AS_OF, floor_second, newer_than, ntz, older_than
from flipline.operators.merge import left_join_skipping_null_keys

STAMP_COLUMNS = ("wm_data", "match_to_az", "az_comp_price", "az_lowest_offer", "az_fees")
FRESHNESS_COLUMNS = ("asin", *STAMP_COLUMNS)

#: Stage names of the work lists.
COMP_PRICE = "comp_price"
LOWEST_OFFER = "lowest_offer"
FEES = "fees"
SUPPLY = "supply"
MATCH = "match"

#: Request sizes of the remote calls, per stage.
BATCH_SIZES = {"lookup": 20, MATCH: 5, COMP_PRICE: 20, LOWEST_OFFER: 20, FEES: 4, SUPPLY: 10}


def _priced_due(products: DataFrame, freshness: DataFrame, catalog: DataFrame, stamp: str,
                as_of, source_days: int, price_hours: int) -> DataFrame:
    now = ntz(as_of)
    fresh = freshness.select("asin", stamp)
    src = catalog.select("wm_id", "fetched")
    joined = products.select("asin", "wm_id", "free_ship", "wm_instock") \
        .where((F.col("free_ship") == F.lit(True)) & (F.col("wm_instock") == F.lit(True))) \
        .join(fresh, "asin").join(src, "wm_id")
    due = newer_than(F.col("fetched"), now, f"{source_days} DAYS") & (
        F.col(stamp).isNull() | older_than(F.col(stamp), now, f"{price_hours} HOURS"))
    return joined.where(due).select("asin").distinct()


def competitive_prices_due(products: DataFrame, freshness: DataFrame, catalog: DataFrame,
                           as_of=AS_OF, source_days: int = 4, price_hours: int = 42) -> DataFrame:
    """Products whose buy-box price should be fetched: in stock, free shipping,
    source fetched under ``source_days`` ago, price never fetched or older than
    ``price_hours``.  Needs a freshness row."""
    return _priced_due(products, freshness, catalog, "az_comp_price", as_of, source_days, price_hours)


def offers_due(products: DataFrame, freshness: DataFrame, catalog: DataFrame,
               as_of=AS_OF, source_days: int = 4, price_hours: int = 42) -> DataFrame:
    """As :func:`competitive_prices_due`, on the lowest-offer stamp."""
    return _priced_due(products, freshness, catalog, "az_lowest_offer", as_of, source_days, price_hours)


def fees_due(products: DataFrame, freshness: DataFrame) -> DataFrame:
    """Products needing a fee estimate: some price known and both price stamps
    strictly later than the fee stamp (a null fee stamp is earlier than any)."""
    priced = products.where(F.coalesce("comp_price", "lowest_fba", "lowest_merch").isNotNull()).select("asin")
    fee = F.col("az_fees")

    def later(c):
        return F.col(c).isNotNull() & (fee.isNull() | (F.col(c) > fee))

    return priced.join(freshness, "asin").where(later("az_comp_price") & later("az_lowest_offer")).select("asin")


def _fees_after_start(fresh: DataFrame, start, fee_may_be_null: bool) -> DataFrame:
    s = ntz(start)
    prices_fresh = (F.col("az_comp_price") >= s) & (F.col("az_lowest_offer") >= s)
    fee_old = F.col("az_fees") < s
    if fee_may_be_null:
        fee_old = F.col("az_fees").isNull() | fee_old
    return fresh.where(prices_fresh & fee_old)


def shortlist_recheck_due(shortlist: DataFrame, freshness: DataFrame, start=AS_OF) -> DataFrame:
    """Three work lists for shortlisted ASINs relative to run ``start``: buy box
    and offers fetched before it, and fees when both prices were fetched at or
    after it and the fee before it.  Null stamps drop out."""
    s = ntz(start)
    f = shortlist.select("asin").join(freshness, "asin")
    comp = f.where(F.col("az_comp_price") < s).select(F.lit(COMP_PRICE).alias("stage"), "asin")
    offer = f.where(F.col("az_lowest_offer") < s).select(F.lit(LOWEST_OFFER).alias("stage"), "asin")
    fees = _fees_after_start(f, start, False).select(F.lit(FEES).alias("stage"), "asin")
    return comp.unionByName(offer).unionByName(fees)


def inventory_refresh_due(active: DataFrame, skus: DataFrame, freshness: DataFrame, start=AS_OF) -> DataFrame:
    """Inventory work lists: prices for every active ASIN, supply for every
    active SKU, and fees for any SKU whose prices were refreshed since ``start``
    and whose fee was not."""
    asins = active.where(F.col("asin").isNotNull()).select("asin").distinct()
    comp = asins.select(F.lit(COMP_PRICE).alias("stage"), F.col("asin").alias("key"))
    offer = asins.select(F.lit(LOWEST_OFFER).alias("stage"), F.col("asin").alias("key"))
    supply = active.select(F.lit(SUPPLY).alias("stage"), F.col("sku").alias("key"))
    fees = _fees_after_start(skus.select("sku", "asin").join(freshness, "asin"), start, False) \
        .select(F.lit(FEES).alias("stage"), F.col("sku").alias("key"))
    return comp.unionByName(offer).unionByName(supply).unionByName(fees)


def manual_items_due(ids: DataFrame, products: DataFrame, freshness: DataFrame, start) -> DataFrame:
    """Work lists for hand-added source items: prices when matched since
    ``start`` and not fetched since; fees once both prices are fresh and the
    fee is missing or older than ``start``."""
    s = ntz(start)
    chosen = products.select("asin", "wm_id").join(ids.select("wm_id"), "wm_id", "left_semi")
    f = chosen.join(freshness, "asin")
    matched = F.col("match_to_az") >= s

    def stale(c):
        return F.col(c).isNull() | (F.col(c) < s)

    comp = f.where(matched & stale("az_comp_price")).select(F.lit(COMP_PRICE).alias("stage"), "asin")
    offer = f.where(matched & stale("az_lowest_offer")).select(F.lit(LOWEST_OFFER).alias("stage"), "asin")
    fees = _fees_after_start(f, start, True).select(F.lit(FEES).alias("stage"), "asin")
    return comp.unionByName(offer).unionByName(fees).distinct()


def record_freshness(freshness: DataFrame, stamps: DataFrame) -> DataFrame:
    """Upsert stage stamps: per (asin, stage) the stamp with the greatest ``seq``
    wins, floored to the second, even when older than the stored one.

    ``stamps`` has ``asin, stage, stamp, seq`` with ``stage`` one of the ledger
    columns.  Stages without a new stamp keep their stored value.
    """
    stages = sorted(set(STAMP_COLUMNS))
    pivoted = stamps.groupBy("asin").agg(*[
        F.max_by(F.col("stamp"), F.when(F.col("stage") == st, F.col("seq"))).alias(f"__{st}") for st in stages])
    joined = freshness.select(*FRESHNESS_COLUMNS).join(pivoted, "asin", "full_outer")
    return joined.select("asin", *[
        F.coalesce(floor_second(F.col(f"__{st}")), F.col(st)).alias(st) for st in STAMP_COLUMNS])


def requested_stamps(responses: DataFrame, kind: str, stage: str) -> DataFrame:
    """A stamp for every id requested in replies of ``kind`` (failed calls too)."""
    return responses.where(F.col("kind") == kind).select(
        F.explode("request_ids").alias("asin"), F.lit(stage).alias("stage"),
        F.col("fetched_at").alias("stamp"), "seq")


def propagate_fetch_times(freshness: DataFrame, products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set ``wm_data`` to the source item's fetch time (floored to the second)
    for products whose source item was fetched."""
    src = catalog.where(F.col("fetched").isNotNull()).select(
        F.col("wm_id").alias("__src"), F.col("fetched").alias("__fetched"))
    linked = left_join_skipping_null_keys(products.select("asin", "wm_id"), src, F.col("wm_id"), "__src") \
        .where(F.col("__fetched").isNotNull()).select("asin", floor_second(F.col("__fetched")).alias("__wm"))
    joined = freshness.join(linked, "asin", "left")
    return joined.withColumn("wm_data", F.coalesce(F.col("__wm"), F.col("wm_data"))).select(*freshness.columns)


def fee_due_periods(stamps: DataFrame) -> DataFrame:
    """``asin``, ``due_at`` and ``done_at`` of each time that a fee estimate fell due.

    ``stamps`` has ``asin``, ``stage`` and ``stamp`` of buy-box, offer and fee calls, in any order and
    maybe repeated.  An estimate is due once both prices are later than it, or there is none yet;
    it is done with the next fee stamp (null if none has come).
    """
    kinds = (COMP_PRICE, LOWEST_OFFER, FEES)
    seconds = stamps.groupBy("asin", floor_second(F.col("stamp")).alias("at")).agg(
        *[F.max(F.when(F.col("stage") == kind, F.col("stage"))).isNotNull().alias(kind) for kind in kinds])
    in_order = Window.partitionBy("asin").orderBy("at")
    last = {kind: F.max(F.when(F.col(kind), F.col("at"))).over(in_order) for kind in kinds}
    later = F.least(last[COMP_PRICE], last[LOWEST_OFFER]) > last[FEES]
    both = last[COMP_PRICE].isNotNull() & last[LOWEST_OFFER].isNotNull()
    following = in_order.rowsBetween(1, Window.unboundedFollowing)
    rows = seconds.select("asin", "at", (both & F.coalesce(later, F.lit(True))).alias("due"),
                          F.min(F.when(F.col(FEES), F.col("at"))).over(following).alias("done_at"))
    rows = rows.withColumn("before", F.lag("due", 1, False).over(in_order))
    return rows.where(F.col("due") & ~F.col("before")).select("asin", F.col("at").alias("due_at"), "done_at")


def union_new_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """All ``left`` rows plus the ``right`` rows whose key is not on the left
    (null equals null).  Repeats within a side survive."""
    keys = left.select(F.col(key).alias("__k")).distinct()
    extra = right.join(keys, right[key].eqNullSafe(keys["__k"]), "left_anti")
    return left.unionByName(extra)


def batch_keys(keys: DataFrame, sizes: dict[str, int] = BATCH_SIZES, shards: int | None = None) -> DataFrame:
    """Group ``(stage, key)`` rows into request-sized batches.

    Keys are hashed into shards and numbered inside each (stage, shard), so no
    single task numbers a whole stage; at most one batch per stage and shard
    is short.  Batch ``b`` of shard ``s`` gets number ``b * shards + s``.
    """
    n = shards or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv])
    sharded = keys.withColumn("__shard", F.pmod(F.xxhash64("key"), F.lit(n)))
    w = Window.partitionBy("stage", "__shard").orderBy("key")
    numbered = sharded.withColumn("__rn", F.row_number().over(w))
    batch = F.floor((F.col("__rn") - 1) / F.element_at(size, F.col("stage"))) * n + F.col("__shard")
    return numbered.select("stage", "key", batch.cast("bigint").alias("batch"))
