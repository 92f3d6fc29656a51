"""Review views: the shortlist, its recheck, and the owned / en-route / in-stock views.

The rules of each view are stated here, with thresholds as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.functions.timefn import AS_OF, ntz
from flipline.operators import freshness as fr
from flipline.operators import inventory as inv
from flipline.operators import pricing as pr
from flipline.plans.discovery import fee_stamps, price_observations, price_stamps
from flipline.sources.tables import SnapshotStore, materialize

SHORTLIST_COLUMNS = ("asin", "wm_id", "az_name", "my_price", "wm_price", "fees_est", "net", "dept", "salesrank")


def shortlist(products: DataFrame, restricted_brands: DataFrame, manual: DataFrame,
              min_net: float = 0, max_ratio: float = 0.1) -> DataFrame:
    """In-stock, free-shipping products with net above ``min_net`` and a rank
    ratio at most ``max_ratio``, whose brand is not restricted (compared
    trimmed and lower-cased; a null brand passes) and that no one reviewed."""
    keep = ((F.col("wm_instock") == F.lit(True)) & (F.col("free_ship") == F.lit(True))
            & (F.col("net") > F.lit(min_net)) & F.col("salesrank").isNotNull()
            & (F.col("salesrank") <= F.lit(max_ratio)))
    brands = restricted_brands.select(F.lower(F.trim("brand")).alias("__brand")).distinct()
    chosen = products.where(keep).withColumn("__brand", F.lower(F.trim("az_brand")))
    chosen = chosen.join(brands, "__brand", "left_anti")
    chosen = chosen.join(manual.select("asin"), "asin", "left_anti")
    return chosen.select(*SHORTLIST_COLUMNS)


def shortlist_view(store: SnapshotStore, products: DataFrame, restricted_brands: DataFrame,
                   manual: DataFrame, **thresholds) -> DataFrame:
    """Overwrite the shortlist snapshot."""
    return store.write("shortlist", shortlist(products, restricted_brands, manual, **thresholds))


def recheck_shortlist(store: SnapshotStore, responses: DataFrame, fee_results: DataFrame, fee_landings: DataFrame,
                      catalog: DataFrame, products: DataFrame, freshness: DataFrame, departments: DataFrame,
                      restricted_brands: DataFrame, manual: DataFrame, start=AS_OF) -> DataFrame:
    """Refresh source attributes, rank and net; build the shortlist; apply the
    observations that landed since ``start`` to the shortlisted ASINs; rebuild.

    A fee reply landed when ``fee_landings`` says so, and doesn't count if it
    isn't there.  A fresh reading that drops
    an ASIN's net to zero or below takes it off the list.
    """
    synced = materialize(pr.with_net(pr.sales_rank_ratio(pr.sync_source_attributes(products, catalog), departments)))
    listed = materialize(shortlist(synced, restricted_brands, manual).select("asin").distinct())
    recent = responses.where(F.col("fetched_at") >= ntz(start))
    recent_fees = fee_results.join(fee_landings.where(F.col("fetched_at") >= ntz(start)), "seq")
    obs = price_observations(recent, recent_fees).join(listed, "asin", "left_semi")
    # Only listed ASINs are rechecked; the others keep the values that kept them off the list.
    candidates = synced.join(listed, "asin", "left_semi")
    rechecked = pr.with_net(pr.with_my_price(pr.apply_observations(candidates, obs)))
    stamps = price_stamps(recent).unionByName(fee_stamps(recent_fees)).join(listed, "asin", "left_semi")
    store.write("freshness", fr.record_freshness(freshness, stamps))
    return store.write("shortlist", shortlist(rechecked, restricted_brands, manual))


def inventory_views(store: SnapshotStore, skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """Owned (active SKUs with their stock), en-route and in-stock (purchase lots
    with a positive balance term) views, each written as its own snapshot."""
    owned = skus.where(~F.col("discontinue").eqNullSafe(True)).select(
        F.lit("owned").alias("view"), F.col("sku").alias("id"), "asin", F.col("stock").cast("bigint").alias("qty"))
    en_route = purchases.where(inv.enroute_term() > 0).select(
        F.lit("en_route").alias("view"), F.col("purchase_id").alias("id"), "asin",
        inv.enroute_term().cast("bigint").alias("qty"))
    in_stock = purchases.where(inv.stock_term() > 0).select(
        F.lit("in_stock").alias("view"), F.col("purchase_id").alias("id"), "asin",
        inv.stock_term().cast("bigint").alias("qty"))
    views = [store.write(f"view_{name}", df) for name, df in
             (("owned", owned), ("en_route", en_route), ("in_stock", in_stock))]
    return views[0].unionByName(views[1]).unionByName(views[2])
