"""Inventory runs: recording purchase batches and refreshing owned SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.functions.timefn import AS_OF
from flipline.operators import demand
from flipline.operators import freshness as fr
from flipline.operators import inventory as inv
from flipline.operators import pricing as pr
from flipline.operators.drafts import complete_sparse_rows
from flipline.operators.merge import left_join_skipping_null_keys, update_only
from flipline.plans.discovery import fee_stamps, newest_supply, price_observations, price_stamps
from flipline.sources import responses as rs
from flipline.sources.tables import SnapshotStore, materialize
from flipline.streaming.state import BatchTable


class DuplicatePurchaseError(ValueError):
    """A purchase batch repeats a purchase id or reuses a stored one."""


def batch_conflicts(stored: DataFrame, batch: DataFrame) -> int:
    """Number of batch purchase ids that repeat in the batch or are already stored."""
    repeats = batch.groupBy("purchase_id").count().where(F.col("count") > 1).select("purchase_id")
    clashes = batch.select("purchase_id").join(stored.select("purchase_id"), "purchase_id", "left_semi")
    return repeats.unionByName(clashes).count()


def record_purchases(store: SnapshotStore, stored: DataFrame, batch: DataFrame, skus: DataFrame,
                     reject: bool = False) -> DataFrame:
    """Append a purchase batch, then seed SKUs and recompute balances.

    A batch with a repeated or already stored purchase id changes nothing; with
    ``reject=True`` it raises instead.  Returns the SKU table.
    """
    if batch_conflicts(stored, batch) > 0:
        if reject:
            raise DuplicatePurchaseError("purchase batch repeats a purchase id")
        return skus
    return append_purchases(store, stored, batch, skus)[1]


def append_purchases(store: SnapshotStore, stored: DataFrame, batch: DataFrame, skus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write purchases with ``batch`` added, and SKUs with new ones and balances; returns both."""
    purchases = store.write("purchases", stored.unionByName(batch, allowMissingColumns=True))
    return purchases, store.write("skus", inv.inventory_balances(inv.seed_skus(skus, purchases), purchases))


def record_buying_sheet(store: SnapshotStore, drafts: DataFrame, products: DataFrame, skus: DataFrame,
                        purchases: DataFrame) -> DataFrame:
    """Complete the buying sheet's rows, give them the SKUs their ASINs already have, and record them as purchases.

    If any purchase id is stored already or comes twice, nothing is recorded.
    Returns the completed rows, each with its SKU's en-route balance afterwards.
    """
    lots = materialize(inv.reuse_shortest_sku(complete_sparse_rows(drafts, products, skus, row_id="purchase_id"), skus))
    if batch_conflicts(purchases, lots) == 0:
        batch = lots.select(*[c for c in lots.columns if c in purchases.columns])
        purchases, _ = append_purchases(store, purchases, batch, skus)
    balances = inv.lot_balances(purchases).select(F.col("sku").alias("__sku"), "enroute")
    return left_join_skipping_null_keys(lots, balances, F.col("sku"), "__sku").select(*lots.columns, "enroute")


def sku_performance(store: SnapshotStore, skus: DataFrame, products: DataFrame, responses: DataFrame, as_of=AS_OF) -> DataFrame:
    """Profit per unit, units sold in the last 30 days and number of competing offers of every SKU, written to the SKU table."""
    profit = pr.with_net(products).select(F.col("asin").alias("__asin"), F.col("net").alias("unit_profit"))
    rivals = pr.competing_offers(rs.ingest_offers(responses)).withColumnRenamed("asin", "__asin")
    sold = inv.units_sold(rs.supply_readings(responses), as_of).withColumnRenamed("sku", "__sku")
    known = left_join_skipping_null_keys(skus, profit.join(rivals, "__asin", "full_outer"), F.col("asin"), "__asin").drop("__asin")
    return store.write("skus", known.join(sold, F.col("sku") == F.col("__sku"), "left").drop("__sku"))


def restock_list(store: SnapshotStore, skus: DataFrame, purchases: DataFrame, responses: DataFrame, products: DataFrame,
                 catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """How many units of each SKU still sold to buy again, by current balances, supply, prices and sales; also written."""
    owned = skus.join(inv.active_skus(skus).select("sku").distinct(), "sku", "left_semi")
    current = update_only(inv.inventory_balances(owned, purchases), newest_supply(responses), ["sku"], ["available", "processing"])
    sold = inv.units_sold(rs.supply_readings(responses), as_of)
    return store.write("restock_list", demand.restock_list(current.drop("monthly_sales", "unit_profit"), sold, pr.sync_source_attributes(products, catalog)))


def sales_estimate(store: SnapshotStore, skus: DataFrame, responses: DataFrame, products: DataFrame, departments: DataFrame,
                   as_of=AS_OF) -> DataFrame:
    """Expected monthly sales and profit of every product; the curve learned for it is kept as ``sales_curve``."""
    ranked = materialize(pr.sales_rank_ratio(products, departments).select("asin", "salesrank", "my_price", "wm_price", "fees_est"))
    sold = inv.units_sold(rs.supply_readings(responses), as_of)
    curve = store.write("sales_curve", demand.sales_curve(skus.select("sku", "asin"), sold, ranked))
    return demand.sales_estimate(ranked, curve)


def refresh_inventory(store: SnapshotStore, purchases: DataFrame, skus: DataFrame, responses: DataFrame,
                      fee_results: DataFrame, catalog: DataFrame, products: DataFrame, freshness: DataFrame,
                      departments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Seed SKUs and recompute balances, then refresh the products and supply
    of active SKUs.  Returns each SKU with its balances and its product's net."""
    seeded = materialize(inv.inventory_balances(inv.seed_skus(skus, purchases), purchases))
    active = inv.active_skus(seeded)
    active_asins = active.where(F.col("asin").isNotNull()).select("asin").distinct()
    obs = price_observations(responses, fee_results).join(active_asins, "asin", "left_semi")
    owned = products.join(active_asins, "asin", "left_semi")
    others = products.join(active_asins, "asin", "left_anti")
    refreshed = pr.apply_observations(pr.sync_source_attributes(owned, catalog), obs)
    refreshed = pr.with_net(pr.sales_rank_ratio(refreshed, departments))
    new_products = refreshed.select(*products.columns).unionByName(others)
    new_products = store.write("products", new_products)
    supply = newest_supply(responses).join(active.select("sku"), "sku", "left_semi")
    new_skus = store.write("skus", update_only(seeded, supply, ["sku"], ["available", "processing"]))
    stamps = price_stamps(responses).unionByName(fee_stamps(fee_results, as_of)).join(active_asins, "asin", "left_semi")
    store.write("freshness", fr.record_freshness(freshness, stamps))
    nets = new_products.select(F.col("asin").alias("__asin"), "net")
    return left_join_skipping_null_keys(new_skus, nets, F.col("asin"), "__asin").select(
        "sku", "asin", "enroute", "stock", "available", "processing", "net")


def apply_packing_once(store: SnapshotStore, purchases: DataFrame, skus: DataFrame,
                       edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Continue purchases and SKUs with the packing edits made since they were last written; returns both.

    Packed quantities are added, so a repeated edit would count twice.  Versions
    are named by the greatest ``edit_id`` they hold, and only later edits apply.
    """
    owned = BatchTable(store.spark, f"{store.root}/packing_skus")
    last = owned.last()
    packing = edits.where(F.col("sheet") == "packing")
    if last is not None:
        packing = packing.where(F.col("edit_id") > last)
    batch = packing.agg(F.max("edit_id")).first()[0]
    batch = -1 if batch is None else int(batch)
    bought = BatchTable(store.spark, f"{store.root}/packing_purchases")
    if last is not None and batch <= last:
        return bought.latest(), owned.latest()
    new_purchases, new_skus = inv.apply_packing(bought.latest(purchases), owned.latest(skus), packing)
    return bought.write(batch, new_purchases, known_new=True), owned.write(batch, new_skus, known_new=True)
