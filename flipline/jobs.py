"""Job entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored-state tables and the landed
``responses`` and ``fee_results`` as ``<name>.parquet``.  Jobs that change
state write their snapshots under the session's state folder (see
:mod:`flipline.session`) and return the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipline.functions import money as m
from flipline.functions.timefn import AS_OF
from flipline.operators import catalog as cat
from flipline.operators import freshness as fr
from flipline.operators import inventory as inv
from flipline.operators import matching as mt
from flipline.operators import pricing as pr
from flipline.operators import taxonomy as tx
from flipline.operators import usage as us
from flipline.operators import titles
from flipline.operators.families import variation_families as variation_families_of
from flipline.plans import crawl, discovery, hourly, review, stock, workbook
from flipline.session import state_dir
from flipline.sources import responses as rs
from flipline.sources import sheets
from flipline.sources.tables import SnapshotStore, Tables, materialize
from flipline.streaming import jobs as streams

#: Run start of the manual onboarding work lists: a week before ``as_of``.
MANUAL_START = AS_OF - dt.timedelta(days=7)
#: Run start of a shortlist recheck that sees fresh replies: a month before ``as_of``.
RECHECK_START = AS_OF - dt.timedelta(days=31)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str) -> SnapshotStore:
    """Snapshots and batch ledgers of one dataset, kept apart from other datasets'."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return SnapshotStore(spark, root=f"{state_dir(spark)}/{tag}")


# --- ingest -----------------------------------------------------------------

def ingest_search_json(spark, tables_dir):
    """Item rows of JSON category and keyword search pages; items need an id and a 1-12 digit string UPC."""
    return rs.ingest_search_json(_t(spark, tables_dir).responses)


def ingest_search_xml(spark, tables_dir):
    """Item rows of XML search pages; only a valid UPC is required."""
    return rs.ingest_search_xml(_t(spark, tables_dir).responses)


def ingest_lookup(spark, tables_dir):
    """Item rows of by-id lookups, UPC kept as sent; error replies give nothing."""
    return rs.ingest_lookup(_t(spark, tables_dir).responses)


def classify_responses(spark, tables_dir):
    """Each source-retailer reply's result total or error code."""
    return rs.classify_responses(_t(spark, tables_dir).responses)


def quarantine_errors(spark, tables_dir):
    """Newest failed payload per error code and format, written as samples for inspection."""
    store = _store(spark, tables_dir)
    samples = rs.quarantine_errors(rs.reply_outcomes(_t(spark, tables_dir).responses))
    return store.write("quarantine", samples).select("code", "fmt", "seq", "payload")


def flatten_taxonomy(spark, tables_dir):
    """Third-level categories of the newest category tree."""
    return rs.flatten_taxonomy(_t(spark, tables_dir).responses)


def ingest_matches(spark, tables_dir):
    """One row per (requested id, product) of match replies, with rank slots."""
    return rs.ingest_matches(_t(spark, tables_dir).responses)


def ingest_competitive_prices(spark, tables_dir):
    """Per reply and ASIN: last New buy-box price, trade-in value and rank slots."""
    return rs.ingest_competitive_prices(_t(spark, tables_dir).responses)


def ingest_offers(spark, tables_dir):
    """One row per lowest offer (channel, landed price); ASINs without offers kept."""
    return rs.ingest_offers(_t(spark, tables_dir).responses)


def ingest_fee_estimates(spark, tables_dir):
    """Fee replies as observations: echoed price and total fee, -1.00 on an item error."""
    return pr.fee_estimates(_t(spark, tables_dir).fee_results).select("seq", "asin", "my_price", "fees_est")


def ingest_supply(spark, tables_dir):
    """Per SKU supply member: available and processing units."""
    return rs.ingest_supply(_t(spark, tables_dir).responses)


def ingest_report_metadata(spark, tables_dir):
    """Report requests and reports, newest entry per request id."""
    return rs.ingest_report_metadata(_t(spark, tables_dir).responses)


def read_tsv_report(spark, tables_dir):
    """Rows of tab-separated inventory report bodies, typed by column."""
    return rs.read_tsv_report(_t(spark, tables_dir).responses)


def resolve_reports(spark, tables_dir):
    """Each report request with the id of its downloadable report."""
    meta = rs.ingest_report_metadata(_t(spark, tables_dir).responses)
    req = meta.where(F.col("side") == "request").select("request_id", F.col("status").alias("q_status"),
                                                         "generated_report_id")
    rep = meta.where(F.col("side") == "report").select("request_id", F.col("report_id").alias("r_report_id"),
                                                        F.col("status").alias("r_status"))
    both = req.join(rep, "request_id", "full_outer")
    status = F.coalesce(F.col("r_status"), F.col("q_status"))
    report_id = F.when(status == "_DONE_", F.col("generated_report_id")).otherwise(F.col("r_report_id"))
    return both.select("request_id", status.alias("status"), report_id.alias("report_id"))


def rank_slots(spark, tables_dir):
    """First four sales ranks of every matched product and pricing result."""
    responses = _t(spark, tables_dir).responses
    matches = rs.match_products(responses).select(
        "seq", F.lit("match_xml").alias("kind"), "result_pos", "product_pos",
        *rs.rank_slot_columns(F.col("p.SalesRankings.SalesRank"))).dropDuplicates(["seq", "result_pos", "product_pos"])
    prices = rs.price_rank_slots(responses).withColumn("kind", F.lit("price_xml"))
    return matches.unionByName(prices).select("seq", "kind", "result_pos", "product_pos", *rs.RANK_SLOT_NAMES)


def candidate_features(spark, tables_dir):
    """Attributes, variation family and ranks of products from ambiguous matches."""
    return rs.candidate_products(_t(spark, tables_dir).responses).select(
        "seq", "result_pos", "product_pos", "asin", "title", "model", "part_number", "item_part_number", "brand",
        "manufacturer", "label", "publisher", "package_quantity", "number_of_items", "var_parent", "children",
        "salesrank1", "catid1")


# --- catalog ----------------------------------------------------------------

def clean_upcs(spark, tables_dir):
    """Catalog UPCs that are 1-12 ASCII digits, padded to 12."""
    return cat.clean_upcs(_t(spark, tables_dir).source_catalog)


def purge_bad_upcs(spark, tables_dir):
    """The catalog without rows whose UPC is present but not all digits."""
    return cat.purge_bad_upcs(_t(spark, tables_dir).source_catalog).select("wm_id", "upc")


def mark_duplicate_upcs(spark, tables_dir):
    """Duplicate flag of every catalog row whose UPC another row shares."""
    return cat.mark_duplicate_upcs(_t(spark, tables_dir).source_catalog).select("wm_id", "upc", "dup")


def select_items(spark, tables_dir):
    """Item-selection columns of the catalog items that lookups asked for."""
    t = _t(spark, tables_dir)
    return cat.select_items(t.source_catalog, cat.requested_wm_ids(t.responses, "lookup_json"))


def stalest_items(spark, tables_dir, n: int = 1000):
    """The n items fetched longest ago, never-fetched last."""
    return cat.stalest_items(_t(spark, tables_dir).source_catalog, n)


def items_due_for_match(spark, tables_dir, as_of=AS_OF):
    """Catalog items to match next."""
    return cat.items_due_for_match(_t(spark, tables_dir).source_catalog, as_of)


def reconcile_ids(spark, tables_dir):
    """Ids a lookup asked for but did not get, and got but did not ask for."""
    responses = _t(spark, tables_dir).responses
    return cat.reconcile_ids(responses, rs.ingest_lookup(responses))


def upsert_catalog(spark, tables_dir):
    """The catalog after upserting all ingested items."""
    t = _t(spark, tables_dir)
    items = cat.catalog_items(t.responses, lookups=True)
    return cat.upsert_catalog(t.source_catalog, items, t.taxonomy).select(
        "wm_id", "fetched", "name", "price", "upc", "brand", "in_stock", "path", "dup", "last_matched")


def stamp_match_attempts(spark, tables_dir):
    """The catalog's last match attempt stamps after the landed match requests."""
    t = _t(spark, tables_dir)
    return cat.stamp_match_attempts(t.source_catalog, t.responses).select("wm_id", "last_matched")


def crawl_catalog(spark, tables_dir, as_of=AS_OF):
    """The crawl job: classify pages, update crawl status and usage, upsert and flag the catalog."""
    t = _t(spark, tables_dir)
    return crawl.crawl_catalog(_store(spark, tables_dir), t.responses, t.source_catalog, t.taxonomy, as_of)


# --- taxonomy ---------------------------------------------------------------

def categories_due(spark, tables_dir, as_of=AS_OF):
    """Leaf categories to crawl next, numbered in crawl order."""
    return tx.categories_due(_t(spark, tables_dir).taxonomy, as_of)


def crawl_plan(spark, tables_dir, as_of=AS_OF):
    """Due categories that today's crawl gets through within the daily call budget; their page requests are written."""
    t = _t(spark, tables_dir)
    used = us.usage_last_day(us.usage_buckets(us.source_calls(t.responses)), as_of).first()["used"]
    store = _store(spark, tables_dir)
    plan = store.write("crawl_plan", tx.crawl_plan(t.taxonomy, used, as_of))
    store.write("crawl_pages", tx.planned_pages(plan))
    return plan.select("full_id", "ord", "calls", "used_before")


def crawl_status(spark, tables_dir, as_of=AS_OF):
    """Crawl status, calls and total per taxonomy leaf."""
    t = _t(spark, tables_dir)
    status = tx.crawl_status(materialize(rs.classified_replies(t.responses)), t.taxonomy, as_of)
    return status.select("full_id", "success", "calls", "last_searched", "num_items")


def page_requests(spark, tables_dir):
    """Page start offsets to request per category or keyword."""
    return tx.page_requests(rs.classified_replies(_t(spark, tables_dir).responses))


def sync_taxonomy(spark, tables_dir, as_of=AS_OF):
    """Snapshot id, birth date and active flag of leaves after loading the newest tree."""
    t = _t(spark, tables_dir)
    snap = crawl.newest_tree_id(t.responses)
    synced = tx.sync_taxonomy(t.taxonomy, rs.flatten_taxonomy(t.responses), snap, as_of)
    return synced.select("full_id", "update_uuid", "birthdate", "active")


def refresh_taxonomy(spark, tables_dir, as_of=AS_OF):
    """The taxonomy after loading the newest tree; also keeps the first-seen copy."""
    t = _t(spark, tables_dir)
    return crawl.refresh_taxonomy(_store(spark, tables_dir), t.responses, t.taxonomy, as_of=as_of)


def sync_static_taxonomy(spark, tables_dir):
    """The first-seen copy of each leaf after merging the taxonomy."""
    taxonomy = _t(spark, tables_dir).taxonomy
    static = taxonomy.where(F.col("birthdate") < F.lit("2024-01-01").cast("date")).select(*tx.LEAF_COLUMNS, "active")
    return tx.sync_static_taxonomy(static, taxonomy).select("full_id", "dept_name", "subcat_name", "active")


# --- matching ---------------------------------------------------------------

def _upc_pairs(t: Tables) -> DataFrame:
    return mt.match_by_upc(rs.ingest_matches(t.responses), t.source_catalog, t.responses)


def match_by_upc(spark, tables_dir):
    """UPC match results with the requested source item carrying that UPC."""
    return _upc_pairs(_t(spark, tables_dir)).select(
        "seq", "result_pos", "product_pos", "asin", "upc", "wm_id", "wm_name", "wm_price")


def match_by_asin(spark, tables_dir):
    """ASIN match results with the source item linked through stored listings."""
    t = _t(spark, tables_dir)
    return mt.match_by_asin(rs.ingest_matches(t.responses), t.listings, t.source_catalog).select(
        "seq", "result_pos", "product_pos", "asin", "wm_id", "wm_name", "wm_price")


def route_matches(spark, tables_dir):
    """Each UPC match row routed to products (one product) or candidates (several)."""
    return mt.route_matches(_upc_pairs(_t(spark, tables_dir))).select(
        "seq", "result_pos", "product_pos", "asin", "wm_id", "route")


def variation_families(spark, tables_dir):
    """The family each listing belongs to through its variation parents, with the family's size."""
    return variation_families_of(_t(spark, tables_dir).listings)


def link_candidates(spark, tables_dir):
    """For each ambiguous candidate in the match replies the probability that it is the source item; also written."""
    t = _t(spark, tables_dir)
    return discovery.link_candidates(_store(spark, tables_dir), t.responses, t.source_catalog)


def upsert_products(spark, tables_dir):
    """Products after upserting the unique UPC matches."""
    t = _t(spark, tables_dir)
    unique = mt.route_matches(_upc_pairs(t)).where(F.col("route") == "unique")
    return mt.upsert_products(t.listings, unique).select(
        "asin", "az_name", "az_brand", "wm_id", "wm_name", "upc", "wm_price", "wm_instock", "free_ship",
        "var_parent", "salesrank1", "catid1")


def upsert_candidates(spark, tables_dir):
    """Candidates from ambiguous UPC matches."""
    ambiguous = mt.route_matches(_upc_pairs(_t(spark, tables_dir))).where(F.col("route") == "ambiguous")
    return mt.upsert_candidates(None, ambiguous).select("unique_id", "upc", "wm_id", "asin", "seq")


def resolve_candidates(spark, tables_dir):
    """The best-fitting listing of each source item whose match was ambiguous."""
    ambiguous = mt.route_matches(_upc_pairs(_t(spark, tables_dir))).where(F.col("route") == "ambiguous")
    return mt.resolve_candidates(ambiguous)


def match_by_title(spark, tables_dir):
    """Listings for source items without a usable UPC, by the words of their names."""
    t = _t(spark, tables_dir)
    return titles.match_by_title(t.source_catalog, t.listings)


def match_listings(spark, tables_dir):
    """The match stage: products after routing UPC and ASIN matches; writes candidates and stamps."""
    t = _t(spark, tables_dir)
    products = discovery.match_listings(_store(spark, tables_dir), t.responses, t.source_catalog, t.listings,
                                        t.freshness)
    return products.select("asin", "az_name", "az_brand", "wm_id", "wm_price", "upc", "var_parent",
                           "salesrank1", "catid1")


def pack_sizes(spark, tables_dir):
    """Multipack quantities found in source and marketplace titles."""
    t = _t(spark, tables_dir)
    listings = t.listings.select(
        "asin", "wm_id", "wm_name", F.col("az_name").alias("title"),
        mt.pack_size(F.col("wm_name")).alias("wm_pack"), mt.pack_size(F.col("az_name")).alias("az_pack"),
        F.col("wm_name").isNull().alias("wm_name_missing"), F.col("az_name").isNull().alias("az_title_missing"))
    return listings.select("asin", "wm_id", "wm_pack", "az_pack", "wm_name_missing", "az_title_missing")


def rekey_asin(spark, tables_dir):
    """Rows of each table that move when orphaned child ASINs move to their parent."""
    t = _t(spark, tables_dir)
    return inv.rekey_asin(t.listings, t.freshness, t.manual_review, t.purchases, t.skus)


# --- pricing ----------------------------------------------------------------

def lowest_offers(spark, tables_dir):
    """Lowest marketplace-fulfilled and merchant-fulfilled price per reply and ASIN."""
    return pr.lowest_offers(rs.ingest_offers(_t(spark, tables_dir).responses))


def my_price(spark, tables_dir):
    """Selling price of every listing."""
    return pr.with_my_price(_t(spark, tables_dir).listings).select("asin", "my_price")


def net_profit(spark, tables_dir):
    """Net profit of every listing."""
    return pr.with_net(_t(spark, tables_dir).listings).select("asin", "net")


def fee_requests(spark, tables_dir):
    """(ASIN, price) fee requests for listings due a fee estimate."""
    t = _t(spark, tables_dir)
    due = fr.fees_due(t.listings, t.freshness)
    return pr.fee_requests(t.listings.join(due, "asin", "left_semi"))


def sync_source_attributes(spark, tables_dir):
    """Source price and stock and shipping flags copied onto listings."""
    t = _t(spark, tables_dir)
    return pr.sync_source_attributes(t.listings, t.source_catalog).select(
        "asin", "wm_price", "wm_instock", "free_ship")


def sales_rank_ratio(spark, tables_dir):
    """Department and rank ratio of every listing."""
    t = _t(spark, tables_dir)
    return pr.sales_rank_ratio(t.listings, t.departments).select("asin", "dept", "salesrank")


def apply_observations(spark, tables_dir):
    """Listings after the newest price, offer and fee observations."""
    t = _t(spark, tables_dir)
    obs = discovery.price_observations(t.responses, t.fee_results)
    return pr.apply_observations(t.listings, obs).select(
        "asin", "comp_price", "trade_in", "lowest_fba", "lowest_merch", "my_price", "fees_est",
        "salesrank1", "catid1")


def score_opportunities(spark, tables_dir, as_of=AS_OF):
    """The discovery run: scored products after matching, observations, price, net and rank."""
    t = _t(spark, tables_dir)
    products = discovery.score_opportunities(_store(spark, tables_dir), t.responses, t.fee_results, t.source_catalog,
                                             t.listings, t.freshness, t.departments, as_of)
    return products.select("asin", "wm_id", "wm_price", "comp_price", "lowest_fba", "lowest_merch", "my_price",
                           "fees_est", "net", "dept", "salesrank")


def hourly_discovery(spark, tables_dir):
    """Listings that became or stopped being profitable, by the hour of the run that found it."""
    t = _t(spark, tables_dir)
    return hourly.hourly_discovery(_store(spark, tables_dir), t.responses, t.fee_results, t.fee_landings, t.source_catalog,
                                   t.listings, t.departments)


def refresh_prices(spark, tables_dir):
    """The price stage: listings after the newest buy-box and offer replies."""
    t = _t(spark, tables_dir)
    products = discovery.refresh_prices(_store(spark, tables_dir), t.responses, t.listings, t.freshness)
    return products.select("asin", "comp_price", "trade_in", "lowest_fba", "lowest_merch", "my_price")


def refresh_fees(spark, tables_dir, as_of=AS_OF):
    """The fee stage: listings after the newest fee estimates, with net profit."""
    t = _t(spark, tables_dir)
    products = discovery.refresh_fees(_store(spark, tables_dir), t.fee_results, t.listings, t.freshness, as_of)
    return products.select("asin", "my_price", "fees_est", "net")


def refresh_supply(spark, tables_dir):
    """The supply stage: SKUs after the newest fulfilment supply."""
    t = _t(spark, tables_dir)
    return discovery.refresh_supply(_store(spark, tables_dir), t.responses, t.skus).select("sku", "available", "processing")


def onboard_items(spark, tables_dir):
    """Hand-picked items looked up, matched, priced and scored."""
    t = _t(spark, tables_dir)
    products = discovery.onboard_items(_store(spark, tables_dir), t.responses, t.fee_results, t.source_catalog,
                                       t.listings, t.freshness, t.departments, t.taxonomy)
    return products.select("asin", "wm_id", "my_price", "fees_est", "net", "dept", "salesrank")


# --- freshness and work lists -------------------------------------------------

def competitive_prices_due(spark, tables_dir, as_of=AS_OF):
    """Listings whose buy-box price should be fetched."""
    t = _t(spark, tables_dir)
    return fr.competitive_prices_due(t.listings, t.freshness, t.source_catalog, as_of)


def offers_due(spark, tables_dir, as_of=AS_OF):
    """Listings whose lowest offers should be fetched."""
    t = _t(spark, tables_dir)
    return fr.offers_due(t.listings, t.freshness, t.source_catalog, as_of)


def fees_due(spark, tables_dir):
    """Listings needing a fee estimate."""
    t = _t(spark, tables_dir)
    return fr.fees_due(t.listings, t.freshness)


def shortlist_recheck_due(spark, tables_dir, start=AS_OF):
    """Work lists to recheck the shortlist relative to a run start."""
    t = _t(spark, tables_dir)
    chosen = review.shortlist(t.listings, t.restricted_brands, t.manual_review)
    return fr.shortlist_recheck_due(chosen, t.freshness, start)


def inventory_refresh_due(spark, tables_dir, start=AS_OF):
    """Work lists of the inventory run."""
    t = _t(spark, tables_dir)
    return fr.inventory_refresh_due(inv.active_skus(t.skus), t.skus, t.freshness, start)


def manual_items_due(spark, tables_dir, start=MANUAL_START):
    """Work lists for hand-added source items."""
    t = _t(spark, tables_dir)
    return fr.manual_items_due(cat.requested_wm_ids(t.responses, "lookup_json"), t.listings, t.freshness, start)


def propagate_fetch_times(spark, tables_dir):
    """Freshness after copying source fetch times onto listings."""
    t = _t(spark, tables_dir)
    return fr.propagate_fetch_times(t.freshness, t.listings, t.source_catalog).select("asin", "wm_data")


def record_freshness(spark, tables_dir):
    """Freshness after stamping every ASIN asked for by price and offer calls."""
    t = _t(spark, tables_dir)
    return fr.record_freshness(t.freshness, discovery.price_stamps(t.responses)).select(
        "asin", "az_comp_price", "az_lowest_offer", "wm_data", "match_to_az", "az_fees")


def union_new_keys(spark, tables_dir):
    """Listing fee rows plus fee replies for ASINs no listing has."""
    t = _t(spark, tables_dir)
    left = t.listings.select(F.lit("L").alias("side"), "asin", "fees_est", F.lit(None).cast("bigint").alias("seq"))
    right = t.fee_results.select(F.lit("R").alias("side"), "asin",
                                 F.col("total_fees").cast(m.MONEY).alias("fees_est"), "seq")
    return fr.union_new_keys(left, right, "asin")


def batch_keys(spark, tables_dir, as_of=AS_OF):
    """Due keys grouped into request-sized batches per stage."""
    t = _t(spark, tables_dir)
    keys = cat.items_due_for_match(t.source_catalog, as_of).select(
        F.lit(fr.MATCH).alias("stage"), F.col("wm_id").cast("string").alias("key"))
    keys = keys.unionByName(fr.competitive_prices_due(t.listings, t.freshness, t.source_catalog, as_of).select(
        F.lit(fr.COMP_PRICE).alias("stage"), F.col("asin").alias("key")))
    keys = keys.unionByName(fr.fees_due(t.listings, t.freshness).select(
        F.lit(fr.FEES).alias("stage"), F.col("asin").alias("key")))
    keys = keys.unionByName(inv.active_skus(t.skus).select(F.lit(fr.SUPPLY).alias("stage"), F.col("sku").alias("key")))
    return fr.batch_keys(keys)


# --- usage ------------------------------------------------------------------

def usage_buckets(spark, tables_dir):
    """Source-retailer calls per 5-minute bucket; calls since the last run are added to the stored usage table."""
    calls = us.source_calls(_t(spark, tables_dir).responses)
    crawl.add_usage_once(_store(spark, tables_dir), calls)
    return us.usage_buckets(calls)


def usage_last_day(spark, tables_dir, as_of=AS_OF):
    """Calls in the trailing 24 hours against the daily budget."""
    buckets = us.usage_buckets(us.source_calls(_t(spark, tables_dir).responses))
    return us.usage_last_day(buckets, as_of)


def budget_timeline(spark, tables_dir):
    """Calls in the 24 hours up to each 5-minute bucket, and whether they reach the daily budget."""
    return us.budget_timeline(us.usage_buckets(us.source_calls(_t(spark, tables_dir).responses)))


def usage_by_operation(spark, tables_dir):
    """Marketplace calls per minute and operation."""
    return us.usage_by_operation(_t(spark, tables_dir).responses)


# --- inventory ----------------------------------------------------------------

def active_skus(spark, tables_dir):
    """Keys of SKUs still sold."""
    return inv.active_skus(_t(spark, tables_dir).skus)


def retired_skus(spark, tables_dir):
    """Discontinued SKUs with nothing left anywhere."""
    return inv.retired_skus(_t(spark, tables_dir).skus)


def inventory_balances(spark, tables_dir):
    """En-route and in-stock balance per SKU."""
    t = _t(spark, tables_dir)
    return inv.inventory_balances(t.skus, t.purchases).select("sku", "enroute", "stock")


def seed_skus(spark, tables_dir):
    """SKUs after adding new ones found in purchases."""
    t = _t(spark, tables_dir)
    return inv.seed_skus(t.skus, t.purchases).select("sku", "asin", "wm_id", "wm_name", "az_name")


def reuse_shortest_sku(spark, tables_dir):
    """Purchases with the shortest existing SKU of their ASIN."""
    t = _t(spark, tables_dir)
    return inv.reuse_shortest_sku(t.purchases.select("purchase_id", "asin", "sku"), t.skus)


def unflagged_skus(spark, tables_dir):
    """SKU ASINs with no purchase noted hazmat or restricted."""
    t = _t(spark, tables_dir)
    return inv.unflagged_skus(t.skus, t.purchases)


def ordered_lookup(spark, tables_dir):
    """Stored expiry lots for the expiry sheet's purchase ids, in sheet order."""
    t = _t(spark, tables_dir)
    return inv.ordered_lookup(inv.expiry_list(t.sheet_edits), t.purchases)


def load_expiry_lots(spark, tables_dir):
    """Purchases after loading typed expiry text; unreadable edits are written as rejects."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir)
    purchases, rejects = inv.load_expiry_lots(t.purchases, t.sheet_edits)
    store.write("expiry_rejects", rejects)
    return purchases.select("purchase_id", "expire")


def export_expiry_lots(spark, tables_dir):
    """Stored expiry lots as editable text."""
    return inv.export_expiry_lots(_t(spark, tables_dir).purchases)


def apply_sku_edits(spark, tables_dir):
    """SKU handling flags after the SKU sheet's edits."""
    t = _t(spark, tables_dir)
    return inv.apply_sku_edits(t.skus, t.sheet_edits).select("sku", *inv.SKU_FLAGS)


def apply_receiving(spark, tables_dir):
    """Purchases after the receiving sheet's edits."""
    t = _t(spark, tables_dir)
    return inv.apply_receiving(t.purchases, t.sheet_edits).select("purchase_id", "received", "cancelled", "lost",
                                                                  "notes")


def apply_packing(spark, tables_dir):
    """Purchases and SKUs after the packing sheet's edits."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir)
    purchases, skus = inv.apply_packing(t.purchases, t.skus, t.sheet_edits.where(F.col("sheet") == "packing"))
    purchases, skus = store.write("purchases", purchases), store.write("skus", skus)
    p = purchases.select(F.lit("purchase").alias("kind"), F.col("purchase_id").alias("id"), "packed", "labeled",
                         "lost", "pack_date", "notes", F.lit(None).cast("boolean").alias("non_joliet"))
    s = skus.select(F.lit("sku").alias("kind"), F.col("sku").alias("id"), F.lit(None).cast("int").alias("packed"),
                    F.lit(None).cast("int").alias("labeled"), F.lit(None).cast("int").alias("lost"),
                    F.lit(None).cast("date").alias("pack_date"), F.lit(None).cast("string").alias("notes"),
                    "non_joliet")
    return p.unionByName(s)


BRAND_COLUMNS = (("brand", "string"), ("checked_date", "date"))


def _brand_import(t: Tables):
    rows = t.sheet_edits.where(F.col("sheet") == "brands")
    return sheets.import_rows(rows, BRAND_COLUMNS, t.restricted_brands, "edit_id", upsert=True)


def import_sheet(spark, tables_dir):
    """Restricted brands after importing the brand sheet; rejects and the table are written."""
    t = _t(spark, tables_dir)
    table, rejects = _brand_import(t)
    store = _store(spark, tables_dir)
    store.write("brand_import_rejects", rejects)
    return store.write("restricted_brands", table).select("brand", "checked_date")


def import_workbook(spark, tables_dir):
    """Departments, manual reviews and categories after importing uploaded worksheets; rejected sheets are written."""
    t = _t(spark, tables_dir)
    return workbook.import_workbook(_store(spark, tables_dir), t.sheet_uploads,
                                    {"departments": t.departments, "manual_review": t.manual_review, "taxonomy": t.taxonomy})


def upsert_restricted_brands(spark, tables_dir, as_of=AS_OF):
    """Restricted brands after the brand sheet, missing check dates set to today."""
    t = _t(spark, tables_dir)
    table, _ = _brand_import(t)
    today = F.lit(as_of.date().isoformat()).cast("date")
    return table.select("brand", F.coalesce(F.col("checked_date"), today).alias("checked_date"))


EXPORT_HEADERS = ("asin", "az_name", "net", "unknown_col", "salesrank")


def export_sheet(spark, tables_dir):
    """Profitable listings projected onto a header list and written as a delimited file set."""
    t = _t(spark, tables_dir)
    out = sheets.export_aligned(t.listings, EXPORT_HEADERS, F.col("net") > 0)
    store = _store(spark, tables_dir)
    sheets.write_delimited(out, store.path("export_listings"))
    return out


COPY_COLUMNS = ("asin", "sku", "bogus", "stock")


def copy_table(spark, tables_dir):
    """A keyed copy of the SKU table with chosen columns, written after a key check."""
    t = _t(spark, tables_dir)
    copy = sheets.copy_columns(t.skus, COPY_COLUMNS, "sku")
    sheets.check_key(copy, "sku")
    return _store(spark, tables_dir).write("skus_copy", copy)


def record_purchases(spark, tables_dir):
    """SKUs after appending a purchase batch, seeding SKUs and recomputing balances."""
    t = _t(spark, tables_dir)
    batch = t.purchases.where(F.col("purchase_id").rlike("[0-4]$"))
    stored = t.purchases.where(~F.col("purchase_id").rlike("[0-4]$"))
    skus = stock.record_purchases(_store(spark, tables_dir), stored, batch, t.skus)
    return skus.select("sku", "asin", "enroute", "stock")


def record_buying_sheet(spark, tables_dir):
    """The buying sheet's rows completed and recorded as purchases, with their SKUs' en-route balances."""
    t = _t(spark, tables_dir)
    return stock.record_buying_sheet(_store(spark, tables_dir), t.purchase_drafts, t.listings, t.skus, t.purchases).select(
        "purchase_id", "asin", "wm_id", "sku", "name", "wm_name", "az_name", "bought", "notes", "enroute")


def sku_performance(spark, tables_dir, as_of=AS_OF):
    """Profit per unit, recent sales and competing offers of every SKU."""
    t = _t(spark, tables_dir)
    return stock.sku_performance(_store(spark, tables_dir), t.skus, t.listings, t.responses, as_of).select(
        "sku", "asin", "unit_profit", "monthly_sales", "competition")


def restock_list(spark, tables_dir, as_of=AS_OF):
    """How many units of each SKU to buy again so that the stock lasts another month."""
    t = _t(spark, tables_dir)
    return stock.restock_list(_store(spark, tables_dir), t.skus, t.purchases, t.responses, t.listings, t.source_catalog, as_of)


def sales_estimate(spark, tables_dir, as_of=AS_OF):
    """Expected monthly sales and profit of every listing, learned from our own SKUs' sales."""
    t = _t(spark, tables_dir)
    return stock.sales_estimate(_store(spark, tables_dir), t.skus, t.responses, t.listings, t.departments, as_of)


def refresh_inventory(spark, tables_dir, as_of=AS_OF):
    """The inventory run: SKU balances, supply and their products' net profit."""
    t = _t(spark, tables_dir)
    return stock.refresh_inventory(_store(spark, tables_dir), t.purchases, t.skus, t.responses, t.fee_results,
                                   t.source_catalog, t.listings, t.freshness, t.departments, as_of)


# --- review -----------------------------------------------------------------

def shortlist_view(spark, tables_dir):
    """The review shortlist, written as a snapshot."""
    t = _t(spark, tables_dir)
    return review.shortlist_view(_store(spark, tables_dir), t.listings, t.restricted_brands, t.manual_review)


def recheck_shortlist(spark, tables_dir, start=AS_OF):
    """The shortlist after rechecking its prices and fees."""
    t = _t(spark, tables_dir)
    return review.recheck_shortlist(_store(spark, tables_dir), t.responses, t.fee_results, t.fee_landings, t.source_catalog,
                                    t.listings, t.freshness, t.departments, t.restricted_brands, t.manual_review, start)


def shortlist_recheck_after_start(spark, tables_dir, start=RECHECK_START):
    """The shortlist after rechecking it with what landed since ``start``, a month before the newest replies."""
    return recheck_shortlist(spark, tables_dir, start)


def inventory_views(spark, tables_dir):
    """Owned, en-route and in-stock views, each written as a snapshot."""
    t = _t(spark, tables_dir)
    return review.inventory_views(_store(spark, tables_dir), t.skus, t.purchases)


# --- streams ----------------------------------------------------------------

def stream_catalog(spark, tables_dir):
    """The crawl as a stream over landed replies."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir)
    result = streams.stream_catalog(spark, f"{tables_dir}/responses.parquet", t.source_catalog, t.taxonomy,
                                    f"{store.root}/stream_catalog")
    return result.select("wm_id", "upc", "price", "dup", "fetched")


def stream_catalog_multi(spark, tables_dir):
    """The crawl as a stream over replies landed in a file for each kind and day."""
    t = _t(spark, tables_dir)
    root = f"{_store(spark, tables_dir).root}/stream_files"
    streams.land_replies(t.responses, f"{root}/landed")
    return streams.stream_landed_catalog(spark, f"{root}/landed", t.source_catalog, root).select(
        "wm_id", "fetched", "name", "price", "upc", "brand", "in_stock", "free_ship", "dup")


def stream_duplicate_flags(spark, tables_dir):
    """Items that become or stop being UPC duplicates, reply by reply, from a stream of replies."""
    root = f"{_store(spark, tables_dir).root}/stream_flags"
    return streams.stream_duplicate_flags(spark, f"{tables_dir}/responses.parquet", _t(spark, tables_dir).source_catalog, root)


def stream_usage(spark, tables_dir):
    """Calls per 5-minute bucket as a stream."""
    store = _store(spark, tables_dir)
    return streams.stream_usage(spark, f"{tables_dir}/responses.parquet", f"{store.root}/stream_usage")


def stream_fees_due(spark, tables_dir):
    """Fee work list from a stream of freshness stamps."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir)
    return streams.stream_fees_due(spark, f"{tables_dir}/freshness.parquet", t.listings, f"{store.root}/stream_fees")


def fees_due_events(spark, tables_dir):
    """When each listing's fee estimate fell due and when it was renewed, from streams of replies and fee results."""
    root = f"{_store(spark, tables_dir).root}/stream_fee_events"
    return streams.fees_due_events(spark, *[f"{tables_dir}/{n}.parquet" for n in ("responses", "fee_results", "fee_landings")],
                                   _t(spark, tables_dir).listings, root)


def profit_by_department(spark, tables_dir):
    """Profitable listings per department with total and average net."""
    return pr.profit_by_department(_t(spark, tables_dir).listings)
