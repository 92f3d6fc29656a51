"""The discovery run and its stages: match, prices, fees, supply, onboarding.

Each stage is a chain of operators over stored state and landed replies; the
shuffles are on ``upc``, ``wm_id``, ``asin`` and ``sku``, and every reduction
(``max_by`` / ``min_by`` per key) is a partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.functions.text import clean_upc
from flipline.functions.timefn import AS_OF, ntz
from flipline.operators import catalog as cat
from flipline.operators import freshness as fr
from flipline.operators import matching as mt
from flipline.operators import pricing as pr
from flipline.operators.linkage import link_probability
from flipline.operators.merge import INSERT_ONLY, OVERWRITE, latest_per_key, merge, update_only
from flipline.sources import responses as rs
from flipline.sources.tables import SnapshotStore, materialize
from flipline.streaming.state import BatchTable


@dataclass
class MatchResult:
    products: DataFrame
    changes: DataFrame
    candidates: DataFrame
    catalog: DataFrame
    stamps: DataFrame


#: Product columns a unique match fills only for a new product, and those it always overwrites.
FIRST_COLUMNS = tuple(c for c, p in mt.PRODUCT_POLICIES.items() if p == INSERT_ONLY)
LAST_COLUMNS = tuple(c for c, p in mt.PRODUCT_POLICIES.items() if p == OVERWRITE)


def match_stage(responses: DataFrame, catalog: DataFrame, listings: DataFrame,
                source_items: DataFrame | None = None, asin_requests: bool = True) -> MatchResult:
    """Route landed match replies into products and candidates.

    ``source_items`` is the part of the catalog allowed to match (the whole
    catalog by default).  UPC requests attach items by UPC, ASIN requests
    through the stored listings; both are routed by their product count.
    """
    items = catalog if source_items is None else source_items
    matches = materialize(rs.ingest_matches(responses))
    by_upc = mt.route_matches(mt.match_by_upc(matches, items, responses))
    routed = by_upc
    if asin_requests:
        routed = by_upc.unionByName(mt.route_matches(mt.match_by_asin(matches, listings, items)))
    routed = materialize(routed)
    unique = routed.where(F.col("route") == "unique")
    ambiguous = routed.where(F.col("route") == "ambiguous")
    changes = mt.product_changes(unique)
    products = mt.upsert_products(listings, unique)
    candidates = mt.upsert_candidates(None, ambiguous)
    stamped = cat.stamp_match_attempts(catalog, responses)
    fetched = responses.where(F.col("kind") == "match_xml").select("seq", "fetched_at").dropDuplicates(["seq"])
    stamps = unique.join(fetched, "seq").select(
        "asin", F.lit("match_to_az").alias("stage"), F.col("fetched_at").alias("stamp"), "seq")
    return MatchResult(products, changes, candidates, stamped, stamps)


def keep_candidates(store: SnapshotStore, found: DataFrame) -> None:
    """Add the candidates of replies that came since the stored ones; earlier candidates stay."""
    table = BatchTable(store.spark, f"{store.root}/candidates")
    last = table.last()
    fresh = found if last is None else found.where(F.col("seq") > last)
    newest = fresh.agg(F.max("seq")).first()[0]
    if newest is not None:
        earlier = table.latest()
        changed = fresh if earlier is None else merge(earlier, fresh, ["unique_id"], {c: OVERWRITE for c in fresh.columns if c != "unique_id"})
        table.write(newest, changed, known_new=True)


def price_observations(responses: DataFrame, fee_results: DataFrame | None = None) -> DataFrame:
    """The newest buy-box, lowest-offer and (optionally) fee observation per ASIN."""
    prices = rs.ingest_competitive_prices(responses)
    offers = pr.lowest_offers(rs.ingest_offers(responses))
    fees = pr.fee_estimates(fee_results) if fee_results is not None else None
    return materialize(pr.observations(prices, offers, fees))


def price_stamps(responses: DataFrame) -> DataFrame:
    """A stamp for every ASIN requested by a buy-box or lowest-offer call."""
    return fr.requested_stamps(responses, "price_xml", "az_comp_price").unionByName(
        fr.requested_stamps(responses, "offers_xml", "az_lowest_offer"))


def fee_stamps(fee_results: DataFrame, as_of=AS_OF) -> DataFrame:
    """A fee stamp for every ASIN with a fee reply: when it was fetched if that is known, else ``as_of``."""
    stamp = F.col("fetched_at") if "fetched_at" in fee_results.columns else ntz(as_of)
    return fee_results.select("asin", F.lit("az_fees").alias("stage"), stamp.alias("stamp"), "seq")


def score(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Selling price, net profit and sales-rank ratio."""
    return pr.sales_rank_ratio(pr.with_net(pr.with_my_price(products)), departments)


def score_opportunities(store: SnapshotStore, responses: DataFrame, fee_results: DataFrame,
                        catalog: DataFrame, listings: DataFrame, freshness: DataFrame,
                        departments: DataFrame, as_of=AS_OF) -> DataFrame:
    """The hourly discovery run; returns the new products snapshot.

    Duplicate UPCs are flagged first and only items with a clean UPC and
    ``dup`` exactly false take part in matching.  Unique matches upsert
    products; the newest buy-box, offer and fee observations apply; then the
    price, net profit and rank ratio are recomputed.  Candidates, the stamped
    catalog, freshness, products and the next work lists are written.
    """
    flagged = cat.mark_duplicate_upcs(catalog)
    eligible = flagged.where(clean_upc(F.col("upc")).isNotNull() & (F.col("dup") == F.lit(False)))
    matched = match_stage(responses, flagged, listings, source_items=eligible, asin_requests=False)
    new_catalog = store.write("catalog", matched.catalog)
    keep_candidates(store, matched.candidates)
    observed = pr.upsert_and_observe(listings, matched.changes, price_observations(responses, fee_results),
                                     FIRST_COLUMNS, LAST_COLUMNS)
    products = store.write("products", score(observed, departments))
    stamps = matched.stamps.unionByName(price_stamps(responses)).unionByName(fee_stamps(fee_results, as_of))
    new_freshness = store.write("freshness", fr.record_freshness(freshness, stamps))
    due = cat.items_due_for_match(new_catalog, as_of).select(F.lit(fr.MATCH).alias("stage"),
                                                             F.col("wm_id").cast("string").alias("key"))
    due = due.unionByName(fr.competitive_prices_due(products, new_freshness, new_catalog, as_of)
                          .select(F.lit(fr.COMP_PRICE).alias("stage"), F.col("asin").alias("key")))
    due = due.unionByName(fr.offers_due(products, new_freshness, new_catalog, as_of)
                          .select(F.lit(fr.LOWEST_OFFER).alias("stage"), F.col("asin").alias("key")))
    due = due.unionByName(fr.fees_due(products, new_freshness)
                          .select(F.lit(fr.FEES).alias("stage"), F.col("asin").alias("key")))
    store.write("due", fr.batch_keys(due))
    return products


def link_candidates(store: SnapshotStore, responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write for each candidate of an ambiguous match the probability that it is the source item.

    ``wm_id``, ``asin`` and ``probability``; a candidate that came several times counts with its newest reply.
    """
    routed = mt.route_matches(mt.match_by_upc(rs.ingest_matches(responses), catalog, responses))
    ambiguous = routed.where((F.col("route") == "ambiguous") & F.col("wm_id").isNotNull())
    features = rs.candidate_products(responses).select("seq", "result_pos", "product_pos", "model")
    order = ["seq", "result_pos", "product_pos"]
    newest = latest_per_key(ambiguous.join(features, order, "left"), ["wm_id", "asin"], order,
                            ["wm_name", "wm_brand", "wm_model", "title", "brand", "model"])
    pairs = newest.select("wm_id", "asin", *[F.struct(F.col(a).alias("ours"), F.col(b).alias("theirs")).alias(name) for name, a, b in
                                             (("name", "wm_name", "title"), ("brand", "wm_brand", "brand"), ("model", "wm_model", "model"))])
    return store.write("candidate_links", link_probability(pairs)).select("wm_id", "asin", "probability")


def match_listings(store: SnapshotStore, responses: DataFrame, catalog: DataFrame, listings: DataFrame,
                   freshness: DataFrame) -> DataFrame:
    """The match stage on its own; returns the new products snapshot."""
    matched = match_stage(responses, catalog, listings)
    keep_candidates(store, matched.candidates)
    store.write("catalog", matched.catalog)
    store.write("freshness", fr.record_freshness(freshness, matched.stamps))
    return store.write("products", matched.products)


def refresh_prices(store: SnapshotStore, responses: DataFrame, listings: DataFrame,
                   freshness: DataFrame) -> DataFrame:
    """Apply the newest buy-box and lowest-offer replies, then recompute the
    price of the products that got one.  Stamps every requested ASIN."""
    applied = pr.apply_observations(listings, price_observations(responses), marker="__seen")
    applied = applied.withColumn("__stored_price", F.col("my_price"))
    priced = pr.with_my_price(applied)
    out = priced.withColumn("my_price", F.when(F.col("__seen"), F.col("my_price"))
                            .otherwise(F.col("__stored_price"))).select(*listings.columns)
    store.write("freshness", fr.record_freshness(freshness, price_stamps(responses)))
    return store.write("products", out)


def refresh_fees(store: SnapshotStore, fee_results: DataFrame, listings: DataFrame, freshness: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """Apply the newest fee estimate per ASIN and recompute net profit."""
    obs = pr.observations(fee_obs=pr.fee_estimates(fee_results))
    products = pr.with_net(pr.apply_observations(listings, obs))
    store.write("freshness", fr.record_freshness(freshness, fee_stamps(fee_results, as_of)))
    return store.write("products", products)


def newest_supply(responses: DataFrame) -> DataFrame:
    """Per SKU, the supply member of the newest reply (last in document order)."""
    return latest_per_key(rs.ingest_supply(responses), ["sku"], ["seq", "member_pos"],
                          ["available", "processing"])


def refresh_supply(store: SnapshotStore, responses: DataFrame, skus: DataFrame) -> DataFrame:
    """Apply the newest fulfilment-supply counts per SKU (update-only)."""
    return store.write("skus", update_only(skus, newest_supply(responses), ["sku"], ["available", "processing"]))


def onboard_items(store: SnapshotStore, responses: DataFrame, fee_results: DataFrame, catalog: DataFrame,
                  listings: DataFrame, freshness: DataFrame, departments: DataFrame,
                  taxonomy: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Add hand-picked source items by id, skipping the duplicate gate.

    Looked-up items upsert the catalog; the ids are matched by UPC; unique
    matches upsert products; the newest observations apply; net profit and
    rank ratio follow.  Returns the products of the given ids.
    """
    ids = ids if ids is not None else cat.requested_wm_ids(responses, "lookup_json")
    lookups = rs.ingest_lookup(responses).withColumn("path_key", F.lit(None).cast("string"))
    new_catalog = store.write("catalog", cat.upsert_catalog(catalog, lookups, taxonomy))
    chosen = new_catalog.join(ids.select("wm_id"), "wm_id", "left_semi")
    matched = match_stage(responses, new_catalog, listings, source_items=chosen, asin_requests=False)
    # Replies also tell of other items; their products keep what is stored.
    given = ids.select("wm_id").distinct()
    changes = materialize(matched.changes.join(given, "wm_id", "left_semi"))
    added = changes.select("asin").unionByName(listings.join(given, "wm_id", "left_semi").select("asin")).distinct()
    observations = price_observations(responses, fee_results).join(added, "asin", "left_semi")
    observed = pr.upsert_and_observe(listings, changes, observations, FIRST_COLUMNS, LAST_COLUMNS)
    rescored = pr.sales_rank_ratio(pr.with_net(observed.join(added, "asin", "left_semi")), departments)
    products = store.write("products", rescored.select(*observed.columns).unionByName(observed.join(added, "asin", "left_anti")))
    stamps = matched.stamps.unionByName(price_stamps(responses)).unionByName(fee_stamps(fee_results)).join(added, "asin", "left_semi")
    store.write("freshness", fr.record_freshness(freshness, stamps))
    return products.join(ids.select("wm_id"), "wm_id", "left_semi")
