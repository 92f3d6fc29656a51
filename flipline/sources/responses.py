"""Readers for landed API replies.

Each row of ``responses`` is one reply: ``request_id, kind, request_key,
request_ids, page, seq, fetched_at, payload``.  ``seq`` is the arrival order
and rows equal in ``seq`` are copies, so "exact repeats once" is a de-duplication
on ``seq`` -- done on the small parsed rows, never by shuffling whole payloads.

All parsing runs in the JVM: JSON through ``try_parse_json`` into variants, XML
through ``from_xml`` with declared schemas (namespaces ignored, text kept as
sent).  Every reader is a narrow transformation, so it scales with the number
of files and partitions of ``responses``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.functions.money import MONEY
from flipline.functions.text import clean_upc, text_bool

SEARCH_JSON_KINDS = ("search_json", "keyword_json")
SEARCH_KINDS = ("search_json", "keyword_json", "search_xml")
CATEGORY_SEARCH_KINDS = ("search_json", "search_xml")
SOURCE_KINDS = ("search_json", "keyword_json", "search_xml", "lookup_json")
#: Source-retailer calls counted against the daily budget.
SOURCE_CALL_KINDS = ("search_json", "keyword_json", "search_xml", "lookup_json", "taxonomy_xml")
#: Marketplace operations, in the column order of the per-minute usage table.
MARKETPLACE_KINDS = ("match_xml", "price_xml", "offers_xml", "supply_xml",
                     "report_list_xml", "report_xml", "report_tsv")

XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

NO_DATA = "no_data_returned_from_api"
XML_PARSE_ERROR = "ET.fromstring_error"
TOTAL_MISSING = "totalResults_tag_not_found"
TOTAL_ZERO = "totalResults_value_is_0"

_RANKS = "SalesRankings struct<SalesRank array<struct<ProductCategoryId string, Rank string>>>"
_MARKET_ASIN = "struct<MarketplaceASIN struct<ASIN string>>"

MATCH_SCHEMA = (
    "GetMatchingProductForIdResult array<struct<_Id string, _IdType string, _status string, "
    "Error struct<Code string>, Products struct<Product array<struct<"
    f"Identifiers {_MARKET_ASIN}, "
    "AttributeSets struct<ItemAttributes struct<Title string, Model string, PartNumber string, "
    "ItemPartNumber string, Brand string, Manufacturer string, Label string, Publisher string, "
    "PackageQuantity string, NumberOfItems string>>, "
    f"Relationships struct<VariationParent struct<Identifiers {_MARKET_ASIN}>, "
    f"VariationChild array<struct<Identifiers {_MARKET_ASIN}>>>, "
    f"{_RANKS}>>>>>"
)

PRICE_SCHEMA = (
    "GetCompetitivePricingForASINResult array<struct<_ASIN string, _status string, "
    "Error struct<Code string>, Product struct<CompetitivePricing struct<"
    "CompetitivePrices struct<CompetitivePrice array<struct<_condition string, "
    "Price struct<LandedPrice struct<Amount string>, ListingPrice struct<Amount string>>>>>, "
    f"TradeInValue array<struct<Amount string>>>, {_RANKS}>>>"
)

OFFERS_SCHEMA = (
    "GetLowestOfferListingsForASINResult array<struct<_ASIN string, _status string, "
    "Product struct<LowestOfferListings struct<LowestOfferListing array<struct<"
    "Qualifiers struct<FulfillmentChannel string>, Price struct<LandedPrice struct<Amount string>>>>>>>>"
)

SUPPLY_SCHEMA = (
    "ListInventorySupplyResult struct<InventorySupplyList struct<member array<struct<"
    "SellerSKU string, FNSKU string, InStockSupplyQuantity string, TotalSupplyQuantity string>>>>"
)

REPORT_LIST_SCHEMA = (
    "GetReportRequestListResult struct<ReportRequestInfo array<struct<"
    "ReportRequestId string, ReportProcessingStatus string, GeneratedReportId string>>>"
)
REPORT_SCHEMA = "GetReportListResult struct<ReportInfo array<struct<ReportRequestId string, ReportId string>>>"

SEARCH_XML_SCHEMA = (
    "totalResults string, items struct<item array<struct<itemId string, name string, "
    "salePrice string, upc string, modelNumber string, brandName string, stock string, "
    "availableOnline string, freeShippingOver35Dollars string, clearance string>>>"
)

TAXONOMY_SCHEMA = (
    "category array<struct<id string, name string, children struct<category array<struct<"
    "id string, name string, children struct<category array<struct<id string, name string>>>>>>>>"
)

_XML_ERROR_SCHEMA = "error array<struct<code string>>, totalResults string"
_XML_VALIDITY_SCHEMA = "_corrupt_record string"


def replies_of_kinds(responses: DataFrame, kinds) -> DataFrame:
    """Rows of the given kinds.  Copies are removed later, on parsed keys."""
    return responses.where(F.col("kind").isin(*kinds))


def _xml(payload: Column, schema: str) -> Column:
    return F.from_xml(payload, schema, XML_OPTIONS)


def _amount(col: Column) -> Column:
    return F.trim(col).try_cast(MONEY)


def _bigint(col: Column) -> Column:
    return F.trim(col).try_cast("bigint")


def rank_slot_columns(ranks: Column) -> list[Column]:
    """The first four (rank, category) pairs of an array of SalesRank structs,
    in document order, as ``salesrank1..4`` and ``catid1..4``."""
    cols = []
    for i in range(4):
        slot = F.get(ranks, i)
        cols.append(_bigint(slot["Rank"]).alias(f"salesrank{i + 1}"))
        cols.append(slot["ProductCategoryId"].alias(f"catid{i + 1}"))
    return cols


RANK_SLOT_NAMES = [n for i in range(1, 5) for n in (f"salesrank{i}", f"catid{i}")]


# ---------------------------------------------------------------------------
# Source retailer: search pages, lookups, taxonomy
# ---------------------------------------------------------------------------

def _json_item_fields(item: Column) -> list[Column]:
    def text(path):
        return F.try_variant_get(item, path, "string")
    return [
        F.try_variant_get(item, "$.itemId", "bigint").alias("wm_id"),
        text("$.name").alias("name"),
        F.try_variant_get(item, "$.salePrice", MONEY).alias("price"),
        text("$.modelNumber").alias("model"),
        text("$.brandName").alias("brand"),
        text("$.stock").alias("in_stock"),
        F.try_variant_get(item, "$.availableOnline", "boolean").alias("avail_online"),
        text("$.freeShippingOver35Dollars").alias("free_ship"),
        F.try_variant_get(item, "$.clearance", "boolean").alias("clearance"),
    ]


def _json_items(replies: DataFrame) -> DataFrame:
    """One row per element of a JSON reply's ``items`` array, with ``pos`` 1-based."""
    parsed = replies.select(
        "seq", "kind", "request_key", "fetched_at",
        F.try_variant_get(F.try_parse_json("payload"), "$.items", "array<variant>").alias("items"))
    return parsed.select(
        "seq", "kind", "request_key", "fetched_at",
        F.posexplode("items").alias("pos0", "item"),
    ).withColumn("pos", (F.col("pos0") + 1).cast("int")).drop("pos0")


def ingest_search_json(responses: DataFrame) -> DataFrame:
    """Item rows from JSON category and keyword search pages.

    Kept only when the item has an ``itemId`` key and its ``upc`` is a JSON
    string of 1-12 ASCII digits (a JSON number is refused); the UPC is padded
    to 12 digits.  ``path_key`` is the category for category searches.
    """
    items = _json_items(replies_of_kinds(responses, SEARCH_JSON_KINDS))
    upc = F.try_variant_get("item", "$.upc", "variant")
    upc_text = F.when(F.schema_of_variant(upc) == "STRING", F.try_variant_get("item", "$.upc", "string"))
    rows = items.where(F.try_variant_get("item", "$.itemId", "variant").isNotNull()).select(
        "seq", "pos", *_json_item_fields(F.col("item")),
        clean_upc(upc_text).alias("upc"),
        F.col("fetched_at").alias("fetched"),
        F.when(F.col("kind") == "search_json", F.col("request_key")).alias("path_key"),
    ).where(F.col("upc").isNotNull())
    return rows.dropDuplicates(["seq", "pos"]).select(
        "seq", "pos", "wm_id", "name", "price", "upc", "model", "brand", "in_stock",
        "avail_online", "free_ship", "clearance", "fetched", "path_key")


def ingest_lookup(responses: DataFrame) -> DataFrame:
    """Item rows from by-id lookups, with the UPC kept raw and unchecked.

    A JSON string UPC is kept as it is, a JSON number becomes its decimal text,
    and an absent one is null.  Error bodies, nulls and malformed text give no rows.
    """
    items = _json_items(replies_of_kinds(responses, ("lookup_json",)))
    rows = items.select(
        "seq", "pos", *_json_item_fields(F.col("item")),
        F.try_variant_get("item", "$.upc", "string").alias("upc"),
        F.col("fetched_at").alias("fetched"),
    )
    return rows.dropDuplicates(["seq", "pos"]).select(
        "seq", "pos", "wm_id", "name", "price", "upc", "model", "brand", "in_stock",
        "avail_online", "free_ship", "clearance", "fetched")


def search_xml_items(responses: DataFrame) -> DataFrame:
    """All item fields of XML search pages whose UPC passes the check."""
    parsed = replies_of_kinds(responses, ("search_xml",)).select(
        "seq", "request_key", "fetched_at", _xml(F.col("payload"), SEARCH_XML_SCHEMA).alias("x"))
    items = parsed.select(
        "seq", "request_key", "fetched_at",
        F.posexplode("x.items.item").alias("pos0", "it"))
    rows = items.select(
        "seq", (F.col("pos0") + 1).cast("int").alias("pos"),
        _bigint(F.col("it.itemId")).alias("wm_id"),
        F.col("it.name").alias("name"),
        _amount(F.col("it.salePrice")).alias("price"),
        clean_upc(F.col("it.upc")).alias("upc"),
        F.col("it.modelNumber").alias("model"),
        F.col("it.brandName").alias("brand"),
        F.col("it.stock").alias("in_stock"),
        text_bool(F.col("it.availableOnline")).alias("avail_online"),
        F.col("it.freeShippingOver35Dollars").alias("free_ship"),
        text_bool(F.col("it.clearance")).alias("clearance"),
        F.col("fetched_at").alias("fetched"),
        F.col("request_key").alias("path_key"),
    ).where(F.col("upc").isNotNull())
    return rows.dropDuplicates(["seq", "pos"])


def ingest_search_xml(responses: DataFrame) -> DataFrame:
    """Item rows from XML search pages; only the UPC is required."""
    return search_xml_items(responses).select(
        "seq", "pos", "wm_id", "name", "price", "upc", "brand", "in_stock",
        "avail_online", "free_ship", "fetched")


def classified_replies(responses: DataFrame) -> DataFrame:
    """Every distinct source-retailer reply with its outcome (no payload)."""
    return reply_outcomes(responses).drop("payload").dropDuplicates(["seq"])


def reply_outcomes(responses: DataFrame) -> DataFrame:
    """Every source-retailer reply row with its outcome, payload kept.

    Delivered copies are not removed here, so no payload crosses a shuffle;
    callers that count replies de-duplicate the payload-free rows on ``seq``.

    The error order follows the source client: a null payload; a JSON
    ``errors[0].code``; for text that is not JSON, XML that fails to parse or
    carries ``error/code``; then, for searches, a missing or zero total.
    """
    replies = replies_of_kinds(responses, SOURCE_KINDS)
    is_json_kind = F.col("kind") != "search_xml"
    v = F.try_parse_json("payload")
    df = replies.select(
        "seq", "request_id", "kind", "request_key", "page", "fetched_at", "payload",
        F.when(is_json_kind, F.lit("json")).otherwise(F.lit("xml")).alias("fmt"),
        F.when(is_json_kind, v).alias("v"),
    )
    as_xml = F.col("payload").isNotNull() & F.col("v").isNull()
    df = df.select(
        "*",
        F.when(as_xml, _xml(F.col("payload"), _XML_VALIDITY_SCHEMA)["_corrupt_record"]).alias("bad_xml"),
        F.when(as_xml, _xml(F.col("payload"), _XML_ERROR_SCHEMA)).alias("xe"),
    )
    json_code = F.try_variant_get("v", "$.errors[0].code", "string")
    xml_code = F.get(F.col("xe.error"), 0)["code"]
    code = (F.when(F.col("payload").isNull(), F.lit(NO_DATA))
            .when(F.col("v").isNotNull() & json_code.isNotNull(), json_code)
            .when(as_xml & F.col("bad_xml").isNotNull(), F.lit(XML_PARSE_ERROR))
            .when(as_xml & xml_code.isNotNull(), xml_code))
    total_present = F.when(F.col("v").isNotNull(),
                           F.try_variant_get("v", "$.totalResults", "variant").isNotNull()
                           & ~F.coalesce(F.is_variant_null(F.try_variant_get("v", "$.totalResults", "variant")),
                                         F.lit(False))) \
        .otherwise(F.col("xe.totalResults").isNotNull())
    total = F.when(F.col("v").isNotNull(), F.try_variant_get("v", "$.totalResults", "bigint")) \
        .otherwise(_bigint(F.col("xe.totalResults")))
    is_search = F.col("kind").isin(*SEARCH_KINDS)
    df = df.select("*", code.alias("code0"), total.alias("total0"), total_present.alias("has_total"))
    final_code = (F.when(F.col("code0").isNotNull(), F.col("code0"))
                  .when(is_search & ~F.col("has_total"), F.lit(TOTAL_MISSING))
                  .when(is_search & (F.col("total0") == 0), F.lit(TOTAL_ZERO)))
    df = df.select("*", final_code.alias("code"))
    return df.select(
        "seq", "request_id", "kind", "request_key", "page", "fetched_at", "payload", "fmt", "code",
        F.when(F.col("code").isNull() & is_search, F.col("total0")).alias("total_results"),
        F.col("payload").isNotNull().alias("answered"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """One outcome per distinct source-retailer reply: a total or an error code."""
    return classified_replies(responses).select(
        "seq", "request_id", "kind", "fmt", "code", "total_results")


def quarantine_errors(classified: DataFrame) -> DataFrame:
    """The latest non-empty failed payload per (code, fmt), kept for inspection.

    ``classified`` are reply outcomes with payloads; copies do not matter, and
    the partial aggregation ships one payload per (code, fmt) and task.
    """
    failed = classified.where(F.col("code").isNotNull() & F.col("payload").isNotNull()
                              & (F.col("payload") != ""))
    return failed.groupBy("code", "fmt").agg(
        F.max("seq").alias("seq"),
        F.max_by("payload", "seq").alias("payload"))


def flatten_taxonomy(responses: DataFrame) -> DataFrame:
    """Leaf categories of the newest category-tree reply, one row per third-level node.

    Each level's numeric id is the n-th ``_`` token of that level's own id.
    Branches shallower than three levels give no row.
    """
    tree = responses.where(F.col("kind") == "taxonomy_xml").groupBy().agg(
        F.max_by("payload", "seq").alias("payload"))
    parsed = tree.select(_xml(F.col("payload"), TAXONOMY_SCHEMA).alias("t"))
    dept = parsed.select(F.explode("t.category").alias("d"))
    cat = dept.select("d", F.explode("d.children.category").alias("c"))
    sub = cat.select("d", "c", F.explode("c.children.category").alias("s"))
    return sub.select(
        F.col("s.id").alias("full_id"),
        _bigint(F.split_part(F.col("d.id"), F.lit("_"), F.lit(1))).alias("dept_id"),
        F.col("d.name").alias("dept_name"),
        _bigint(F.split_part(F.col("c.id"), F.lit("_"), F.lit(2))).alias("cat_id"),
        F.col("c.name").alias("cat_name"),
        _bigint(F.split_part(F.col("s.id"), F.lit("_"), F.lit(3))).alias("subcat_id"),
        F.col("s.name").alias("subcat_name"),
    )


# ---------------------------------------------------------------------------
# Marketplace: matches, prices, offers, supply, reports
# ---------------------------------------------------------------------------

def match_products(responses: DataFrame) -> DataFrame:
    """(reply, result, product) rows of match replies, with the whole product struct."""
    parsed = replies_of_kinds(responses, ("match_xml",)).select(
        "seq", "request_key", "fetched_at", _xml(F.col("payload"), MATCH_SCHEMA).alias("x"))
    results = parsed.select(
        "seq", "request_key", "fetched_at",
        F.posexplode("x.GetMatchingProductForIdResult").alias("r0", "r"))
    results = results.where(F.col("r.Error").isNull())
    products = results.select(
        "seq", "request_key", "fetched_at",
        (F.col("r0") + 1).cast("int").alias("result_pos"),
        F.col("r._Id").alias("request_id"),
        F.col("r._IdType").alias("id_type"),
        F.coalesce(F.size("r.Products.Product"), F.lit(0)).alias("n_products"),
        F.posexplode("r.Products.Product").alias("p0", "p"))
    return products.withColumn("product_pos", (F.col("p0") + 1).cast("int")).drop("p0") \
        .where(F.col("n_products") > 0) \
        .withColumn("n_products", F.col("n_products").cast("int"))


def ingest_matches(responses: DataFrame) -> DataFrame:
    """One row per (requested id, product) of product-match replies."""
    p = match_products(responses)
    rows = p.select(
        "seq", "result_pos", "product_pos", "request_id", "id_type",
        F.col("p.Identifiers.MarketplaceASIN.ASIN").alias("asin"),
        F.col("p.AttributeSets.ItemAttributes.Title").alias("title"),
        F.col("p.AttributeSets.ItemAttributes.Brand").alias("brand"),
        F.col("p.Relationships.VariationParent.Identifiers.MarketplaceASIN.ASIN").alias("var_parent"),
        "n_products",
        *rank_slot_columns(F.col("p.SalesRankings.SalesRank")),
    )
    return rows.dropDuplicates(["seq", "result_pos", "product_pos"])


def candidate_products(responses: DataFrame) -> DataFrame:
    """Products of match results that returned more than one product, with all
    ten item attributes, the variation parent, child ASINs and rank slots."""
    p = match_products(responses).where(F.col("n_products") > 1)
    attrs = "p.AttributeSets.ItemAttributes"
    children = F.transform(F.col("p.Relationships.VariationChild"),
                           lambda c: c["Identifiers"]["MarketplaceASIN"]["ASIN"])
    rows = p.select(
        "seq", "result_pos", "product_pos",
        F.col("p.Identifiers.MarketplaceASIN.ASIN").alias("asin"),
        F.col(f"{attrs}.Title").alias("title"),
        F.col(f"{attrs}.Model").alias("model"),
        F.col(f"{attrs}.PartNumber").alias("part_number"),
        F.col(f"{attrs}.ItemPartNumber").alias("item_part_number"),
        F.col(f"{attrs}.Brand").alias("brand"),
        F.col(f"{attrs}.Manufacturer").alias("manufacturer"),
        F.col(f"{attrs}.Label").alias("label"),
        F.col(f"{attrs}.Publisher").alias("publisher"),
        F.col(f"{attrs}.PackageQuantity").alias("package_quantity"),
        F.col(f"{attrs}.NumberOfItems").alias("number_of_items"),
        F.col("p.Relationships.VariationParent.Identifiers.MarketplaceASIN.ASIN").alias("var_parent"),
        F.coalesce(F.array_join(children, ","), F.lit("")).alias("children"),
        *rank_slot_columns(F.col("p.SalesRankings.SalesRank")),
    )
    return rows.dropDuplicates(["seq", "result_pos", "product_pos"])


def _price_results(responses: DataFrame) -> DataFrame:
    parsed = replies_of_kinds(responses, ("price_xml",)).select(
        "seq", "fetched_at", _xml(F.col("payload"), PRICE_SCHEMA).alias("x"))
    return parsed.select(
        "seq", "fetched_at",
        F.posexplode("x.GetCompetitivePricingForASINResult").alias("r0", "r")
    ).withColumn("result_pos", (F.col("r0") + 1).cast("int")).drop("r0")


def ingest_competitive_prices(responses: DataFrame) -> DataFrame:
    """Per (reply, ASIN): the last ``New`` competitive price (landed, else listing),
    the last trade-in value and the rank slots.  A later result for the same
    ASIN in one reply wins."""
    r = _price_results(responses)
    new_prices = F.filter(F.col("r.Product.CompetitivePricing.CompetitivePrices.CompetitivePrice"),
                          lambda c: c["_condition"] == "New")
    last_new = F.get(F.reverse(new_prices), 0)
    trade = F.get(F.reverse(F.col("r.Product.CompetitivePricing.TradeInValue")), 0)
    rows = r.select(
        "seq", "result_pos",
        F.col("r._ASIN").alias("asin"),
        F.coalesce(_amount(last_new["Price"]["LandedPrice"]["Amount"]),
                   _amount(last_new["Price"]["ListingPrice"]["Amount"])).alias("comp_price"),
        _amount(trade["Amount"]).alias("trade_in"),
        *rank_slot_columns(F.col("r.Product.SalesRankings.SalesRank")),
    )
    latest = rows.groupBy("seq", "asin").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("seq", "asin")]), "result_pos").alias("o"))
    return latest.select("seq", "asin", "o.comp_price", "o.trade_in",
                         *[F.col(f"o.{n}").alias(n) for n in RANK_SLOT_NAMES])


def price_rank_slots(responses: DataFrame) -> DataFrame:
    """Rank slots of every pricing result (product position 1)."""
    r = _price_results(responses)
    return r.select("seq", "result_pos", F.lit(1).alias("product_pos"),
                    *rank_slot_columns(F.col("r.Product.SalesRankings.SalesRank"))) \
        .dropDuplicates(["seq", "result_pos"])


def ingest_offers(responses: DataFrame) -> DataFrame:
    """One row per lowest-offer listing; a result without offers keeps one row of nulls."""
    parsed = replies_of_kinds(responses, ("offers_xml",)).select(
        "seq", _xml(F.col("payload"), OFFERS_SCHEMA).alias("x"))
    results = parsed.select("seq", F.posexplode("x.GetLowestOfferListingsForASINResult").alias("r0", "r"))
    offers = results.select(
        "seq", (F.col("r0") + 1).cast("int").alias("result_pos"), F.col("r._ASIN").alias("asin"),
        F.posexplode_outer("r.Product.LowestOfferListings.LowestOfferListing").alias("o0", "o"))
    rows = offers.select(
        "seq", "result_pos",
        (F.col("o0") + 1).cast("int").alias("offer_pos"),
        "asin",
        F.col("o.Qualifiers.FulfillmentChannel").alias("channel"),
        _amount(F.col("o.Price.LandedPrice.Amount")).alias("price"),
    )
    return rows.dropDuplicates(["seq", "result_pos", "offer_pos"])


def _supply_members(responses: DataFrame) -> DataFrame:
    parsed = replies_of_kinds(responses, ("supply_xml",)).select(
        "seq", "fetched_at", _xml(F.col("payload"), SUPPLY_SCHEMA).alias("x"))
    return parsed.select(
        "seq", "fetched_at", F.posexplode("x.ListInventorySupplyResult.InventorySupplyList.member").alias("m0", "m"))


def supply_readings(responses: DataFrame) -> DataFrame:
    """Every count of a SKU's total supply: ``sku``, ``fetched_at``, ``seq``, ``member_pos``, ``total``."""
    rows = _supply_members(responses).select(
        F.col("m.SellerSKU").alias("sku"), "fetched_at", "seq", (F.col("m0") + 1).cast("int").alias("member_pos"),
        _bigint(F.col("m.TotalSupplyQuantity")).alias("total"))
    return rows.where(F.col("sku").isNotNull() & F.col("total").isNotNull()).dropDuplicates(["seq", "member_pos"])


def ingest_supply(responses: DataFrame) -> DataFrame:
    """Per supply member with a SKU: available and processing counts (not clamped)."""
    members = _supply_members(responses)
    in_stock = _bigint(F.col("m.InStockSupplyQuantity"))
    total = _bigint(F.col("m.TotalSupplyQuantity"))
    available = F.coalesce(in_stock, F.lit(0).cast("bigint"))
    rows = members.where(F.col("m.SellerSKU").isNotNull()).select(
        "seq", (F.col("m0") + 1).cast("int").alias("member_pos"),
        F.col("m.SellerSKU").alias("sku"),
        F.col("m.FNSKU").alias("fnsku"),
        available.alias("available"),
        F.when(total.isNotNull(), total - available).otherwise(F.lit(0).cast("bigint")).alias("processing"),
    )
    return rows.dropDuplicates(["seq", "member_pos"])


def ingest_report_metadata(responses: DataFrame) -> DataFrame:
    """Report requests and reports, keyed by (side, request id); the entry with
    the greatest (seq, position) wins."""
    req = replies_of_kinds(responses, ("report_list_xml",)).select(
        "seq", F.posexplode(_xml(F.col("payload"), REPORT_LIST_SCHEMA)
                            ["GetReportRequestListResult"]["ReportRequestInfo"]).alias("i", "e"))
    req = req.select(
        F.lit("request").alias("side"), "seq", "i",
        F.col("e.ReportRequestId").alias("request_id"),
        F.col("e.ReportProcessingStatus").alias("status"),
        F.col("e.GeneratedReportId").alias("generated_report_id"),
        F.lit(None).cast("string").alias("report_id"))
    rep = replies_of_kinds(responses, ("report_xml",)).select(
        "seq", F.posexplode(_xml(F.col("payload"), REPORT_SCHEMA)
                            ["GetReportListResult"]["ReportInfo"]).alias("i", "e"))
    rep = rep.select(
        F.lit("report").alias("side"), "seq", "i",
        F.col("e.ReportRequestId").alias("request_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("generated_report_id"),
        F.col("e.ReportId").alias("report_id"))
    both = req.unionByName(rep).where(F.col("request_id").isNotNull())
    latest = both.groupBy("side", "request_id").agg(
        F.max_by(F.struct("status", "generated_report_id", "report_id"), F.struct("seq", "i")).alias("v"))
    return latest.select("side", "request_id", "v.status", "v.generated_report_id", "v.report_id")


#: Typed columns of the inventory report; every other column stays text.
REPORT_DECIMAL_COLUMNS = ("your_price",)
REPORT_BIGINT_COLUMNS = ("afn_fulfillable_quantity", "afn_inbound_shipped_quantity")
REPORT_COLUMNS = ("sku", "fnsku", "asin", "product_name", "condition", "your_price",
                  "afn_fulfillable_quantity", "afn_inbound_shipped_quantity")


def read_tsv_report(responses: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """Rows of landed tab-separated report bodies, matched to their header by name.

    Header names have ``-`` replaced by ``_``; of columns that share a name the first counts.  Lines are split inside each
    reply, so a report of any size stays one narrow transformation.
    """
    replies = replies_of_kinds(responses, ("report_tsv",)).where(F.col("payload").isNotNull())
    lines = replies.select("seq", F.split(F.regexp_replace("payload", "\r\n", "\n"), "\n").alias("lines"))
    lines = lines.select(
        "seq",
        F.transform(F.split(F.get("lines", 0), "\t"), lambda h: F.regexp_replace(F.trim(h), "-", "_")).alias("header"),
        F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1))), lambda x: x != "").alias("body"))
    rows = lines.select("seq", "header", F.posexplode("body").alias("n0", "line"))
    rows = rows.select("seq", (F.col("n0") + 1).cast("int").alias("line_no"),
                       "header", F.split("line", "\t").alias("values"))
    out = [F.col("seq"), F.col("line_no")]
    for name in columns:
        at = F.array_position("header", name)
        value = F.when(at > 0, F.get("values", at.cast("int") - 1))
        if name in REPORT_DECIMAL_COLUMNS:
            value = _amount(value)
        elif name in REPORT_BIGINT_COLUMNS:
            value = _bigint(value)
        out.append(value.alias(name))
    return rows.select(*out).dropDuplicates(["seq", "line_no"])
