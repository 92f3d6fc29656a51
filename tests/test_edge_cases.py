"""Edge cases of each operator on small tables built here.

Payloads below are made up for the tests: they imitate the shapes of the
marketplace and source-retailer replies, including broken ones.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flipline.functions import money
from flipline.functions.text import clean_upc, sheet_date
from flipline.operators import catalog as cat
from flipline.operators import freshness as fr
from flipline.operators import inventory as inv
from flipline.operators import pricing as pr
from flipline.sources import responses as rs

RESPONSES = ("request_id string, kind string, request_key string, request_ids array<string>, page int, "
             "seq bigint, fetched_at timestamp_ntz, payload string")
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
D = Decimal


def replies(spark, rows):
    full = []
    for i, r in enumerate(rows):
        full.append((r.get("request_id", f"rq{i}"), r["kind"], r.get("request_key"), r.get("request_ids"),
                     r.get("page"), r.get("seq", i), r.get("fetched_at", T0), r.get("payload")))
    return spark.createDataFrame(full, RESPONSES)


@pytest.mark.parametrize("comp, fba, merch, want", [
    (None, None, "10.00", "11.50"),
    (None, "5.57", None, "5.57"),
    ("20.00", "19.00", "16.00", "18.40"),
    ("10.00", "12.00", None, "12.00"),
    ("10.00", None, "10.00", "10.00"),
    ("10.00", None, None, "10.00"),
    (None, "12.00", "10.00", "11.50"),
    ("0.00", "0.00", "10.30", "11.84"),
    (None, None, None, None),
])
def test_my_price_rule(spark, comp, fba, merch, want):
    df = spark.createDataFrame([(comp, fba, merch)], "c string, f string, m string").select(
        *[F.col(c).cast(money.MONEY).alias(c) for c in "cfm"])
    got = df.select(money.my_price(F.col("c"), F.col("f"), F.col("m")).alias("p")).first()["p"]
    assert (None if got is None else str(got)) == want


def test_department_totals_beyond_one_amount(spark):
    rows = [("Home", D("9999999999.99"), 1.0)] * 3
    df = spark.createDataFrame(rows, "dept string, net decimal(12,2), salesrank double")
    assert pr.profit_by_department(df).first()["total_net"] == D("29999999999.97")


def test_report_with_a_repeated_header_name(spark):
    body = "sku\tasin\tsku\nS1\tA1\tother\nS2"
    df = spark.createDataFrame([("r", "report_tsv", 1, body)], "request_id string, kind string, seq bigint, payload string")
    assert [(r.sku, r.asin) for r in rs.read_tsv_report(df).orderBy("line_no").collect()] == [("S1", "A1"), ("S2", None)]


def test_missing_price_keeps_stored(spark):
    df = spark.createDataFrame([("A", None, None, None, D("7.77"))],
                               "asin string, comp_price decimal(12,2), lowest_fba decimal(12,2), "
                               "lowest_merch decimal(12,2), my_price decimal(12,2)")
    assert pr.with_my_price(df).first()["my_price"] == D("7.77")


@pytest.mark.parametrize("raw, want", [
    ("12345", "000000012345"), ("123456789012", "123456789012"), ("1234567890123", None),
    ("12A", None), ("", None), (None, None), (" 12345", None), ("12345\n", None), ("١٢٣", None),
])
def test_clean_upc(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "u string")
    assert df.select(clean_upc(F.col("u")).alias("u")).first()["u"] == want


def test_json_number_upc_is_refused_but_lookup_keeps_it(spark):
    payload = ('{"totalResults":2,"items":[{"itemId":1,"upc":12345,"name":"a"},'
               '{"itemId":2,"upc":"12345","name":"b"},{"upc":"999"}]}')
    df = replies(spark, [{"kind": "search_json", "request_key": "1_2_3", "page": 1, "payload": payload},
                         {"kind": "lookup_json", "request_ids": ["1"], "payload": payload, "seq": 9}])
    search = rs.ingest_search_json(df).collect()
    assert [(r["wm_id"], r["upc"], r["path_key"]) for r in search] == [(2, "000000012345", "1_2_3")]
    looked = sorted((r["pos"], r["upc"]) for r in rs.ingest_lookup(df).collect())
    assert looked == [(1, "12345"), (2, "12345"), (3, "999")]


def test_classify_error_order(spark):
    rows = [
        {"kind": "search_json", "payload": None},
        {"kind": "search_json", "payload": '{"errors":[{"code":4003,"message":"x"}]}'},
        {"kind": "search_json", "payload": "<errors><error><code>4003</code></error></errors>"},
        {"kind": "search_json", "payload": '{"items": [1, 2'},
        {"kind": "search_json", "payload": '{"totalResults":0,"items":[]}'},
        {"kind": "search_json", "payload": '{"items":[]}'},
        {"kind": "search_xml", "payload": "<r><totalResults>7</totalResults></r>"},
        {"kind": "lookup_json", "payload": '{"items":[]}'},
    ]
    got = [(r["code"], r["total_results"]) for r in rs.classify_responses(replies(spark, rows)).orderBy("seq").collect()]
    assert got == [("no_data_returned_from_api", None), ("4003", None), ("4003", None),
                   ("ET.fromstring_error", None), ("totalResults_value_is_0", None),
                   ("totalResults_tag_not_found", None), (None, 7), (None, None)]


PRICE_XML = """<?xml version="1.0"?>
<GetCompetitivePricingForASINResponse xmlns="urn:x"><GetCompetitivePricingForASINResult ASIN="A1" status="Success">
<Product><CompetitivePricing><CompetitivePrices>
<CompetitivePrice condition="New"><Price><LandedPrice><Amount>9.00</Amount></LandedPrice></Price></CompetitivePrice>
<CompetitivePrice condition="Used"><Price><LandedPrice><Amount>1.00</Amount></LandedPrice></Price></CompetitivePrice>
<CompetitivePrice condition="New"><Price><ListingPrice><Amount>11.00</Amount></ListingPrice></Price></CompetitivePrice>
</CompetitivePrices><TradeInValue><Amount>2.50</Amount></TradeInValue></CompetitivePricing>
<SalesRankings><SalesRank><ProductCategoryId>a</ProductCategoryId><Rank>1</Rank></SalesRank>
<SalesRank><ProductCategoryId>b</ProductCategoryId><Rank>2</Rank></SalesRank>
<SalesRank><ProductCategoryId>c</ProductCategoryId><Rank>3</Rank></SalesRank>
<SalesRank><ProductCategoryId>d</ProductCategoryId><Rank>4</Rank></SalesRank>
<SalesRank><ProductCategoryId>e</ProductCategoryId><Rank>5</Rank></SalesRank></SalesRankings></Product>
</GetCompetitivePricingForASINResult>
<GetCompetitivePricingForASINResult ASIN="A2" status="ClientError"><Error><Code>Bad</Code></Error>
</GetCompetitivePricingForASINResult></GetCompetitivePricingForASINResponse>"""


def test_competitive_price_takes_last_new_and_four_ranks(spark):
    got = {r["asin"]: r for r in rs.ingest_competitive_prices(
        replies(spark, [{"kind": "price_xml", "payload": PRICE_XML}])).collect()}
    a1 = got["A1"]
    assert a1["comp_price"] == D("11.00") and a1["trade_in"] == D("2.50")
    assert [a1[f"catid{i}"] for i in range(1, 5)] == ["a", "b", "c", "d"]
    assert a1["salesrank4"] == 4
    assert got["A2"]["comp_price"] is None and got["A2"]["salesrank1"] is None


def test_supply_counts(spark):
    payload = ("<R><ListInventorySupplyResult><InventorySupplyList>"
               "<member><SellerSKU>S1</SellerSKU><InStockSupplyQuantity>3</InStockSupplyQuantity>"
               "<TotalSupplyQuantity>10</TotalSupplyQuantity></member>"
               "<member><SellerSKU>S2</SellerSKU><InStockSupplyQuantity>3</InStockSupplyQuantity></member>"
               "<member><FNSKU>X</FNSKU></member>"
               "<member><SellerSKU>S3</SellerSKU><TotalSupplyQuantity>2</TotalSupplyQuantity>"
               "<InStockSupplyQuantity>5</InStockSupplyQuantity></member>"
               "</InventorySupplyList></ListInventorySupplyResult></R>")
    got = sorted((r["sku"], r["member_pos"], r["available"], r["processing"])
                 for r in rs.ingest_supply(replies(spark, [{"kind": "supply_xml", "payload": payload}])).collect())
    assert got == [("S1", 1, 3, 7), ("S2", 2, 3, 0), ("S3", 4, 5, -3)]


def test_stock_flags_differ_between_selection_and_sync(spark):
    catalog = spark.createDataFrame([(1, "Limited Supply", "True", D("3.00")), (2, "AVAILABLE ", None, D("4.00")),
                                     (3, "Not Available", "false", D("5.00"))],
                                    "wm_id bigint, in_stock string, free_ship string, price decimal(12,2)")
    listings = spark.createDataFrame([("A", 1, None, None, None), ("B", 2, None, None, None),
                                      ("C", 3, None, None, None), ("D", None, D("1.00"), True, True)],
                                     "asin string, wm_id bigint, wm_price decimal(12,2), wm_instock boolean, "
                                     "free_ship boolean")
    synced = {r["asin"]: (r["wm_price"], r["wm_instock"], r["free_ship"])
              for r in pr.sync_source_attributes(listings, catalog).collect()}
    assert synced == {"A": (D("3.00"), None, True), "B": (D("4.00"), None, None),
                      "C": (D("5.00"), False, False), "D": (D("1.00"), True, True)}
    full = catalog.select("wm_id", F.lit("n").alias("name"), "price", F.lit("u").alias("upc"),
                          F.lit("m").alias("model"), F.lit("b").alias("brand"), "in_stock", "free_ship")
    chosen = {r["wm_id"]: r["stock"] for r in cat.select_items(full, catalog.select("wm_id")).collect()}
    assert chosen == {1: False, 2: False, 3: False}


def test_rank_ratio_uses_first_mapped_slot(spark):
    listings = spark.createDataFrame(
        [("A", "12345", 7, "toy_display_on_website", 500, None, None, None, None, "old", 0.5),
         ("B", None, None, None, None, None, None, None, None, "kept", 0.25),
         ("C", "zzz", 1, None, None, None, None, None, None, "x", 0.1)],
        "asin string, catid1 string, salesrank1 bigint, catid2 string, salesrank2 bigint, catid3 string, "
        "salesrank3 bigint, catid4 string, salesrank4 bigint, dept string, salesrank double")
    departments = spark.createDataFrame([("Toys & Games", 100000)], "dept_name string, num_products bigint")
    got = {r["asin"]: (r["dept"], r["salesrank"]) for r in pr.sales_rank_ratio(listings, departments).collect()}
    assert got == {"A": ("Toys & Games", 0.005), "B": ("kept", 0.25), "C": (None, None)}


def test_fee_due_needs_both_prices_later_than_fee(spark):
    t = dt.datetime(2024, 5, 1)
    listings = spark.createDataFrame([("A", D("1.00")), ("B", D("1.00")), ("C", None)],
                                     "asin string, comp_price decimal(12,2)").select(
        "asin", "comp_price", F.lit(None).cast("decimal(12,2)").alias("lowest_fba"),
        F.lit(None).cast("decimal(12,2)").alias("lowest_merch"))
    fresh = spark.createDataFrame([("A", t, t, None), ("B", t, t + dt.timedelta(hours=1), t), ("C", t, t, None)],
                                  "asin string, az_comp_price timestamp_ntz, az_lowest_offer timestamp_ntz, "
                                  "az_fees timestamp_ntz")
    assert [r["asin"] for r in fr.fees_due(listings, fresh).collect()] == ["A"]


def test_duplicate_flags(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "wm_id bigint, upc string")
    got = [r["dup"] for r in cat.mark_duplicate_upcs(df).orderBy("wm_id").collect()]
    assert got == [True, True, False, False, False]


def test_balances_clamp_after_summing(spark):
    skus = spark.createDataFrame([("S", 9, 9), ("T", 4, 5)], "sku string, enroute bigint, stock bigint")
    cols = ["bought", "received", "cancelled", "packed", "returned", "lost", "diff_channel"]
    purchases = spark.createDataFrame([("S", 5, 7), ("S", 4, None)], "sku string, bought int, received int") \
        .select("sku", *[F.col(c) if c in ("bought", "received") else F.lit(None).cast("int").alias(c) for c in cols])
    got = {r["sku"]: (r["enroute"], r["stock"]) for r in inv.inventory_balances(skus, purchases).collect()}
    assert got == {"S": (2, 7), "T": (4, 5)}


def test_union_new_keys_keeps_repeats(spark):
    left = spark.createDataFrame([(1,)], "k int")
    right = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    left_null = spark.createDataFrame([(None,)], "k int")
    assert sorted(r["k"] for r in fr.union_new_keys(left, right, "k").collect() if r["k"] is not None) == [1, 2, 2]
    assert fr.union_new_keys(left_null, spark.createDataFrame([(None,)], "k int"), "k").count() == 1


def test_expiry_text(spark):
    df = spark.createDataFrame([("3/5/2019 : 2, 12/1/2020:1",), ("  ",), ("2024-09-05:6; 8/22/24: 4",),
                                ("2/30/2025:1",), ("3/5/2019:x",)], "t string")
    got = [tuple(r["p"]) for r in df.select(inv.parse_expiry_text(F.col("t")).alias("p")).collect()]
    assert got[0] == ([(dt.date(2019, 3, 5), 2), (dt.date(2020, 12, 1), 1)], True)
    assert got[1] == ([], True)
    assert got[2] == ([(dt.date(2024, 9, 5), 6), (dt.date(2024, 8, 22), 4)], True)
    assert got[3][1] is False and got[4][1] is False


def test_sheet_dates(spark):
    df = spark.createDataFrame([("05/18/2024",), ("2024-04-06",), ("3/7/25",), ("13/01/2024",), ("soon",)], "t string")
    got = [r["d"] for r in df.select(sheet_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 5, 18), dt.date(2024, 4, 6), dt.date(2025, 3, 7), None, None]


def test_packing_adds_and_blank_is_null(spark):
    purchases = spark.createDataFrame([("P", None, 1, 0, None, "n")],
                                      "purchase_id string, packed int, labeled int, lost int, pack_date date, "
                                      "notes string")
    skus = spark.createDataFrame([("S", None)], "sku string, non_joliet boolean")
    edits = spark.createDataFrame(
        [(1, "packing", "P", "S", "3", "", "", "", "", "TRUE"), (2, "packing", "P", "S", "", "2", "", "5/1/24", "x", "")],
        "edit_id bigint, sheet string, purchase_id string, sku string, packing string, labeled string, lost string, "
        "pack_date string, notes string, non_joliet string")
    p, s = inv.apply_packing(purchases, skus, edits)
    row = p.first()
    assert (row["packed"], row["labeled"], row["lost"], row["pack_date"], row["notes"]) == \
        (3, 2, None, dt.date(2024, 5, 1), "x")
    assert s.first()["non_joliet"] is None


def test_unflagged_skus_not_in_semantics(spark):
    skus = spark.createDataFrame([("S1", "A"), ("S2", "B")], "sku string, asin string")
    clean = spark.createDataFrame([("A", "HazMat item")], "asin string, notes string")
    assert [r["asin"] for r in inv.unflagged_skus(skus, clean).collect()] == ["B"]
    poisoned = spark.createDataFrame([("A", "hazmat"), (None, "Restricted brand")], "asin string, notes string")
    assert inv.unflagged_skus(skus, poisoned).count() == 0


def product_xml(asin, inner=""):
    return f"<Product><Identifiers><MarketplaceASIN><ASIN>{asin}</ASIN></MarketplaceASIN></Identifiers>{inner}</Product>"


def test_candidate_features_of_ambiguous_results_only(spark):
    def relative(tag, asin):
        return f"<{tag}><Identifiers><MarketplaceASIN><ASIN>{asin}</ASIN></MarketplaceASIN></Identifiers></{tag}>"

    first = product_xml("A1", "<AttributeSets><ItemAttributes><Title>Mug</Title><Model>M1</Model><PackageQuantity>2</PackageQuantity>"
                              f"</ItemAttributes></AttributeSets><Relationships>{relative('VariationParent', 'P')}</Relationships>"
                              "<SalesRankings><SalesRank><ProductCategoryId>c</ProductCategoryId><Rank>7</Rank></SalesRank></SalesRankings>")
    second = product_xml("A2", f"<Relationships>{relative('VariationChild', 'C2')}{relative('VariationChild', 'C1')}</Relationships>")
    results = "".join(f'<GetMatchingProductForIdResult Id="{i}" IdType="UPC" status="Success"><Products>{p}</Products></GetMatchingProductForIdResult>'
                      for i, p in enumerate((first + second, product_xml("A3"))))
    row = {"kind": "match_xml", "request_key": "UPC", "payload": f"<R>{results}</R>", "seq": 4}
    got = rs.candidate_products(replies(spark, [row, row])).orderBy("product_pos").collect()
    assert [(r.asin, r.title, r.model, r.brand, r.package_quantity, r.var_parent, r.children, r.salesrank1, r.catid1) for r in got] == [
        ("A1", "Mug", "M1", None, "2", "P", "", 7, "c"), ("A2", None, None, None, None, None, "C2,C1", None, None)]


def test_recheck_lists_around_the_run_start(spark):
    before, start, after = T0 - dt.timedelta(seconds=1), T0, T0 + dt.timedelta(hours=1)
    stamps = [("A", before, before, before), ("B", start, after, before), ("C", after, after, None),
              ("D", None, before, before), ("E", after, after, start), ("F", before, before, before)]
    fresh = spark.createDataFrame(stamps, "asin string, az_comp_price timestamp_ntz, az_lowest_offer timestamp_ntz, az_fees timestamp_ntz")
    listed = spark.createDataFrame([(a,) for a in "ABCDEZ"], "asin string")
    got = sorted(tuple(r) for r in fr.shortlist_recheck_due(listed, fresh, start).collect())
    assert got == [("comp_price", "A"), ("fees", "B"), ("lowest_offer", "A"), ("lowest_offer", "D")]


def test_my_price_rule_on_generated_prices(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    import brute

    cents = st.one_of(st.none(), st.just(0), st.integers(min_value=1, max_value=500000))
    triples = st.lists(st.tuples(cents, cents, cents, cents), min_size=1, max_size=200)

    @settings(max_examples=15, deadline=None)
    @given(triples)
    def check(rows):
        def dec(c):
            return None if c is None else D(c) / 100
        data = [(i, *[dec(c) for c in row]) for i, row in enumerate(rows)]
        df = spark.createDataFrame(data, "i int, c decimal(12,2), f decimal(12,2), m decimal(12,2), s decimal(12,2)")
        got = {r["i"]: r["p"] for r in df.select(
            "i", F.coalesce(money.my_price(F.col("c"), F.col("f"), F.col("m")), F.col("s")).alias("p")).collect()}
        for i, c, f, m, s in data:
            assert got[i] == brute.selling_price(c, f, m, s), (c, f, m, s)

    check()
