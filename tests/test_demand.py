"""Restocking, sales estimates and matches by title against plain-Python restatements."""

import random
from bisect import bisect_right
from fractions import Fraction

import pytest

from conftest import data_dir
from flipline import jobs
from flipline.operators import demand
from flipline.operators.titles import match_by_title, most_alike, parts


def by(rows, key):
    return {r[key]: r for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restock_list_follows_from_the_figures_it_combines(spark, scale):
    tables = data_dir(scale)
    balances, supply = by(jobs.inventory_balances(spark, tables).collect(), "sku"), by(jobs.refresh_supply(spark, tables).collect(), "sku")
    sales = by(jobs.sku_performance(spark, tables).collect(), "sku")
    synced = by(jobs.sync_source_attributes(spark, tables).collect(), "asin")
    stored = by(spark.read.parquet(f"{tables}/listings.parquet").collect(), "asin")
    want = set()
    for sku, asin, _ in jobs.active_skus(spark, tables).collect():
        on_hand = sum(x or 0 for x in (balances[sku].enroute, balances[sku].stock, supply[sku].available, supply[sku].processing))
        profit = None
        if asin in stored:
            price, cost, fees = stored[asin].my_price, synced[asin].wm_price, stored[asin].fees_est
            profit = None if None in (price, cost, fees) or fees == -1 else price - cost - fees
        sold = sales[sku].monthly_sales
        good = profit is not None and profit > 0 and synced[asin].wm_instock
        want.add((sku, asin, on_hand, sold, profit, None if sold is None else max(sold - on_hand, 0) if good else 0))
    assert {tuple(r) for r in jobs.restock_list(spark, tables).collect()} == want


def test_what_is_worth_buying_again(spark):
    skus = spark.createDataFrame([("s", "a", 1, None, 2, 0), ("full", "a", 9, 9, 0, 0), ("new", "a", 0, 0, 0, 0), ("loss", "b", 0, 0, 0, 0), ("out", "c", 0, 0, 0, 0),
                                  ("unknown", "d", 0, 0, 0, 0), ("none", None, 0, 0, 0, 0)],
                                 "sku string, asin string, enroute long, stock long, available long, processing long")
    sold = spark.createDataFrame([(s, 10) for s in ("s", "full", "loss", "out", "unknown", "none")], "sku string, monthly_sales long")
    products = spark.sql("""select asin, wm_instock, cast(my_price as decimal(12,2)) my_price, cast(10 as decimal(12,2)) wm_price, cast(2 as decimal(12,2)) fees_est
        from values ('a', true, 15), ('b', true, 12), ('c', false, 15), ('d', null, 15) as t(asin, wm_instock, my_price)""")
    assert {r.sku: (r.on_hand, r.buy) for r in demand.restock_list(skus, sold, products).collect()} == {
        "s": (3, 7), "full": (18, 0), "new": (0, None), "loss": (0, 0), "out": (0, 0), "unknown": (0, 0), "none": (0, 0)}


def never_rising(points):
    """Least-squares fit that never rises: the rank where each step begins, and its exact height."""
    steps = []
    for rank in sorted({r for r, _ in points}):
        own = [n for r, n in points if r == rank]
        steps.append([rank, sum(own), len(own)])
        while len(steps) > 1 and Fraction(steps[-2][1], steps[-2][2]) <= Fraction(steps[-1][1], steps[-1][2]):
            _, total, n = steps.pop()
            steps[-1][1] += total
            steps[-1][2] += n
    return [s[0] for s in steps], [Fraction(s[1], s[2]) for s in steps]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_estimate_equals_pooling_in_order(spark, scale):
    tables = data_dir(scale)
    ranks = {r.asin: r.salesrank for r in jobs.sales_rank_ratio(spark, tables).collect()}
    nets = {r.asin: r.net for r in jobs.net_profit(spark, tables).collect()}
    points = [(ranks[r.asin], r.monthly_sales) for r in jobs.sku_performance(spark, tables).collect()
              if r.monthly_sales is not None and ranks.get(r.asin) is not None]
    begins, heights = never_rising(points)
    got = jobs.sales_estimate(spark, tables).collect()
    assert {r.asin for r in got} == set(ranks)
    for r in got:
        want = None if r.salesrank is None or not points else float(heights[max(bisect_right(begins, r.salesrank) - 1, 0)])
        assert r.salesrank == ranks[r.asin] and r.est_sales == (want if want is None else pytest.approx(want))
        assert r.est_profit == (None if want is None or nets[r.asin] is None else pytest.approx(want * float(nets[r.asin])))


def test_estimates_from_few_points(spark):
    ranked = spark.createDataFrame([(a, r, 30.0, 10.0, 5.0) for a, r in (("a", 0.1), ("b", 0.2), ("c", 0.3), ("d", None), ("e", 0.25))],
                                   "asin string, salesrank double, my_price double, wm_price double, fees_est double")
    skus = spark.createDataFrame([("s", "b"), ("t", "c"), ("u", None)], "sku string, asin string")
    for sales, want in (([], [None] * 5), ([("s", 8)], [8, 8, 8, None, 8]), ([("s", 8), ("t", 2), ("u", 99)], [8, 8, 2, None, 8]),
                        ([("s", 2), ("t", 8)], [5, 5, 5, None, 5])):
        curve = demand.sales_curve(skus, spark.createDataFrame(sales, "sku string, monthly_sales long"), ranked)
        got = demand.sales_estimate(ranked, curve).orderBy("asin").collect()
        assert [r.est_sales for r in got] == want
        assert [r.est_profit for r in got] == [None if w is None else 15 * w for w in want]


def test_names_and_titles(spark):
    catalog = spark.createDataFrame([(1, "Red Tea-Kettle 2", None), (2, "tea", "x1"), (3, "!!", None), (4, None, None), (5, "red kettle", "123"),
                                     (6, "Red kettle", None), (None, "kettle TEA red red", " ")], "wm_id long, name string, upc string")
    listings = spark.createDataFrame([("B2", "kettle, tea: RED", None), ("B1", "Red kettle tea", None), ("B3", None, None), ("B0", "tea and more", 6),
                                      (None, "tea", None)], "asin string, az_name string, wm_id long")
    got = {(r.wm_id, r.asin, r.az_name, r.score) for r in match_by_title(catalog, listings).collect()}
    assert got == {(1, "B1", "Red kettle tea", 0.75), (2, None, None, None), (3, None, None, None), (None, "B1", "Red kettle tea", 1.0)}
    assert {r.asin for r in match_by_title(catalog, listings.limit(0)).collect()} == {None}


def test_short_and_long_titles_equal_all_comparisons(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(70)]
    titles = [sorted(rng.sample(vocabulary, rng.choice((1, 3, 6, 13, 14, 15, 16, 20, 21, 24, 40, 41, 44)))) for _ in range(120)]
    names = [sorted({w for w in rng.choice(titles) if rng.random() < .8} | set(rng.sample(vocabulary, rng.randrange(4)))) for _ in range(120)]
    sets = [spark.createDataFrame([(i, s) for i, s in enumerate(x) if s], "number long, words array<string>") for x in (names, titles)]
    want = set()
    for i, n in enumerate(names):
        score, title = max((len({*n} & {*t}) / len({*n} | {*t}), -j) for j, t in enumerate(titles))
        want |= {(i, -title, score)} if score >= 0.5 else set()
    found = most_alike(*sets)
    assert {(r.number, r.title, r.score) for r in found.collect()} == want
    assert "BroadcastHashJoin [part" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_name_meets_one_title_for_each_of_its_parts(spark):
    titles = spark.createDataFrame([(i, ["pack", "tea", f"x{i}"]) for i in range(300)], "number long, words array<string>")
    assert parts(titles).groupBy("part").count().where("count > 1").collect() == [("pack tea", 300)]
