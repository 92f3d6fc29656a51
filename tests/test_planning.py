"""The crawl plan, the budget timeline, variation families and candidate links against plain-Python restatements."""

import datetime as dt
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flipline import jobs
from flipline.operators import ordering, usage
from flipline.operators.families import variation_families
from flipline.operators.linkage import link_probability


def test_sums_across_blocks(spark):
    rows = spark.range(1, 3 * ordering.BLOCK + 6).withColumn("v", F.col("id") % 7)
    got = {r.id: r.before for r in ordering.sum_before(rows, "id", "v", "before").collect()}
    total = 0
    for i in range(1, 3 * ordering.BLOCK + 6):
        assert got[i] == total
        total += i % 7


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_budget_timeline_equals_summing_up_every_day(spark, scale):
    tables = data_dir(scale)
    buckets = {r.bucket_start: r.num_queries for r in jobs.usage_buckets(spark, tables).collect()}
    day = dt.timedelta(days=1)
    want = {(s, n, u := sum(m for t, m in buckets.items() if s - day < t <= s), u >= 4750) for s, n in buckets.items()}
    assert {tuple(r) for r in jobs.budget_timeline(spark, tables).collect()} == want


def test_budget_reached(spark):
    start = dt.datetime(2024, 3, 30, 23, 55)
    rows = [(start, 4000), (start + dt.timedelta(hours=23, minutes=55), 750), (start + dt.timedelta(days=1), 749)]
    got = usage.budget_timeline(spark.createDataFrame(rows, "bucket_start timestamp_ntz, num_queries long")).orderBy("bucket_start").collect()
    assert [(r.used, r.over_budget) for r in got] == [(4000, False), (4750, True), (1499, False)]


def families(parents):
    """Each listing's family, by following its parents one by one."""
    out = {}
    for asin in parents:
        way, at = [asin], asin
        while parents.get(at) and parents[at] not in way:
            at = parents[at]
            way.append(at)
        loop = parents.get(at) and way[way.index(parents[at]):]
        out[asin] = min(loop) if loop else at
    return {a: (f, Counter(out.values())[f]) for a, f in out.items()}


def test_variation_families_follow_every_chain(spark):
    rng = np.random.default_rng(9)
    parents = {f"c{i:04d}": f"c{i + 1:04d}" for i in range(1000)}  # ends in an ASIN that isn't listed
    parents |= {f"loop{i}": f"loop{(i + 1) % 7}" for i in range(7)} | {f"a{i:03d}": f"a{i + 1:03d}" for i in range(300)}
    parents |= {"a300": "loop3", "self": "self", "child": "self", "none": None, "blank": "", "b": "none", "case": "NONE"}
    parents |= {f"r{i}": f"r{rng.integers(0, 400)}" if rng.random() < .9 else None for i in range(300)}
    frame = spark.createDataFrame(list(parents.items()), "asin string, var_parent string")
    got = variation_families(frame).collect()
    assert {r.asin: (r.family, r.members) for r in got} == families(parents) and len(got) == len(parents)
    assert variation_families(frame.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_variation_families_of_listings(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/listings.parquet").to_pylist()
    got = {r.asin: (r.family, r.members) for r in jobs.variation_families(spark, data_dir(scale)).collect()}
    assert got == families({r["asin"]: r["var_parent"] for r in rows})


def test_links_are_learned_without_labels(spark):
    rng = np.random.default_rng(10)
    kinds = [f"{a} {b}" for a in ("soft", "large", "oak", "blue", "steel") for b in ("chair", "lamp", "shelf", "mirror", "stool", "rug")]
    items = [(f"{kinds[rng.integers(0, 30)]} {rng.integers(1, 90)} cm", f"maker {rng.integers(0, 12)}", f"X{rng.integers(0, 10 ** 6)}") for _ in range(400)]
    rows = []
    for i, ours in enumerate(items):
        for j in (i, (i + 1) % 400, (i + 2) % 400):
            name, brand, model = items[j]
            theirs = ("New " + name.upper() + " ", None if rng.random() < .3 else f" {brand}", None if rng.random() < .5 else model)
            rows.append((i, j, *zip(ours, theirs)))
    rows.append((-1, -1, (None, None), (None, "x"), ("y", None)))
    pair = "struct<ours: string, theirs: string>"
    frame = spark.createDataFrame(rows, f"a long, b long, name {pair}, brand {pair}, model {pair}")
    got = link_probability(frame).collect()
    assert np.mean([(r.probability > .5) == (r.a == r.b) for r in got]) > .98 and all(0 <= r.probability <= 1 for r in got)
    assert len(got) == len(rows) and link_probability(frame.limit(0)).count() == 0


def test_ambiguous_candidates_get_a_probability(spark):
    tables = data_dir("sf0.1")
    links = jobs.link_candidates(spark, tables).collect()
    assert len(links) == len({(r.wm_id, r.asin) for r in links}) > 0 and all(r.probability is not None for r in links)
    assert {r.wm_id for r in links} == {r.wm_id for r in jobs.resolve_candidates(spark, tables).collect()}
