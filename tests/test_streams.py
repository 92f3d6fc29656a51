"""Streams equal their batch jobs, across batch boundaries, restarts and re-deliveries."""

import os
import tempfile
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from compare import diff, rows_of_spark
from conftest import data_dir
from flipline import jobs
from flipline.operators import freshness as fr
from flipline.operators import usage as us
from flipline.sources.tables import materialize
from flipline.streaming import jobs as streams

CATALOG_COLUMNS = ["wm_id", "fetched", "name", "price", "upc", "model", "brand", "in_stock", "avail_online",
                   "free_ship", "clearance", "path", "dup", "last_matched"]


def land_in_parts(source: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files ordered by seq, each in its own folder."""
    table = pq.read_table(source).sort_by("seq")
    size = -(-table.num_rows // parts)
    folder = tempfile.mkdtemp(prefix="landed-")
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_replies_land_once(spark, tables):
    responses, path = spark.read.parquet(f"{tables}/responses.parquet"), f"{tempfile.mkdtemp(prefix='landing-')}/landed"
    for part in (responses.where("seq < 30"), responses, responses):
        streams.land_replies(part, path)
    assert spark.read.parquet(path).count() == responses.count()
    assert {"kind", "day"} <= set(spark.read.parquet(path).columns)


def flips(catalog, replies):
    """Every change of a flag, from flagging the whole catalog after each reply; ``replies`` maps seq to {wm_id: upc}."""
    upcs, out = dict(catalog), []

    def flags():
        held = Counter(u for u in upcs.values() if u is not None)
        return {i: held[u] > 1 for i, u in upcs.items()}

    before = flags()
    for seq in sorted(replies):
        upcs.update(replies[seq])
        after = flags()
        out += [(seq, i, upcs[i], dup) for i, dup in after.items() if dup != before.get(i, False)]
        before = after
    return sorted(out)


def test_flag_changes_equal_flagging_after_every_reply(spark):
    from flipline.operators import catalog as cat
    from flipline.operators import duplicates as dups
    rng = np.random.default_rng(8)
    upcs = ["a", "b", "c", "d", None]
    catalog = {i: upcs[int(rng.integers(0, 5))] for i in range(12)}
    replies = {seq: {int(i): upcs[int(rng.integers(0, 5))] for i in rng.integers(0, 18, int(rng.integers(1, 6)))} for seq in range(120)}
    frame = spark.createDataFrame(list(catalog.items()), "wm_id long, upc string")
    holders, got = cat.mark_duplicate_upcs(frame), []
    for start, end in ((0, 1), (1, 40), (40, 120)):  # batches of different sizes
        rows = [(s, i, u) for s in range(start, end) for i, u in replies[s].items()]
        items = spark.createDataFrame(rows, "seq long, wm_id long, upc string")
        changes = dups.flag_changes(holders, items)
        got += [tuple(r) for r in changes.collect()]
        holders = materialize(dups.new_holders(holders, items, changes))
    assert sorted(got) == flips(catalog, replies)
    flagged = cat.mark_duplicate_upcs(holders.drop("dup"))
    assert rows_of_spark(holders.select("wm_id", "upc", "dup")) == rows_of_spark(flagged.select("wm_id", "upc", "dup"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_of_flag_changes_across_restarts(spark, scale):
    tables = data_dir(scale)
    replies = {}
    rows = pq.read_table(f"{tables}/responses.parquet").to_pylist()
    for item in brute.search_json(rows) + brute.search_xml(rows):
        if item[2] is not None:
            replies.setdefault(item[0], {})[item[2]] = item[5]
    catalog = {r["wm_id"]: r["upc"] for r in pq.read_table(f"{tables}/source_catalog.parquet").to_pylist()}
    want = flips(catalog, replies)
    parts = land_in_parts(f"{tables}/responses.parquet", 3)
    landing, state = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "stream-state-"))
    for part in parts:
        os.link(part, os.path.join(landing, os.path.basename(part)))
        got = streams.stream_duplicate_flags(spark, landing, spark.read.parquet(f"{tables}/source_catalog.parquet"), state)
    assert sorted(tuple(r) for r in got.select("seq", "wm_id", "upc", "dup").collect()) == want and want
    assert rows_of_spark(jobs.stream_duplicate_flags(spark, tables).select("seq", "wm_id", "upc", "dup")) == rows_of_spark(got.select("seq", "wm_id", "upc", "dup"))


def test_stream_usage_counts_redelivered_rows_once(spark, tables):
    parts = land_in_parts(f"{tables}/responses.parquet", 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    for p in parts:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    # The first part lands a second time under another name: a re-delivery.
    os.link(parts[0], os.path.join(landing, "part-999.parquet"))
    got = streams.stream_usage(spark, landing, tempfile.mkdtemp(prefix="stream-state-"), max_files=1)
    responses = spark.read.parquet(f"{tables}/responses.parquet")
    want = us.usage_buckets(us.source_calls(responses))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_fees_due_equals_batch(spark, tables):
    listings = spark.read.parquet(f"{tables}/listings.parquet")
    freshness = spark.read.parquet(f"{tables}/freshness.parquet")
    got = streams.stream_fees_due(spark, f"{tables}/freshness.parquet", listings,
                                  tempfile.mkdtemp(prefix="stream-state-"))
    assert rows_of_spark(got) == rows_of_spark(fr.fees_due(listings, freshness))


def test_stream_fees_due_resumes_from_checkpoint(spark, tables):
    listings = spark.read.parquet(f"{tables}/listings.parquet")
    freshness = spark.read.parquet(f"{tables}/freshness.parquet")
    table = pq.read_table(f"{tables}/freshness.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    streams.stream_fees_due(spark, landing, listings, state)
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    got = streams.stream_fees_due(spark, landing, listings, state)
    assert rows_of_spark(got) == rows_of_spark(fr.fees_due(listings, freshness))


def fee_periods(responses, fees, landings, listings):
    """Every (asin, due_at, done_at), by going through each ASIN's stamps in the order of time."""
    priced = {r["asin"] for r in listings if any(r[c] is not None for c in ("comp_price", "lowest_fba", "lowest_merch"))}
    stamps, landed = {}, {r["seq"]: r["fetched_at"] for r in landings}
    for r in responses:
        if r["kind"] in ("price_xml", "offers_xml"):
            for asin in r["request_ids"] or []:
                stamps.setdefault(asin, set()).add((r["fetched_at"].replace(microsecond=0), r["kind"]))
    for r in fees:
        if r["seq"] in landed:
            stamps.setdefault(r["asin"], set()).add((landed[r["seq"]].replace(microsecond=0), "fee"))
    out = []
    for asin in priced & set(stamps):
        last, due = {}, False
        for at in sorted({t for t, _ in stamps[asin]}):
            last.update({kind: t for t, kind in stamps[asin] if t == at})
            prices = [last.get("price_xml"), last.get("offers_xml")]
            now = None not in prices and ("fee" not in last or min(prices) > last["fee"])
            if now and not due:
                out.append((asin, at, min((t for t, kind in stamps[asin] if kind == "fee" and t > at), default=None)))
            due = now
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_fee_periods_whatever_the_order_of_files(spark, scale):
    tables, names = data_dir(scale), ("responses", "fee_results", "fee_landings", "listings")
    want = fee_periods(*[pq.read_table(f"{tables}/{n}.parquet").to_pylist() for n in names])
    state = tempfile.mkdtemp(prefix="stream-state-")
    folders = [tempfile.mkdtemp(prefix="landing-") for _ in range(3)]
    parts = [land_in_parts(f"{tables}/{n}.parquet", 3)[::-1] for n in names[:3]]
    for step in range(3):  # the newest replies land first
        for folder, files in zip(folders, parts):
            os.link(files[step], os.path.join(folder, f"{step}.parquet"))
        got = streams.fees_due_events(spark, *folders, spark.read.parquet(f"{tables}/listings.parquet"), state, max_files=1)
    assert sorted(map(tuple, got.collect()), key=repr) == want and want
