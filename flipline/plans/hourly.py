"""The discovery run repeated for every hour, each on the products the one before left.

Rewriting the products table once an hour would cost as many passes as there are
hours.  Instead the readings of all hours are put on one timeline per ASIN, where
each reading holds until the next one of its kind.  Readings travel as structs, so
that one with nulls replaces what was there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipline.functions import money as m
from flipline.functions.text import clean_upc
from flipline.functions.timefn import floor_hour, ntz
from flipline.operators import catalog as cat
from flipline.operators import matching as mt
from flipline.operators import pricing as pr
from flipline.operators.merge import INSERT_ONLY
from flipline.sources import responses as rs
from flipline.sources.responses import RANK_SLOT_NAMES
from flipline.sources.tables import SnapshotStore, materialize

#: The columns of products by the reading that sets them together.
GROUPS = {
    "identity": tuple(c for c, policy in mt.PRODUCT_POLICIES.items() if policy == INSERT_ONLY),
    "source": ("wm_price", "wm_instock", "free_ship", "var_parent"),
    "buy_box": ("comp_price", "trade_in"),
    "offers": pr.OFFER_OBS_COLUMNS,
    "fee": ("fees_est",),
    "own": ("my_price",),
    "ranks": RANK_SLOT_NAMES,
}
CHANGES = ("run_hour", "asin", "change", "net")
#: Finished runs: the hour they reached, the digest of what they read, and where their tables are.
RUNS = "hour timestamp_ntz, digest bigint, finished_at timestamp, products string, changes array<string>"


def _group(name: str, source: str = "") -> Column:
    return F.struct(*[F.col(source + c).alias(c) for c in GROUPS[name]])


def hourly_readings(responses: DataFrame, fees: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each ``hour`` said of each ``asin``: a struct per group of columns, null if it said nothing.

    ``fees`` are fee replies with their ``hour``.  Matches are by UPC, to items with a
    valid UPC that no other item has.
    """
    flagged = cat.mark_duplicate_upcs(catalog)
    items = flagged.where(clean_upc(F.col("upc")).isNotNull() & ~F.col("dup"))
    hours = responses.select("seq", floor_hour(F.col("fetched_at")).alias("hour")).dropDuplicates(["seq"])
    keys = ["asin", "hour"]
    matched = mt.route_matches(mt.match_by_upc(rs.ingest_matches(responses).join(hours, "seq"), items, responses))
    changes = mt.product_changes(matched.where("route = 'unique'"), keys).select(
        *keys, _group("identity").alias("identity"), _group("source").alias("source"), _group("ranks").alias("matched_ranks"))
    seen = pr.observations(rs.ingest_competitive_prices(responses).join(hours, "seq"),
                           pr.lowest_offers(rs.ingest_offers(responses)).join(hours, "seq"),
                           pr.fee_estimates(fees).join(fees.select("seq", "hour").dropDuplicates(["seq"]), "seq"), keys)
    price, offer, fee = (F.col(f"__has_{tag}") for tag in "pof")
    seen = seen.select(
        *keys, F.when(price, _group("buy_box", "__p.")).alias("buy_box"), F.when(offer, _group("offers", "__o.")).alias("offers"),
        F.when(fee, _group("fee", "__f.")).alias("fee"), F.when(fee, _group("own", "__f.")).alias("own"),
        F.when(price, _group("ranks", "__p.")).alias("seen_ranks"))
    return changes.join(seen, keys, "full_outer").withColumn("ranks", F.coalesce("seen_ranks", "matched_ranks")).drop("seen_ranks", "matched_ranks")


def timeline(products: DataFrame, readings: DataFrame, first_hour) -> DataFrame:
    """Every product after each hour that said something of it: ``net``, whether that is a profit
    (``good``) and was one ``before``, and for the last hour all its columns.

    Stored products come first, without an hour.  The run of ``first_hour`` recomputes all of
    them.  Readings of an ASIN from before its first match are lost, as there is no product yet.
    """
    stored = products.select("asin", *[_group(g).alias(g) for g in GROUPS], F.struct("dept", "salesrank", "net").alias("stored"))
    recomputed = products.select("asin", ntz(first_hour).alias("hour"))
    rows = readings.join(recomputed, ["asin", "hour"], "full_outer").unionByName(stored, allowMissingColumns=True)
    in_order = Window.partitionBy("asin").orderBy(F.col("hour").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def held(column) -> Column:
        return F.last(column, ignorenulls=True).over(so_far)

    rows = rows.withColumn("exists", F.max(F.col("identity").isNotNull()).over(so_far)).where("exists").drop("exists")
    rows = rows.withColumns({g: held(g) for g in GROUPS if g not in ("identity", "own")} | {
        "identity": F.first("identity", ignorenulls=True).over(so_far), "stored_before": held("stored")})
    # Without any price input our price stays as it was, unless a fee reply echoed another.
    price = m.my_price(F.col("buy_box.comp_price"), F.col("offers.lowest_fba"), F.col("offers.lowest_merch"))
    is_stored = F.col("hour").isNull()
    own = F.when(~is_stored & price.isNotNull(), F.struct(price.alias("my_price"))).otherwise(F.col("own"))
    rows = rows.withColumn("own", own).withColumn("own", held("own"))
    # The department comes from the newest ranks that have a category.
    rows = rows.withColumn("rated", held(F.when(F.col("ranks.catid1").isNotNull(), F.col("ranks"))))
    net = F.when(is_stored, F.col("stored.net")).otherwise(m.net_profit(F.col("own.my_price"), F.col("source.wm_price"), F.col("fee.fees_est")))
    rows = rows.withColumn("net", net).withColumn("good", F.coalesce(F.col("net") > 0, F.lit(False)))
    state = F.struct(*GROUPS, "rated", F.col("stored_before").alias("stored"))
    return rows.select("asin", "hour", "net", "good", F.lag("good", 1, False).over(in_order).alias("before"),
                       F.when(F.lead("asin").over(in_order).isNull(), state).alias("state"))


def last_products(line: DataFrame, departments: DataFrame, columns: list[str]) -> DataFrame:
    """The products table after the last hour of a :func:`timeline`."""
    last = line.where("state is not null")
    rated = last.select("asin", "state", "net", "state.stored.dept", "state.stored.salesrank", "state.rated.*")
    rated = pr.sales_rank_ratio(rated, departments)
    groups = [F.col(f"state.{g}.{c}").alias(c) for g, names in GROUPS.items() for c in names]
    return rated.select("asin", *groups, "net", "dept", "salesrank").select(*columns)


def _digest(rows: DataFrame) -> Column:
    return F.coalesce(F.bit_xor(F.xxhash64(*rows.columns)), F.lit(0))


def _newest_run(store: SnapshotStore, arrivals: DataFrame, tables: int):
    """The furthest finished run that had read just what now lies before its end, or None."""
    try:
        runs = store.spark.read.schema(RUNS).parquet(f"{store.root}/hourly_runs")
        runs = runs.withColumn("run", F.monotonically_increasing_id())
        # No join on equality, but both sides are short: a row a start of this job, and a row an hour.
        hours = arrivals.groupBy("hour").agg(F.bit_xor("reply").alias("reply")).withColumnRenamed("hour", "at")
        read = runs.join(hours, F.col("at") <= F.col("hour")).groupBy("run").agg(F.bit_xor("reply").alias("read"))
        same = runs.join(read, "run").where(F.col("read").bitwiseXOR(F.lit(tables)) == F.col("digest"))
        return same.orderBy(F.desc("hour"), F.desc("finished_at")).first()
    except AnalysisException:  # the first start
        return None


def hourly_discovery(store: SnapshotStore, responses: DataFrame, fee_results: DataFrame, fee_landings: DataFrame,
                     catalog: DataFrame, listings: DataFrame, departments: DataFrame, until=None) -> DataFrame:
    """Run discovery for every hour in which replies were fetched; returns when listings became
    (``gained``) or stopped being (``lost``) profitable, with the ``net`` after that hour's run.

    The products after the last hour and the list of changes are stored.  The next start
    continues there with later hours only.  If a reply has since landed for an earlier hour, or
    a stored table has changed, it goes back to the newest start that isn't affected, so the
    result always is that of the given tables.  ``until`` ends the run after that hour.
    Repeated rows count once; fee replies without a landing time are left out.
    """
    fees = fee_results.join(fee_landings.select("seq", "fetched_at"), "seq").withColumn("hour", floor_hour(F.col("fetched_at")))
    replies = responses.select("seq", "kind", "request_id", "fetched_at")
    arrived = replies.unionByName(fees.select("seq", F.lit("fee").alias("kind"), F.col("asin").alias("request_id"), "fetched_at")).distinct()
    arrivals = materialize(arrived.select(floor_hour(F.col("fetched_at")).alias("hour"), F.xxhash64(*arrived.columns).alias("reply")))
    tables = 0
    for table in (catalog, listings, departments):
        tables ^= table.agg(_digest(table)).first()[0]
    done = _newest_run(store, arrivals, tables)
    later = F.lit(True) if done is None else F.col("hour") > ntz(done.hour)
    if until is not None:
        later &= F.col("hour") <= ntz(until)
    span = arrivals.where(later).agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    pieces = list(done.changes) if done else []
    if span.first is not None:
        products = store.spark.read.parquet(done.products) if done else listings
        hour = F.col("hour")
        fresh = responses.withColumn("hour", floor_hour(F.col("fetched_at"))).where(later).drop("hour")
        line = materialize(timeline(products, hourly_readings(fresh, fees.where(later), catalog), span.first))
        store.write("hourly_products", last_products(line, departments, listings.columns))
        changes = line.where(hour.isNotNull() & (F.col("good") != F.col("before"))).select(
            hour.alias("run_hour"), "asin", F.when(F.col("good"), "gained").otherwise("lost").alias("change"), "net")
        store.write("hourly_changes", changes)
        pieces.append(store.path("hourly_changes"))
        digest = arrivals.where(hour <= ntz(span.last)).agg(F.coalesce(F.bit_xor("reply"), F.lit(0))).first()[0] ^ tables
        row = store.spark.createDataFrame([(span.last, digest, None, store.path("hourly_products"), pieces)], RUNS)
        row.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store.root}/hourly_runs")
    if not pieces:
        return store.spark.createDataFrame([], "run_hour timestamp_ntz, asin string, change string, net decimal(12,2)")
    return store.spark.read.parquet(*pieces).select(*CHANGES)
