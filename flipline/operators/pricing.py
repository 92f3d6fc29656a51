"""Prices, fees, net profit, source attributes and sales-rank ratios on products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.functions import money as m
from flipline.functions.departments import department_map, department_names
from flipline.functions.text import stock_flag, text_bool
from flipline.operators.merge import left_join_skipping_null_keys
from flipline.sources.responses import RANK_SLOT_NAMES

PRICE_OBS_COLUMNS = ("comp_price", "trade_in", *RANK_SLOT_NAMES)
OFFER_OBS_COLUMNS = ("lowest_fba", "lowest_merch")
FEE_OBS_COLUMNS = ("my_price", "fees_est")

#: Fulfilment channel values in lowest-offer replies: marketplace-fulfilled and merchant-fulfilled.
FBA_CHANNEL = "Amazon"
MERCHANT_CHANNEL = "Merchant"


def lowest_offers(offers: DataFrame) -> DataFrame:
    """Lowest landed price per (reply, ASIN) for marketplace-fulfilled and
    merchant-fulfilled offers; other channels and null prices are ignored."""
    return offers.groupBy("seq", "asin").agg(
        F.min(F.when(F.col("channel") == FBA_CHANNEL, F.col("price"))).alias("lowest_fba"),
        F.min(F.when(F.col("channel") == MERCHANT_CHANNEL, F.col("price"))).alias("lowest_merch"))


def competing_offers(offers: DataFrame) -> DataFrame:
    """``asin`` and ``competition``: how many offers its newest result lists."""
    results = offers.groupBy("asin", "seq", "result_pos").agg(F.count("offer_pos").alias("n"))
    return results.groupBy("asin").agg(F.max_by("n", F.struct("seq", "result_pos")).alias("competition"))


def fee_estimates(fee_results: DataFrame) -> DataFrame:
    """Fee replies as observations: echoed listing price and total fee, or
    ``-1.00`` on an item error."""
    return fee_results.select(
        "seq", "asin", F.col("listing_price").alias("my_price"),
        F.when(F.col("error_code") != "", F.lit(m.FAILED_FEE).cast(m.MONEY))
        .otherwise(F.col("total_fees")).cast(m.MONEY).alias("fees_est")).dropDuplicates(["seq"])


def with_my_price(products: DataFrame) -> DataFrame:
    """Recompute ``my_price``; rows with no price input keep the stored value."""
    price = m.my_price(F.col("comp_price"), F.col("lowest_fba"), F.col("lowest_merch"))
    return products.withColumn("my_price", F.coalesce(price, F.col("my_price")))


def with_net(products: DataFrame) -> DataFrame:
    """Recompute ``net = my_price - wm_price - fees_est`` (null on failed fees)."""
    return products.withColumn("net", m.net_profit(F.col("my_price"), F.col("wm_price"), F.col("fees_est")))


def fee_requests(products: DataFrame) -> DataFrame:
    """(ASIN, price) fee requests for products whose price is known and not zero."""
    priced = with_my_price(products)
    return priced.where(F.col("my_price").isNotNull() & (F.col("my_price") != 0)) \
        .select("asin", F.col("my_price").alias("price"))


def sync_source_attributes(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Copy the source price and three-valued stock and shipping flags onto
    products by ``wm_id``; unmatched products keep stored values."""
    src = catalog.select(F.col("wm_id").alias("__src_id"), F.col("price").alias("__price"),
                         stock_flag(F.col("in_stock")).alias("__instock"),
                         text_bool(F.col("free_ship")).alias("__ship"), F.lit(True).alias("__matched"))
    joined = left_join_skipping_null_keys(products, src, F.col("wm_id"), "__src_id")
    hit = F.col("__matched").isNotNull()
    return joined.withColumn("wm_price", F.when(hit, F.col("__price")).otherwise(F.col("wm_price"))) \
        .withColumn("wm_instock", F.when(hit, F.col("__instock")).otherwise(F.col("wm_instock"))) \
        .withColumn("free_ship", F.when(hit, F.col("__ship")).otherwise(F.col("free_ship"))) \
        .select(*products.columns)


def sales_rank_ratio(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Department and rank ratio from the first rank slot whose category maps to
    a department: ``rank / num_products``.  Rows without ``catid1`` keep their
    stored values; no mapped slot, or a department without a size, gives null.

    The department sizes are cut to the mapped department names before the
    join, so the broadcast side is bounded by the map, not by the data.
    """
    dmap = department_map()
    dept = None
    rank = None
    for i in range(1, 5):
        hit = F.try_element_at(dmap, F.col(f"catid{i}"))
        dept = hit if dept is None else F.coalesce(dept, hit)
    for i in range(4, 0, -1):
        hit = F.try_element_at(dmap, F.col(f"catid{i}")).isNotNull()
        rank = F.when(hit, F.col(f"salesrank{i}")) if rank is None else F.when(hit, F.col(f"salesrank{i}")).otherwise(rank)
    sizes = departments.where(F.col("dept_name").isin(*department_names())).select(
        F.col("dept_name").alias("__dept"), F.col("num_products").alias("__size"))
    ranked = products.withColumn("__new_dept", dept).withColumn("__rank", rank)
    joined = ranked.join(F.broadcast(sizes), F.col("__new_dept") == F.col("__dept"), "left")
    ratio = F.try_divide(F.col("__rank").cast("double"), F.col("__size").cast("double"))
    has_cat = F.col("catid1").isNotNull()
    return joined.withColumn("dept", F.when(has_cat, F.col("__new_dept")).otherwise(F.col("dept"))) \
        .withColumn("salesrank", F.when(has_cat, ratio).otherwise(F.col("salesrank"))) \
        .select(*products.columns)


def observations(price_obs: DataFrame | None = None, offer_obs: DataFrame | None = None,
                 fee_obs: DataFrame | None = None, keys: Sequence[str] = ("asin",)) -> DataFrame:
    """The newest observation of each kind per ASIN (or per value of ``keys``), in one row.

    All kinds are reduced in a single aggregation (``max_by`` on ``seq``), so
    applying them is one join, not one per kind.  A null group means the ASIN
    has no observation of that kind.
    """
    groups = (("p", price_obs, PRICE_OBS_COLUMNS), ("o", offer_obs, OFFER_OBS_COLUMNS),
              ("f", fee_obs, FEE_OBS_COLUMNS))
    parts = [(tag, cols, df) for tag, df, cols in groups if df is not None]
    if not parts:
        raise ValueError("no observations given")
    schema_of = {}
    for tag, cols, df in parts:
        schema_of[tag] = df.select(F.struct(*cols).alias("s")).schema["s"].dataType
    unioned = None
    for tag, cols, df in parts:
        row = [*map(F.col, keys), F.col("seq").cast("bigint").alias("seq"), F.lit(tag).alias("__kind")]
        for t2, c2, _ in parts:
            if t2 == tag:
                row.append(F.struct(*cols).alias(f"__{t2}"))
            else:
                row.append(F.lit(None).cast(schema_of[t2]).alias(f"__{t2}"))
        sel = df.select(*row)
        unioned = sel if unioned is None else unioned.unionByName(sel)
    aggs = [F.max_by(F.col(f"__{tag}"), F.when(F.col("__kind") == tag, F.col("seq"))).alias(f"__{tag}")
            for tag, _, _ in parts]
    aggs += [F.max(F.when(F.col("__kind") == tag, F.lit(True))).alias(f"__has_{tag}") for tag, _, _ in parts]
    return unioned.groupBy(*keys).agg(*aggs)


def apply_observations(products: DataFrame, obs: DataFrame, marker: str | None = None) -> DataFrame:
    """Update-only: each kind of observation overwrites its columns (nulls too)
    on products that have one; observations of unknown ASINs are ignored.

    With ``marker``, a boolean column of that name tells which products got
    any observation.
    """
    tags = [c[len("__has_"):] for c in obs.columns if c.startswith("__has_")]
    joined = products.join(obs, "asin", "left")
    cols_of = {"p": PRICE_OBS_COLUMNS, "o": OFFER_OBS_COLUMNS, "f": FEE_OBS_COLUMNS}
    out = joined
    for tag in tags:
        has = F.coalesce(F.col(f"__has_{tag}"), F.lit(False))
        for c in cols_of[tag]:
            out = out.withColumn(c, F.when(has, F.col(f"__{tag}.{c}")).otherwise(F.col(c)))
    keep = list(products.columns)
    if marker:
        out = out.withColumn(marker, F.coalesce(*[F.col(f"__has_{t}") for t in tags], F.lit(False)))
        keep.append(marker)
    return out.select(*keep)


def profit_by_department(products: DataFrame) -> DataFrame:
    """Per department: profitable listings, their total and average net, and
    the best (lowest) rank ratio among them.  Listings without a department
    are reported under a null department."""
    profitable = products.where(F.col("net") > 0)
    return profitable.groupBy("dept").agg(
        F.count(F.lit(1)).alias("profitable"),
        F.sum("net").alias("total_net"),
        F.bround(F.avg("net"), 2).cast(m.MONEY).alias("avg_net"),
        F.min("salesrank").alias("best_ratio"))


def upsert_and_observe(products: DataFrame, changes: DataFrame, obs: DataFrame,
                       first_columns, last_columns) -> DataFrame:
    """Upsert match ``changes`` and apply the newest ``obs`` in one pass.

    Same result as an upsert followed by :func:`apply_observations`, but the
    two small change sets are combined first, so the products table is joined
    (and shuffled) once instead of twice.  ``first_columns`` keep a stored
    value; ``last_columns`` take the match's; observations then overwrite
    their columns for every product that exists after the upsert.
    """
    match_cols = [c for c in changes.columns if c != "asin"]
    ch = changes.select("asin", *[F.col(c).alias(f"{c}__m") for c in match_cols], F.lit(True).alias("__m"))
    combined = ch.join(obs, "asin", "full_outer")
    joined = products.withColumn("__old", F.lit(True)).join(combined, "asin", "full_outer") \
        .where(F.col("__old").isNotNull() | F.col("__m").isNotNull())
    old, matched = F.col("__old").isNotNull(), F.col("__m").isNotNull()
    tags = [c[len("__has_"):] for c in obs.columns if c.startswith("__has_")]
    cols_of = {"p": PRICE_OBS_COLUMNS, "o": OFFER_OBS_COLUMNS, "f": FEE_OBS_COLUMNS}
    out = []
    for c in products.columns:
        if c == "asin":
            out.append(F.col("asin"))
            continue
        value = F.col(c)
        if c in first_columns:
            value = F.when(old, F.col(c)).otherwise(F.col(f"{c}__m"))
        elif c in last_columns:
            value = F.when(matched, F.col(f"{c}__m")).otherwise(F.col(c))
        for tag in tags:
            if c in cols_of[tag]:
                value = F.when(F.coalesce(F.col(f"__has_{tag}"), F.lit(False)), F.col(f"__{tag}.{c}")).otherwise(value)
        out.append(value.cast(products.schema[c].dataType).alias(c))
    return joined.select(*out)
