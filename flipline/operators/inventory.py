"""Purchases, SKUs and stock balances, and the spreadsheet edits that feed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flipline.functions.text import blank_to_null, sheet_date, sheet_flag, sheet_int
from flipline.functions.timefn import AS_OF, ntz
from flipline.operators.merge import OVERWRITE, latest_per_key, merge, update_only
from flipline.operators.ordering import global_row_number

SKU_FLAGS = ("fragile", "polybag", "expire", "ingredients", "discontinue", "edit", "non_joliet")
LOT_TYPE = "array<struct<expires:date,qty:int>>"


def _n(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def enroute_term() -> Column:
    """Units of one purchase lot still on the way (may be negative)."""
    return _n("bought") - _n("received") - _n("cancelled")


def stock_term() -> Column:
    """Units of one purchase lot received and not yet gone (may be negative)."""
    return _n("received") - _n("packed") - _n("returned") - _n("lost") - _n("diff_channel")


def active_skus(skus: DataFrame) -> DataFrame:
    """Keys of SKUs still sold: ``discontinue`` false or null."""
    return skus.where(~F.col("discontinue").eqNullSafe(True)).select("sku", "asin", "wm_id")


def retired_skus(skus: DataFrame) -> DataFrame:
    """Discontinued SKUs with nothing left anywhere; a null balance excludes the row."""
    total = F.col("enroute") + F.col("stock") + F.col("processing") + F.col("available")
    return skus.where((F.col("discontinue") == F.lit(True)) & (total == 0)).select("sku", "asin")


def inventory_balances(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """En-route and in-stock balances per SKU over all its lots, clamped at zero
    after summing.  SKUs without purchases keep their stored balances.

    One aggregation computes both sums (partial per SKU, so a SKU with very
    many lots is combined map-side).
    """
    return update_only(skus, lot_balances(purchases), ["sku"], ["enroute", "stock"])


def lot_balances(purchases: DataFrame) -> DataFrame:
    """``sku``, ``enroute`` and ``stock`` of every SKU that has purchase lots."""
    return purchases.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.greatest(F.lit(0), F.sum(enroute_term())).cast("bigint").alias("enroute"),
        F.greatest(F.lit(0), F.sum(stock_term())).cast("bigint").alias("stock"))


def seed_skus(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add one row per SKU found in purchases (not marked omit) that ``skus``
    lacks, from its purchase with the smallest ``purchase_id``."""
    eligible = purchases.where(F.col("sku").isNotNull() & ~F.col("omit_from_skus").eqNullSafe(True))
    firsts = eligible.groupBy("sku").agg(
        F.min_by(F.struct("asin", "wm_id", "wm_name", "az_name"), F.col("purchase_id")).alias("p"))
    new = firsts.join(skus.select("sku"), "sku", "left_anti").select("sku", "p.*")
    filled = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(skus.schema[c].dataType).alias(c)
                          for c in skus.columns])
    return skus.unionByName(filled)


def units_sold(readings: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """``sku`` and ``monthly_sales``: by how much its supply fell from each reading to the next in the last ``days``.

    A rise is a delivery and counts as 0.  SKUs without two readings to compare aren't listed.
    """
    before = F.lag("total").over(Window.partitionBy("sku").orderBy("fetched_at", "seq", "member_pos"))
    recent = (F.col("fetched_at") > ntz(as_of - dt.timedelta(days=days))) & (F.col("fetched_at") <= ntz(as_of))
    falls = readings.withColumn("before", before).where(recent & F.col("before").isNotNull())
    return falls.groupBy("sku").agg(F.sum(F.greatest(F.col("before") - F.col("total"), F.lit(0))).alias("monthly_sales"))


def reuse_shortest_sku(drafts: DataFrame, skus: DataFrame) -> DataFrame:
    """Give each draft the shortest existing SKU of its ASIN (ties: smallest)."""
    shortest = skus.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min(F.struct(F.length("sku").alias("n"), F.col("sku").alias("s"))).alias("__m")) \
        .select(F.col("asin").alias("__asin"), F.col("__m.s").alias("__sku"))
    joined = drafts.join(shortest, drafts["asin"] == shortest["__asin"], "left")
    return joined.withColumn("sku", F.coalesce(F.col("__sku"), F.col("sku"))).select(*drafts.columns)


def unflagged_skus(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """SKU ASINs with no purchase noted hazmat or restricted, with SQL ``NOT IN``
    semantics: a flagged purchase with a null ASIN empties the result.

    The null test is a scalar subquery, so the anti join stays an equi-join.
    """
    low = F.lower(F.col("notes"))
    flagged = purchases.where(low.contains("hazmat") | low.contains("restricted")).select("asin")
    null_flags = flagged.where(F.col("asin").isNull()).select(F.count("*")).scalar()
    asins = skus.where(F.col("asin").isNotNull()).select("asin").distinct()
    return asins.join(flagged.where(F.col("asin").isNotNull()), "asin", "left_anti").where(null_flags == 0)


def expiry_list(edits: DataFrame) -> DataFrame:
    """The purchase ids of expiry edits in ``edit_id`` order, numbered from 1."""
    chosen = edits.where(F.col("sheet") == "expiry").select("edit_id", "purchase_id")
    return global_row_number(chosen, [F.col("edit_id").asc()], "ord").select("ord", "purchase_id")


def ordered_lookup(ids: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stored expiry lots for a numbered list of purchase ids; unknown ids drop out."""
    return ids.join(purchases.select("purchase_id", "expire"), "purchase_id").select("ord", "purchase_id", "expire")


def lot_date(text: Column) -> Column:
    """A lot date as typed: ``M/d/yyyy``, ``M/d/yy`` (20yy) or ``yyyy-MM-dd``."""
    return sheet_date(text, ("M/d/yyyy", "M/d/yy", "yyyy-MM-dd"))


def parse_expiry_text(text: Column) -> Column:
    """Lot text ``date:count, date:count`` (``;`` also separates) as a struct of
    the lot array and a validity flag.  Blank text is a valid empty list."""
    blank = text.isNull() | (F.trim(text) == "")
    pieces = F.split(F.trim(text), r"\s*[,;]\s*")

    def lot(piece):
        parts = F.split(piece, r"\s*:\s*")
        day = lot_date(F.trim(F.get(parts, 0)))
        qty_text = F.trim(F.get(parts, 1))
        qty = F.when(qty_text.rlike(r"\A[0-9]+\z"), qty_text.try_cast("int"))
        ok = (F.size(parts) == 2) & day.isNotNull() & qty.isNotNull()
        return F.struct(day.alias("expires"), qty.alias("qty"), ok.alias("ok"))

    lots = F.transform(pieces, lot)
    valid = F.forall(lots, lambda x: x["ok"])
    clean = F.transform(lots, lambda x: F.struct(x["expires"].alias("expires"), x["qty"].alias("qty")))
    return F.when(blank, F.struct(F.array().cast(LOT_TYPE).alias("lots"), F.lit(True).alias("ok"))) \
        .otherwise(F.struct(clean.cast(LOT_TYPE).alias("lots"), valid.alias("ok")))


def load_expiry_lots(purchases: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store typed expiry text on purchases; returns (purchases, rejects).

    Edits apply in ``edit_id`` order, so the last valid edit of a purchase
    wins; an edit with any unreadable piece is rejected and changes nothing.
    """
    exp = edits.where(F.col("sheet") == "expiry").select(
        "edit_id", "purchase_id", "expire_text", parse_expiry_text(F.col("expire_text")).alias("p"))
    rejects = exp.where(~F.col("p.ok")).select("edit_id", "purchase_id", "expire_text",
                                               F.lit("unreadable expiry text").alias("reason"))
    good = exp.where(F.col("p.ok")).select("edit_id", "purchase_id", F.col("p.lots").alias("expire"))
    latest = latest_per_key(good.where(F.col("purchase_id").isNotNull()), ["purchase_id"], ["edit_id"], ["expire"])
    return update_only(purchases, latest, ["purchase_id"], ["expire"]), rejects


def export_expiry_lots(purchases: DataFrame) -> DataFrame:
    """Lots as editable text ``MM/dd/yyyy:qty`` joined by ``, `` plus the first lot."""
    def render(x):
        return F.concat(F.date_format(x["expires"], "MM/dd/yyyy"), F.lit(":"),
                        F.coalesce(x["qty"].cast("string"), F.lit("")))
    text = F.array_join(F.transform(F.col("expire"), render), ", ")
    first = F.when(F.size("expire") > 0, render(F.get(F.col("expire"), 0)))
    return purchases.select("purchase_id", text.alias("text"), first.alias("first"))


def _last_edit(edits: DataFrame, sheet: str, key: str, columns) -> DataFrame:
    chosen = edits.where((F.col("sheet") == sheet) & F.col(key).isNotNull())
    return latest_per_key(chosen, [key], ["edit_id"], list(columns))


def apply_sku_edits(skus: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite the seven handling flags by SKU from the last edit of each."""
    last = _last_edit(edits, "skus", "sku", SKU_FLAGS)
    typed = last.select("sku", *[sheet_flag(F.col(c)).alias(c) for c in SKU_FLAGS])
    return update_only(skus, typed, ["sku"], SKU_FLAGS)


def apply_receiving(purchases: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite received, cancelled, lost and notes from the last receiving edit."""
    last = _last_edit(edits, "receiving", "purchase_id", ("received", "cancelled", "lost", "notes"))
    typed = last.select("purchase_id", *[sheet_int(F.col(c)).alias(c) for c in ("received", "cancelled", "lost")],
                        "notes")
    return update_only(purchases, typed, ["purchase_id"], ["received", "cancelled", "lost", "notes"])


def apply_packing(purchases: DataFrame, skus: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply packing edits; returns (purchases, skus).

    Packed quantities of all edits are added to the stored count; label
    count, loss, pack date and notes come from the last edit (blank as null);
    the SKU's warehouse flag comes from its last edit.
    """
    packing = edits.where(F.col("sheet") == "packing")
    per_purchase = packing.where(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.sum(F.coalesce(sheet_int(blank_to_null(F.col("packing"))), F.lit(0))).alias("__add"),
        F.max_by(F.struct(*[blank_to_null(F.col(c)).alias(c) for c in ("labeled", "lost", "pack_date", "notes")]),
                 F.col("edit_id")).alias("__l"))
    changes = per_purchase.select(
        "purchase_id", F.col("__add").cast("int").alias("packed"),
        sheet_int(F.col("__l.labeled")).alias("labeled"), sheet_int(F.col("__l.lost")).alias("lost"),
        sheet_date(F.col("__l.pack_date")).alias("pack_date"), F.col("__l.notes").alias("notes"))
    new_purchases = merge(purchases, changes, ["purchase_id"],
                          {"packed": "add", "labeled": OVERWRITE, "lost": OVERWRITE, "pack_date": OVERWRITE,
                           "notes": OVERWRITE}, insert=False)
    flags = _last_edit(packing, "packing", "sku", ["non_joliet"]).select(
        "sku", sheet_flag(blank_to_null(F.col("non_joliet"))).alias("non_joliet"))
    return new_purchases, update_only(skus, flags, ["sku"], ["non_joliet"])


def rekey_mapping(listings: DataFrame) -> DataFrame:
    """(old, new) ASIN pairs: a listing whose variation parent is not itself a
    listing moves to the parent; of several children the smallest ASIN moves."""
    parents = listings.where(F.col("var_parent").isNotNull()).select(F.col("var_parent").alias("new"), "asin")
    orphaned = parents.join(listings.select(F.col("asin").alias("new")), "new", "left_anti")
    return orphaned.groupBy("new").agg(F.min("asin").alias("old"))


def rekey_table(table: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ASIN moves: old ASIN mapped and the new one not
    already in the table.  Returns ``key`` and the new ``asin``."""
    present = table.select(F.col("asin").alias("new")).distinct()
    movable = mapping.join(present, "new", "left_anti")
    return table.join(movable.withColumnRenamed("old", "asin"), "asin").select(key, F.col("new").alias("asin"))


def rekey_asin(listings: DataFrame, freshness: DataFrame, manual: DataFrame, purchases: DataFrame,
               skus: DataFrame) -> DataFrame:
    """Changed rows of each table when orphaned child ASINs move to their parent.

    Listings, freshness, manual review and purchases change only if they lack
    the new ASIN; SKUs always change and record the move in ``notes``.
    """
    mapping = rekey_mapping(listings)
    out = None
    for name, table, key in (("listings", listings, "asin"), ("freshness", freshness, "asin"),
                             ("manual_review", manual, "asin"), ("purchases", purchases, "purchase_id")):
        renamed = table.select(F.col(key).alias("__row_key"), "asin") if key != "asin" else \
            table.select(F.col("asin").alias("__row_key"), "asin")
        rows = rekey_table(renamed, mapping, "__row_key").select(
            F.lit(name).alias("table_name"), F.col("__row_key").alias("row_key"), "asin",
            F.lit(None).cast("string").alias("notes"))
        out = rows if out is None else out.unionByName(rows)
    sku_rows = skus.join(mapping.withColumnRenamed("old", "asin"), "asin").select(
        F.lit("skus").alias("table_name"), F.col("sku").alias("row_key"), F.col("new").alias("asin"),
        F.concat_ws(". ", F.col("notes"), F.concat(F.lit("asin changed from "), F.col("asin"), F.lit(" to "), F.col("new"))).alias("notes"))
    return out.unionByName(sku_rows)
