"""Source-catalog operators: UPC hygiene, duplicate flags, item selection and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flipline.functions.text import all_digits, clean_upc, in_stock_strict
from flipline.functions.timefn import AS_OF, floor_second, ntz, older_than
from flipline.operators.merge import OVERWRITE, latest_per_key, left_join_skipping_null_keys, merge

#: The catalog columns a new item overwrites, in table order.
ITEM_COLUMNS = ("fetched", "name", "price", "upc", "model", "brand", "in_stock",
                "avail_online", "free_ship", "clearance")

CATALOG_COLUMNS = ("wm_id", "fetched", "name", "price", "upc", "model", "brand", "in_stock",
                   "avail_online", "free_ship", "clearance", "path", "dup", "last_matched")

#: Columns returned when items are selected by id.
SELECT_COLUMNS = ("wm_id", "name", "price", "upc", "model", "brand", "stock", "free_ship")


def clean_upcs(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose UPC is 1-12 ASCII digits, with the UPC padded to 12."""
    return catalog.select("wm_id", clean_upc(F.col("upc")).alias("upc")).where(F.col("upc").isNotNull())


def purge_bad_upcs(catalog: DataFrame) -> DataFrame:
    """The catalog without rows whose UPC is present but not all digits."""
    return catalog.where(F.col("upc").isNull() | all_digits(F.col("upc")))


def mark_duplicate_upcs(catalog: DataFrame) -> DataFrame:
    """Set ``dup`` on every row whose non-null UPC is carried by another row.

    Counts are a partial aggregation per UPC, so a UPC held by a large share of
    the rows is combined map-side; rows with a null UPC skip the join.
    """
    shared = (catalog.where(F.col("upc").isNotNull()).groupBy("upc").count()
              .where(F.col("count") > 1).select(F.col("upc").alias("__dup_upc"), F.lit(True).alias("__shared")))
    flagged = left_join_skipping_null_keys(catalog.drop("dup"), shared, F.col("upc"), "__dup_upc")
    flagged = flagged.withColumn("dup", F.coalesce(F.col("__shared"), F.lit(False))).drop("__shared")
    cols = catalog.columns if "dup" in catalog.columns else [*catalog.columns, "dup"]
    return flagged.select(*cols)


def select_items(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Eight catalog columns for the ``wm_id``s in ``ids``; stock is true only for
    'available' in any case (no trimming).  Unknown ids give nothing."""
    chosen = catalog.join(ids.select("wm_id"), "wm_id", "left_semi")
    return chosen.select("wm_id", "name", "price", "upc", "model", "brand",
                         in_stock_strict(F.col("in_stock")).alias("stock"), "free_ship")


def stalest_items(catalog: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` items fetched longest ago, never-fetched last, ties by ``wm_id``.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    ``n``-row lists, so only ``n`` rows are ever numbered together.
    """
    order = [F.col("fetched").asc_nulls_last(), F.col("wm_id").asc()]
    top = catalog.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "wm_id", "name", "price", "upc", "model", "brand",
                         in_stock_strict(F.col("in_stock")).alias("stock"), "free_ship", "fetched")


def items_due_for_match(catalog: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Items to match next: a UPC, ``dup`` exactly false, and never matched or
    matched more than ``days`` ago."""
    now = ntz(as_of)
    due = (F.col("upc").isNotNull() & (F.col("dup") == F.lit(False))
           & (F.col("last_matched").isNull() | older_than(F.col("last_matched"), now, f"{days} DAYS")))
    return catalog.where(due).select("wm_id")


def requested_wm_ids(responses: DataFrame, kind: str = "lookup_json") -> DataFrame:
    """Distinct source ids named in the requests of replies of ``kind``."""
    ids = responses.where(F.col("kind") == kind).select(F.explode("request_ids").alias("id"))
    return ids.select(F.trim("id").try_cast("bigint").alias("wm_id")).where(F.col("wm_id").isNotNull()).distinct()


def reconcile_ids(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per lookup reply: ids requested but not returned ('missing') and returned
    but not requested ('extra')."""
    valid = responses.where(F.col("kind") == "lookup_json").where(
        F.try_variant_get(F.try_parse_json("payload"), "$.items", "array<variant>").isNotNull())
    requested = valid.select("seq", F.explode("request_ids").alias("id"), F.lit(True).alias("__asked")).distinct()
    found = lookups.select("seq", F.col("wm_id").cast("string").alias("id"), F.lit(True).alias("__found")) \
        .where(F.col("id").isNotNull()).distinct()
    # One full outer join reads each side once; the side that is missing names the row.
    both = requested.join(found, ["seq", "id"], "full_outer")
    side = F.when(F.col("__found").isNull(), F.lit("missing")).when(F.col("__asked").isNull(), F.lit("extra"))
    return both.select("seq", "id", side.alias("side")).where(F.col("side").isNotNull())


def taxonomy_paths(taxonomy: DataFrame) -> DataFrame:
    """``dept_name/cat_name/subcat_name`` per leaf ``full_id``."""
    return taxonomy.select(
        F.col("full_id").alias("path_key"),
        F.concat(F.col("dept_name"), F.lit("/"), F.col("cat_name"), F.lit("/"), F.col("subcat_name")).alias("leaf_path"))


def upsert_catalog(catalog: DataFrame, items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Upsert ingested items: the item with the greatest ``(seq, pos)`` per ``wm_id``
    overwrites the ten item columns (nulls included).  ``path`` changes only for
    items from category search pages; ``dup`` and ``last_matched`` are kept.

    ``items`` carries ``seq, pos, wm_id``, the item columns and ``path_key``
    (the category of a category search page, else null).
    """
    latest = latest_per_key(items.where(F.col("wm_id").isNotNull()), ["wm_id"], ["seq", "pos"],
                            columns=list(ITEM_COLUMNS) + ["path_key"])
    latest = left_join_skipping_null_keys(latest, taxonomy_paths(taxonomy), F.col("path_key"), "path_key")
    changes = latest.select("wm_id", *ITEM_COLUMNS, F.col("leaf_path").alias("__new_path"),
                            F.col("path_key").isNotNull().alias("__has_path"))
    merged = merge(catalog.select(*CATALOG_COLUMNS), changes, ["wm_id"], {c: OVERWRITE for c in ITEM_COLUMNS})
    merged = merged.withColumn(
        "path", F.when(F.col("__has_path"), F.col("__new_path")).otherwise(F.col("path")))
    return merged.select(*CATALOG_COLUMNS)


def catalog_items(responses: DataFrame, lookups: bool = True) -> DataFrame:
    """All ingested items of a set of replies, in one shape, ready for upserting."""
    from flipline.sources.responses import ingest_lookup, ingest_search_json, search_xml_items
    cols = ["seq", "pos", "wm_id", *ITEM_COLUMNS, "path_key"]
    parts = [ingest_search_json(responses).select(*cols), search_xml_items(responses).select(*cols)]
    if lookups:
        parts.append(ingest_lookup(responses).withColumn("path_key", F.lit(None).cast("string")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_match_attempts(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Set ``last_matched`` on every item whose clean UPC was requested in a UPC
    match request, to the latest such request's fetch time (floored to the
    second), even when nothing matched or the call failed."""
    requests = responses.where((F.col("kind") == "match_xml") & (F.col("request_key") == "UPC"))
    stamps = requests.select(F.explode("request_ids").alias("__req_upc"), "fetched_at") \
        .groupBy("__req_upc").agg(floor_second(F.max("fetched_at")).alias("__stamp"))
    stamped = left_join_skipping_null_keys(catalog, stamps, clean_upc(F.col("upc")), "__req_upc")
    stamped = stamped.withColumn("last_matched", F.coalesce(F.col("__stamp"), F.col("last_matched")))
    return stamped.select(*catalog.columns)
