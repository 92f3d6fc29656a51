"""Filling sparse draft rows typed into a purchase or review sheet.

A draft row holding at most two values (an ASIN, a source id or a SKU) is
expanded from stored products, SKUs and reviews.  Stored values overwrite
same-named draft columns unless they are empty (null, 0, false or '').
Rows with more values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flipline.operators.merge import left_join_skipping_null_keys


def filled_cells(columns) -> Column:
    """How many of ``columns`` hold a value."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def _present(col: Column, dtype: T.DataType) -> Column:
    """The value when it counts as filled in: not null, 0, false or ''."""
    if isinstance(dtype, T.StringType):
        return F.when(col != "", col)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, col)
    if isinstance(dtype, (T.NumericType,)):
        return F.when(col != 0, col)
    return col


def _prefixed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    return df.select(F.col(key).alias(f"{prefix}key"),
                     *[F.col(c).alias(f"{prefix}{c}") for c in df.columns], F.lit(True).alias(f"{prefix}hit"))


def _overwrite(df: DataFrame, draft_cols, source: DataFrame, prefix: str, only=None) -> DataFrame:
    out = df
    for c in draft_cols:
        if c in source.columns and (only is None or c in only):
            value = _present(F.col(f"{prefix}{c}"), source.schema[c].dataType)
            out = out.withColumn(c, F.coalesce(value.cast(df.schema[c].dataType), F.col(c)))
    return out


def complete_sparse_rows(drafts: DataFrame, products: DataFrame, skus: DataFrame, row_id: str | None = None) -> DataFrame:
    """Expand sparse draft rows from products and SKUs.

    A missing ASIN comes from products by ``wm_id`` when a source id is given
    (the smallest such ASIN), otherwise from SKUs by ``sku``.  ``name`` becomes
    the SKU's ``my_name``, else the product's ``az_name``, and only when the
    product exists.  ``row_id`` names a column that only numbers the rows and so
    doesn't count as a value.
    """
    cols = drafts.columns
    filled = filled_cells([c for c in cols if c != row_id])
    sparse, rest = drafts.where(filled <= 2), drafts.where(filled > 2)
    asin_by_wm = products.where(F.col("wm_id").isNotNull()).groupBy("wm_id").agg(
        F.min("asin").alias("__wm_asin")).withColumnRenamed("wm_id", "__wm")
    asin_by_sku = skus.select(F.col("sku").alias("__sku"), F.col("asin").alias("__sku_asin"))
    s = left_join_skipping_null_keys(sparse, asin_by_wm, F.col("wm_id"), "__wm")
    s = left_join_skipping_null_keys(s, asin_by_sku, F.col("sku"), "__sku")
    s = s.withColumn("asin", F.when(F.col("asin").isNotNull(), F.col("asin"))
                     .when(F.col("wm_id").isNotNull(), F.col("__wm_asin"))
                     .when(F.col("sku").isNotNull(), F.col("__sku_asin")))
    s = left_join_skipping_null_keys(s, _prefixed(products, "__p_", "asin"), F.col("asin"), "__p_key")
    s = left_join_skipping_null_keys(s, _prefixed(skus.select("sku", "my_name"), "__s_", "sku"), F.col("sku"),
                                     "__s_key")
    s = _overwrite(s, cols, products, "__p_")
    if "name" in cols:
        name = F.when(F.col("__p_hit"), F.coalesce(
            F.when(F.col("__s_hit"), _present(F.col("__s_my_name"), T.StringType())),
            _present(F.col("__p_az_name"), T.StringType()), F.col("name")))
        s = s.withColumn("name", F.coalesce(name, F.col("name")))
    return s.select(*cols).unionByName(rest)


def complete_from_manual(drafts: DataFrame, purchases: DataFrame, manual: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Older expansion: a missing ASIN comes from purchases by ``wm_id`` (the
    first purchase); columns the review table has come from it, the rest from
    products."""
    cols = drafts.columns
    sparse = drafts.where(filled_cells(cols) <= 2)
    rest = drafts.where(filled_cells(cols) > 2)
    asin_by_wm = purchases.where(F.col("wm_id").isNotNull()).groupBy("wm_id").agg(
        F.min_by("asin", "purchase_id").alias("__wm_asin")).withColumnRenamed("wm_id", "__wm")
    s = left_join_skipping_null_keys(sparse, asin_by_wm, F.col("wm_id"), "__wm")
    s = s.withColumn("asin", F.when(F.col("asin").isNull() & F.col("wm_id").isNotNull(), F.col("__wm_asin"))
                     .otherwise(F.col("asin")))
    s = left_join_skipping_null_keys(s, _prefixed(products, "__p_", "asin"), F.col("asin"), "__p_key")
    s = left_join_skipping_null_keys(s, _prefixed(manual, "__m_", "asin"), F.col("asin"), "__m_key")
    from_products = [c for c in cols if c in products.columns and c not in manual.columns]
    s = _overwrite(s, cols, products, "__p_", only=from_products)
    s = _overwrite(s, cols, manual, "__m_")
    return s.select(*cols).unionByName(rest)
