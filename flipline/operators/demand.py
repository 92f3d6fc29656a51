"""What to buy again and how well listings would sell, learned from the sales of our own SKUs."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.functions.money import net_profit
from flipline.operators.merge import left_join_skipping_null_keys


def restock_list(skus: DataFrame, sold: DataFrame, products: DataFrame) -> DataFrame:
    """How many units of each SKU to buy so that the stock lasts another month.

    ``skus`` carry current balances and supply, ``sold`` (``sku``, ``monthly_sales``) their sales and ``products``
    current source prices.  Nothing is bought at a loss or while the source is out of
    stock; without a sales figure ``buy`` is null.
    """
    offered = products.select(F.col("asin").alias("__asin"), "wm_instock",
                              net_profit(F.col("my_price"), F.col("wm_price"), F.col("fees_est")).alias("unit_profit"))
    known = left_join_skipping_null_keys(skus, offered, F.col("asin"), "__asin")
    known = left_join_skipping_null_keys(known, sold.withColumnRenamed("sku", "__sku"), F.col("sku"), "__sku")
    on_hand = sum((F.coalesce(c, F.lit(0)) for c in ("enroute", "stock", "available", "processing")), F.lit(0)).cast("bigint")
    missing = F.col("monthly_sales") - on_hand
    worthwhile = (missing > 0) & (F.col("unit_profit") > 0) & F.col("wm_instock")
    buy = F.when(F.col("monthly_sales").isNotNull(), F.when(worthwhile, missing).otherwise(0)).cast("bigint")
    return known.select("sku", "asin", on_hand.alias("on_hand"), "monthly_sales", "unit_profit", buy.alias("buy"))


def sales_curve(skus: DataFrame, sold: DataFrame, ranked: DataFrame) -> DataFrame:
    """Monthly sales by sales rank, as steps that never rise: ``step`` from 0, ``salesrank`` where it begins, ``monthly_sales``.

    The least-squares fit to one point per SKU with known sales and rank; without any there are no steps.
    Sales are whole units, so points merge into far fewer steps, and only those reach Spark's driver.
    """
    ranks = ranked.where("asin is not null and salesrank is not null").groupBy("asin").agg(F.min("salesrank").alias("salesrank"))
    points = skus.join(sold.where("monthly_sales is not null"), "sku").join(ranks, "asin").groupBy("salesrank").agg(
        F.avg("monthly_sales").alias("monthly_sales"), F.count("*").cast("double").alias("skus")).persist()
    steps: list[tuple[int, float, float]] = []
    if not points.isEmpty():
        fit = IsotonicRegression(featuresCol="salesrank", labelCol="monthly_sales", weightCol="skus", isotonic=False).fit(points)
        for rank, units in zip(fit.boundaries.toArray().tolist(), fit.predictions.toArray().tolist()):
            if not steps or units != steps[-1][2]:
                steps.append((len(steps), rank, units))
    points.unpersist()
    return skus.sparkSession.createDataFrame(steps, "step int, salesrank double, monthly_sales double")


def sales_estimate(ranked: DataFrame, curve: DataFrame) -> DataFrame:
    """``asin``, ``salesrank``, ``est_sales`` and ``est_profit`` a month of each product, by the curve at its rank.

    Ranks before the first step take its value.  Both estimates are null without a
    rank or a curve, and the profit also without a net profit.
    """
    begins = [r.salesrank for r in curve.orderBy("step").select("salesrank").collect()]
    if not begins:
        none = F.lit(None).cast("double")
        return ranked.select("asin", "salesrank", none.alias("est_sales"), none.alias("est_profit"))
    found = Bucketizer(splits=[float("-inf"), *begins, float("inf")], inputCol="salesrank", outputCol="__bucket", handleInvalid="keep").transform(ranked)
    at = F.greatest(F.col("__bucket").cast("int") - 1, F.lit(0))
    steps = curve.select(F.col("step").alias("__step"), F.col("monthly_sales").alias("est_sales"))
    net = net_profit(F.col("my_price"), F.col("wm_price"), F.col("fees_est")).cast("double")
    placed = found.withColumn("__at", F.when(F.col("salesrank").isNotNull(), at))
    return left_join_skipping_null_keys(placed, steps, F.col("__at"), "__step").select(
        "asin", "salesrank", "est_sales", (F.col("est_sales") * net).alias("est_profit"))
