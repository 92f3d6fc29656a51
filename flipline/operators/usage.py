"""API usage counters: calls per 5-minute bucket and per minute and operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flipline.functions.timefn import AS_OF, floor_minute, floor_minutes, ntz
from flipline.sources.responses import MARKETPLACE_KINDS, SOURCE_CALL_KINDS

#: Source-retailer calls allowed in a trailing 24 hours.
DAILY_BUDGET = 4750
BUCKET_MINUTES = 5
#: Seconds of a day.
DAY = 86_400


def source_calls(responses: DataFrame) -> DataFrame:
    """One row per distinct source-retailer call that returned data."""
    return responses.where(F.col("kind").isin(*SOURCE_CALL_KINDS) & F.col("payload").isNotNull()) \
        .select("seq", "fetched_at")


def usage_buckets(calls: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Calls per ``minutes``-wide bucket, floored within the hour.  A call counts
    once however often its row was delivered."""
    b = calls.select(floor_minutes(F.col("fetched_at"), minutes).alias("bucket_start"), "seq").distinct()
    return b.groupBy("bucket_start").agg(F.count("*").cast("bigint").alias("num_queries"))


def merge_usage(usage: DataFrame | None, buckets: DataFrame) -> DataFrame:
    """Add new bucket counts into an existing bucket table."""
    if usage is None:
        return buckets
    both = usage.select("bucket_start", "num_queries").unionByName(buckets.select("bucket_start", "num_queries"))
    return both.groupBy("bucket_start").agg(F.sum("num_queries").cast("bigint").alias("num_queries"))


def usage_last_day(buckets: DataFrame, as_of=AS_OF, budget: int = DAILY_BUDGET) -> DataFrame:
    """Calls in buckets starting within the 24 hours before ``as_of`` (later
    buckets count too) and whether the budget is reached."""
    now = ntz(as_of)
    recent = buckets.where(F.col("bucket_start") > now - F.expr("INTERVAL 24 HOURS"))
    used = recent.agg(F.coalesce(F.sum("num_queries"), F.lit(0)).cast("bigint").alias("used"))
    return used.select("used", (F.col("used") >= budget).alias("over_budget"))


def budget_timeline(buckets: DataFrame, budget: int = DAILY_BUDGET) -> DataFrame:
    """For each bucket the calls of the 24 hours up to it, its own included, and whether they reach the budget.

    Each bucket also goes to the following day, so every day is summed up on its own.
    """
    start = F.col("bucket_start")
    day = F.datediff(start.cast("date"), F.lit("1970-01-01").cast("date"))
    second = day.cast("bigint") * DAY + F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start)
    copies = buckets.withColumn("second", second).select("*", F.explode(F.array(day, day + 1)).alias("day"))
    last_day = Window.partitionBy("day").orderBy("second").rangeBetween(1 - DAY, Window.currentRow)
    used = copies.withColumn("used", F.sum("num_queries").over(last_day)).where(F.col("day") == day)
    return used.select("bucket_start", "num_queries", "used", (F.col("used") >= budget).alias("over_budget"))


def usage_by_operation(responses: DataFrame, kinds=MARKETPLACE_KINDS) -> DataFrame:
    """Marketplace calls per minute, one column per known operation (0 if none).
    Failed calls count."""
    calls = responses.where(F.col("kind").isin(*kinds)).select(
        floor_minute(F.col("fetched_at")).alias("minute"), "kind", "seq").distinct()
    pivoted = calls.groupBy("minute").pivot("kind", list(kinds)).agg(F.count(F.lit(1)))
    return pivoted.select("minute", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds])


def reply_batch_id(calls: DataFrame) -> int:
    """A batch's id: the greatest ``seq`` among its calls (replies arrive in ``seq`` order)."""
    value = calls.agg(F.max("seq")).first()[0]
    return -1 if value is None else int(value)
