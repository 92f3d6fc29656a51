"""Global ordinals without a single-partition window.

A 1-based position in a total order is computed in three distributed steps:
range-partition on the order, number rows inside each partition, then add the
row counts of all earlier partitions.  Only one count per partition reaches
the driver, so the cost does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipline.sources.tables import materialize

#: Rows whose running sum one task takes; the sums of such blocks are added up in turn.
BLOCK = 4096


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "ord",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  The ranged,
    numbered rows are stored so the per-partition counts and the final
    numbers come from one materialised copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Within a sorted partition the generated id counts the rows up; its upper bits name the partition.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    numbered = materialize(ranged.withColumn("__pid", F.shiftright("__id", 33)).withColumn(
        "__rn", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("__id"))
    counts = {r["__pid"]: r["n"] for r in numbered.groupBy("__pid").agg(F.count("*").alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    if offsets:
        pairs = [F.lit(x) for pid in sorted(offsets) for x in (pid, offsets[pid])]
        offset = F.element_at(F.create_map(*pairs), F.col("__pid"))
    else:
        offset = F.lit(0)
    return numbered.withColumn(name, (offset + F.col("__rn")).cast("bigint")).drop("__pid", "__rn")


def sum_before(df: DataFrame, ord_column: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with a smaller ``ord_column``, which numbers the rows from 1.

    Rows are summed up in blocks, so only one sum for each block meets in a single task.
    """
    blocks = df.withColumn("__block", F.floor((F.col(ord_column) - 1) / BLOCK))
    totals = blocks.groupBy("__block").agg(F.sum(value).alias("__total"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("__block", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__block").orderBy(ord_column).rowsBetween(Window.unboundedPreceding, -1)
    summed = blocks.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(starts, "__block")
    return summed.withColumn(name, F.col("__start") + F.col("__within")).select(*df.columns, name)
