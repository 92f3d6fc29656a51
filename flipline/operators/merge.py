"""Keyed merges onto immutable tables.

Every write in the domain is "reduce the changes to one row per key, join them
to the target, decide per column".  Columns follow one of three policies:

* ``overwrite``   - a matched change replaces the stored value, nulls included;
* ``insert_only`` - the stored value stays; new keys take the change's value;
* ``add``         - stored and changed values are summed (nulls count as 0).

A "row matched" marker decides, never ``coalesce(new, old)``, because an
overwrite must be able to write a null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERWRITE = "overwrite"
INSERT_ONLY = "insert_only"
ADD = "add"

_NEW = "__new"
_OLD = "__old"


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Iterable[str] | None = None) -> DataFrame:
    """One row per key: the change with the greatest ``order`` tuple.

    Uses ``max_by`` so the reduction is a partial (map-side) aggregation and a
    hot key never lands whole in one task.
    """
    cols = [c for c in (columns or changes.columns) if c not in keys]
    order_col = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    agg = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_col).alias("__v"))
    return agg.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in cols])


def merge(target: DataFrame, changes: DataFrame, keys: Sequence[str],
          policies: dict[str, str], insert: bool = True) -> DataFrame:
    """Apply one-row-per-key ``changes`` to ``target``.

    Columns of ``target`` without a policy keep their stored value.  Columns
    of ``changes`` not in ``target`` are added (null for unmatched rows).
    With ``insert=False`` the merge is update-only: unknown keys are ignored.

    A full outer join (left join when update-only) on the keys; the merged
    table's partitioning is then unknown to the planner, so a following keyed
    join shuffles it again.  A left-join-plus-anti-join union would keep the
    partitioning, but the planner's partition-aware union fails when adaptive
    execution coalesces its inputs differently, so it is not used.
    """
    keys = list(keys)
    old = target.select(*keys, *[F.col(c).alias(c + _OLD) for c in target.columns if c not in keys],
                        F.lit(True).alias(_OLD))
    new = changes.select(*keys, *[F.col(c).alias(c + _NEW) for c in changes.columns if c not in keys],
                         F.lit(True).alias(_NEW))
    how = "full_outer" if insert else "left"
    joined = old.join(new, keys, how)
    matched = F.col(_NEW).isNotNull()
    existed = F.col(_OLD).isNotNull()
    out: list[Column] = [F.col(k) for k in keys]
    target_cols = [c for c in target.columns if c not in keys]
    change_cols = [c for c in changes.columns if c not in keys]
    for c in target_cols:
        policy = policies.get(c)
        stored = F.col(c + _OLD)
        if policy is None or c not in change_cols:
            out.append(stored.alias(c))
            continue
        fresh = F.col(c + _NEW)
        if policy == OVERWRITE:
            value = F.when(matched, fresh).otherwise(stored)
        elif policy == INSERT_ONLY:
            value = F.when(existed, stored).otherwise(fresh)
        elif policy == ADD:
            value = F.when(matched & existed, F.coalesce(stored, F.lit(0)) + F.coalesce(fresh, F.lit(0))) \
                .when(matched, fresh).otherwise(stored)
        else:
            raise ValueError(f"unknown merge policy {policy!r} for {c}")
        out.append(value.cast(target.schema[c].dataType).alias(c))
    for c in change_cols:
        if c not in target.columns:
            out.append(F.col(c + _NEW).alias(c))
    return joined.select(*out)


def update_only(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of matched target rows; unknown keys are ignored."""
    return merge(target, changes.select(*keys, *columns), keys,
                 {c: OVERWRITE for c in columns}, insert=False)


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, left_key: Column,
                                 right_key: str) -> DataFrame:
    """Left join on one key where rows with a null key cannot pile up in one task.

    Null keys never match, but a plain hash join would send them all to one
    partition.  The join also compares a spread column: 0 on the right, and on
    the left 0 for a set key and a hash of the row for a null key, so null-key
    rows are scattered over all shuffle partitions.  The hash is of the row's
    own values, so a retried task sends each row where it went before.
    ``right`` must be unique on ``right_key`` and share no other column names
    with ``left``.
    """
    cols = [F.col(c) for c in left.columns]
    spread = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = left.withColumn("__k", left_key).withColumn(
        "__spread", F.when(F.col("__k").isNull(), F.pmod(F.xxhash64(*cols), F.lit(spread))).otherwise(F.lit(0)))
    other = right.withColumnRenamed(right_key, "__rk").withColumn("__rspread", F.lit(0).cast("bigint"))
    joined = keyed.join(other, (keyed["__k"] == other["__rk"]) & (keyed["__spread"] == other["__rspread"]), "left")
    return joined.drop("__k", "__spread", "__rk", "__rspread")
