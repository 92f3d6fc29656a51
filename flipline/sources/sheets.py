"""Spreadsheet-style import and export of keyed tables, and keyed table copies.

Imports take rows typed as text, cast the declared columns and either append
to or upsert into a keyed table; exports project a table onto a requested
header list and write one delimited file set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.functions.text import sheet_date, sheet_flag, sheet_int
from flipline.operators.merge import OVERWRITE, latest_per_key, merge


#: What uploaded worksheets may change: by sheet name the table, its key, and its columns with their types.
WORKSHEETS = {
    "Results": ("departments", "dept_name", {"num_products": "bigint"}),
    "Manual": ("manual_review", "asin", {"verdict": "string", "note": "string"}),
    "Taxo": ("taxonomy", "full_id", {"include": "int"}),
}


class KeyCheckError(ValueError):
    """A key column holds a null or a repeated value."""


def typed_value(col: Column, dtype: str, date_forms=("MM/dd/yyyy",)) -> Column:
    """Cast sheet text to ``dtype``; blank or unreadable text gives null."""
    text = F.when(F.trim(col) != "", col)
    if dtype == "date":
        return sheet_date(text, date_forms)
    if dtype == "boolean":
        return sheet_flag(text)
    if dtype in ("int", "integer"):
        return sheet_int(text)
    if dtype == "string":
        return col
    return F.trim(text).try_cast(dtype)


def import_rows(rows: DataFrame, columns: Sequence[tuple[str, str]], target: DataFrame | None,
                order: str, upsert: bool = True, date_forms=("MM/dd/yyyy",)) -> tuple[DataFrame, DataFrame]:
    """Import text rows into a keyed table; returns (table, rejected rows).

    Only the declared ``columns`` are read; the first is the key and compared
    exactly.  Rows with a null or blank key are rejected.  In upsert mode the
    last row per key (by ``order``) overwrites every non-key column, nulls
    included; in append mode rows are added as they are.  A missing target is
    created from the declared columns.
    """
    key, key_type = columns[0]
    typed = rows.select(order, *[typed_value(F.col(c), t, date_forms).cast(t).alias(c) if c != key
                                 else F.col(c).cast(t).alias(c) for c, t in columns])
    bad_key = F.col(key).isNull() | (F.trim(F.col(key).cast("string")) == "")
    rejects = typed.where(bad_key)
    good = typed.where(~bad_key)
    names = [c for c, _ in columns]
    if target is None:
        target = good.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))
    if not upsert:
        return target.unionByName(good.select(*names), allowMissingColumns=True), rejects
    latest = latest_per_key(good, [key], [order], names[1:])
    return merge(target, latest, [key], {c: OVERWRITE for c in names[1:]}), rejects


def typed_cell(cell: Column, dtype: str) -> Column:
    """A worksheet cell as ``dtype``: blank is null, text stays as typed, anything but a whole number in range fails as null."""
    if dtype == "string":
        return F.when(~cell.rlike(r"^\s*$"), cell)
    return F.when(cell.rlike(r"^\s*-?[0-9]+\s*$"), F.regexp_replace(cell, r"\s", "").try_cast(dtype))


def _named(name: str):
    return lambda column: column["name"] == name


def _misread(place: str, dtype: str):
    """Whether a row has something at ``place`` that is no ``dtype``."""
    def misread(row: Column) -> Column:
        cell = F.get(row, F.col(place))
        return F.coalesce(typed_cell(cell, "string").isNotNull() & typed_cell(cell, dtype).isNull(), F.lit(False))
    return misread


def check_worksheets(uploads: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Uploaded sheets with the place of each imported column (``at_<column>``, null if it isn't there) and of the
    key (``at_key``), and the reason (``error``) why a sheet can't be imported, null if it can.

    Columns without a noted type aren't for import; the first of the others must be the key.
    A sheet counts as a whole: a single bad cell among its imported columns rejects it.
    """
    typed = F.filter(F.transform("headers", lambda h, i: F.struct(h.alias("name"), F.get("types", i).alias("type"), i.alias("at"))),
                     lambda c: c["type"].isNotNull())
    sheets = uploads.withColumn("__typed", typed).withColumn("at_key", F.get("__typed", F.lit(0))["at"])
    error = F.when(~F.coalesce(F.get("__typed", F.lit(0))["name"] == key, F.lit(False)), F.lit(f"the first column is not {key}"))
    others = F.filter("__typed", lambda c: c["at"] > F.col("at_key"))
    for name in columns:
        places = F.filter(others, _named(name))
        sheets = sheets.withColumn(f"at_{name}", F.get(places, F.lit(0))["at"])
        error = error.when(F.size(places) > 1, F.lit(f"{name} is there twice"))
    error = error.when(F.exists("cells", lambda row: typed_cell(F.get(row, F.col("at_key")), "string").isNull()), F.lit("a row has no key"))
    for name, dtype in columns.items():
        if dtype != "string":
            error = error.when(F.exists("cells", _misread(f"at_{name}", dtype)), F.lit(f"{name} has a cell that is no number in range"))
    return sheets.withColumn("error", error).drop("__typed")


def import_worksheets(table: DataFrame, sheets: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The table after the sheets of :func:`check_worksheets` without an error, in ``upload_id`` order.

    Every row adds its key or overwrites, nulls included, the columns that its sheet
    has; so the last value counts for each key and column, not for each key.
    """
    rows = sheets.where("error is null").select("upload_id", "at_key", *[f"at_{c}" for c in columns], F.posexplode("cells").alias("pos", "row"))
    order = F.struct("upload_id", "pos")
    newest = rows.groupBy(F.get("row", F.col("at_key")).alias(key)).agg(*[
        F.max_by(F.struct(typed_cell(F.get("row", F.col(f"at_{c}")), t).alias("value")), F.when(F.col(f"at_{c}").isNotNull(), order)).alias(f"__{c}")
        for c, t in columns.items()])
    joined = table.join(newest, key, "full_outer")
    return joined.select(*[F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.value")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                           if c in columns else F.col(c) for c in table.columns])


def export_aligned(table: DataFrame, headers: Sequence[str], predicate: Column | None = None) -> DataFrame:
    """Project ``table`` onto ``headers`` in order; unknown headers become
    all-null text columns.  Header matching is exact."""
    rows = table.where(predicate) if predicate is not None else table
    known = set(table.columns)
    return rows.select(*[F.col(h) if h in known else F.lit(None).cast("string").alias(h) for h in headers])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write one delimited file set with a header row."""
    df.write.mode("errorifexists").option("header", "true").option("sep", sep).csv(path)


def copy_columns(table: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The listed columns that exist, in the listed order; unknown names drop out."""
    known = set(table.columns)
    keep = [c for c in columns if c in known]
    if key not in keep:
        raise KeyCheckError(f"key column {key!r} is not among the copied columns")
    return table.select(*keep)


def check_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is non-null and unique, checked in one aggregation."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("filled"),
                   F.count_distinct(key).alias("distinct")).first()
    if stats["filled"] != stats["rows"]:
        raise KeyCheckError(f"{stats['rows'] - stats['filled']} rows have a null {key}")
    if stats["distinct"] != stats["filled"]:
        raise KeyCheckError(f"{key} has {stats['filled'] - stats['distinct']} repeated values")
