"""Import of uploaded worksheets into the tables they belong to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.sources.sheets import WORKSHEETS, check_worksheets, import_worksheets
from flipline.sources.tables import SnapshotStore


def import_workbook(store: SnapshotStore, uploads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table after its accepted worksheets, and the rejected ones with their reason.

    Returns every row of the new tables: ``table_name``, ``row_key`` and the columns
    that worksheets may change, null where a table lacks one.
    """
    changed = {name: dtype for _, _, columns in WORKSHEETS.values() for name, dtype in columns.items()}
    rejected, out = [], []
    for sheet, (name, key, columns) in WORKSHEETS.items():
        sheets = check_worksheets(uploads.where(F.col("sheet") == sheet), key, columns)
        rejected.append(sheets.where("error is not null").select("upload_id", "sheet", "error"))
        table = store.write(name, import_worksheets(tables[name], sheets, key, columns))
        out.append(table.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), *[
            (F.col(c) if c in columns else F.lit(None)).cast(dtype).alias(c) for c, dtype in changed.items()]))
    store.write("rejected_sheets", reduce(DataFrame.unionByName, rejected))
    return reduce(DataFrame.unionByName, out)
