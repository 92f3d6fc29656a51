"""Worksheet import against a plain-Python run through the sheets, and every reason to reject one."""

import re

import pyarrow.parquet as pq
import pytest

from compare import diff
from conftest import data_dir
from flipline import jobs
from flipline.plans.workbook import import_workbook
from flipline.sources.sheets import WORKSHEETS
from flipline.sources.tables import SnapshotStore

LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def imported(uploads, tables):
    """The three tables after the uploads as (table, key) -> columns, and the ids of rejected sheets."""
    out = {(name, r[key]): {c: r[c] for c in columns} for name, key, columns in WORKSHEETS.values() for r in tables[name]}
    rejected = set()
    for up in sorted(uploads, key=lambda u: u["upload_id"]):
        if up["sheet"] not in WORKSHEETS:
            continue
        name, key, columns = WORKSHEETS[up["sheet"]]
        typed = [i for i, t in enumerate(up["types"] or []) if t is not None and i < len(up["headers"] or [])]
        places = [(i, up["headers"][i]) for i in typed[1:] if up["headers"][i] in columns]
        good = bool(typed) and up["headers"][typed[0]] == key and len(places) == len({h for _, h in places})
        changes = []
        for row in up["cells"] or [] if good else []:
            def cell(i):
                value = row[i] if row and i < len(row) else None
                return None if value is None or not value.strip() else value
            values = {}
            for i, header in places:
                values[header] = value = cell(i)
                if value is not None and columns[header] in LIMITS:
                    top = LIMITS[columns[header]]
                    good &= bool(re.fullmatch(r"\s*-?[0-9]+\s*", value)) and -top <= int(value) < top
                    values[header] = int(value) if good else None
            good &= cell(typed[0]) is not None
            changes.append((cell(typed[0]), values))
        if not good:
            rejected.add(up["upload_id"])
            continue
        for row_key, values in changes:
            out.setdefault((name, row_key), dict.fromkeys(columns)).update(values)
    return out, rejected


def rows(found):
    return sorted((t, k, *(v.get(c) for c in ("num_products", "verdict", "note", "include"))) for (t, k), v in found.items())


def result(frame):
    return sorted(tuple(r) for r in frame.select("table_name", "row_key", "num_products", "verdict", "note", "include").collect())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_import_equals_plain_python(spark, scale):
    tables = data_dir(scale)
    names = [name for name, _, _ in WORKSHEETS.values()]
    want, _ = imported(pq.read_table(f"{tables}/sheet_uploads.parquet").to_pylist(),
                       {n: pq.read_table(f"{tables}/{n}.parquet").to_pylist() for n in names})
    got = result(jobs.import_workbook(spark, tables))
    assert got == rows(want), diff(got, rows(want))


#: Made-up sheets: (sheet, headers, types, cells, whether it is accepted).
SHEETS = [
    ("Results", ["page", "dept_name", "num_products"], [None, "text", "bigint"], [["p", " Toys ", " -12 "], ["p", "Games"]], True),
    ("Results", ["dept_name", "num_products"], ["text", None], [["Toys", "x"]], True),
    ("Results", ["num_products", "dept_name"], ["bigint", "text"], [["1", "Toys"]], False),
    ("Results", ["dept_name", "num_products", "num_products"], ["text", "bigint", "bigint"], [["Toys", "1", "2"]], False),
    ("Results", ["dept_name", "num_products", "num_products"], ["text", "bigint", None], [["Books", "1", "2"]], True),
    ("Results", ["dept_name", "num_products"], ["text", "bigint"], [["Toys", "1"], [" ", "2"]], False),
    ("Results", ["dept_name", "num_products"], ["text", "bigint"], [["Toys", "1"], None], False),
    ("Results", ["dept_name", "num_products"], ["text", "bigint"], [["Toys", "1.0"]], False),
    ("Results", ["dept_name", "num_products"], ["text", "bigint"], [["Toys", "9223372036854775808"]], False),
    ("Taxo", ["full_id", "include"], ["text", "int"], [["1_2_3", "2147483648"]], False),
    ("Taxo", ["full_id", "include", "dept_name", "dept_name"], ["text", "int", "text", "text"], [["1_2_3", "1", "a", "b"], ["1_2_3", ""]], True),
    ("Manual", ["asin", "note"], ["text", "text"], [["B1", "  as typed "], ["B2", "x"]], True),
    ("Manual", ["asin", "verdict"], ["text", "text"], [["B1", "skip"]], True),
    ("Manual", [], [], [], False), ("Manual", None, None, None, False), ("Manual", ["asin"], ["text"], None, True), ("Other", ["asin"], ["text"], [["B9"]], True),
]


def test_reasons_to_reject(spark, tmp_path):
    uploads = [dict(zip(("upload_id", "sheet", "headers", "types", "cells"), (i, *s[:4]))) for i, s in enumerate(SHEETS)]
    frame = spark.createDataFrame([tuple(u.values()) for u in uploads],
                                  "upload_id long, sheet string, headers array<string>, types array<string>, cells array<array<string>>")
    tables = {"departments": [("Toys", 5), ("Old", 7)], "manual_review": [("B1", "now", "watch", None)], "taxonomy": []}
    schemas = {"departments": "dept_name string, num_products long", "manual_review": "asin string, reviewed_at string, verdict string, note string",
               "taxonomy": "full_id string, dept_name string, include int"}
    frames = {n: spark.createDataFrame(r, schemas[n]) for n, r in tables.items()}
    store = SnapshotStore(spark, str(tmp_path))
    got = result(import_workbook(store, frame, frames))
    want, rejected = imported(uploads, {n: [r.asDict() for r in f.collect()] for n, f in frames.items()})
    assert got == rows(want) and rejected == {i for i, s in enumerate(SHEETS) if not s[4]}
    errors = spark.read.parquet(store.path("rejected_sheets")).collect()
    assert {r.upload_id for r in errors} == rejected and len({r.error for r in errors}) == 6
    assert spark.read.parquet(store.path("manual_review")).where("asin = 'B1'").first().reviewed_at == "now"
    assert result(import_workbook(SnapshotStore(spark, str(tmp_path)), frame.limit(0), frames)) == rows(imported([], {
        n: [r.asDict() for r in f.collect()] for n, f in frames.items()})[0])
