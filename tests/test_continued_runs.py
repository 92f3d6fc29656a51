"""Jobs run again after more rows have landed in the same folder."""

import os
import shutil

import pytest
from conftest import data_dir

from flipline import jobs
from flipline.sources.tables import SnapshotStore, Tables


@pytest.fixture
def folder(spark, tmp_path):
    """A copy of the smallest tables whose replies and edits can grow."""
    for name in ("purchases", "skus", "listings"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def land(spark, folder, table, column, low, high):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    bounds = rows.selectExpr(f"percentile_approx({column}, {low}) a", f"percentile_approx({column}, {high}) b").first()
    above = rows.where(f"{column} > {bounds.a}") if low else rows
    above.where(f"{column} <= {bounds.b}").coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job, table, column", [("usage_buckets", "responses", "seq"), ("apply_packing", "sheet_edits", "edit_id")])
def test_second_run_equals_one_run_over_everything(spark, folder, job, table, column):
    land(spark, folder, table, column, 0, 0.5)
    getattr(jobs, job)(spark, folder).count()
    land(spark, folder, table, column, 0.5, 1)
    assert rows_of(getattr(jobs, job)(spark, folder)) == rows_of(getattr(jobs, job)(spark, data_dir("sf0.001")))


def test_a_stream_resumes_with_new_files(spark, folder):
    land(spark, folder, "responses", "seq", 0, 0.5)
    first = rows_of(jobs.stream_usage(spark, folder))
    assert rows_of(jobs.stream_usage(spark, folder)) == first
    land(spark, folder, "responses", "seq", 0.5, 1)
    assert rows_of(jobs.stream_usage(spark, folder)) == rows_of(jobs.usage_buckets(spark, folder))


def test_onboarding_leaves_other_listings_alone(spark, folder, monkeypatch):
    written = {}
    write = SnapshotStore.write
    monkeypatch.setattr(SnapshotStore, "write", lambda self, table, df, *a, **b: written.setdefault(table, write(self, table, df, *a, **b)))
    given = data_dir("sf0.001")
    asins = [r.asin for r in jobs.onboard_items(spark, given).select("asin").collect()]
    columns = ["asin", "wm_id", "wm_price", "comp_price", "net"]
    old = {r.asin: r for r in Tables(spark, given).listings.select(*columns).collect()}
    new = {r.asin: r for r in written["products"].select(*columns).collect()}
    assert all(new[a] == row for a, row in old.items() if a not in asins)
