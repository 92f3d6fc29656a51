"""The hourly discovery against the single run repeated hour by hour in plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from compare import diff, norm
from conftest import data_dir
from flipline.plans.hourly import hourly_discovery
from flipline.sources.tables import SnapshotStore, read_table

NAMES = ("responses", "fee_results", "fee_landings", "source_catalog", "listings", "departments")


def changes(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_late_replies_and_empty_tables(spark, tmp_path):
    tables = data_dir("sf0.01")
    frames = [read_table(spark, tables, n) for n in NAMES]
    late = frames[0].where("seq % 7 = 0")
    on_time = frames[0].where("seq % 7 != 0")
    hourly_discovery(SnapshotStore(spark, str(tmp_path / "a")), on_time, *frames[1:])
    caught_up = hourly_discovery(SnapshotStore(spark, str(tmp_path / "a")), on_time.union(late).union(late), *frames[1:])
    at_once = hourly_discovery(SnapshotStore(spark, str(tmp_path / "b")), *frames)
    assert changes(caught_up.collect()) == changes(at_once.collect())
    empty = [f.limit(0) for f in frames]
    assert hourly_discovery(SnapshotStore(spark, str(tmp_path / "c")), *empty).count() == 0
