"""Table access: the stored-state tables read from a folder of Parquet files,
and versioned snapshots written by jobs.

Parquet has no in-place ``UPDATE``; every job writes a new snapshot folder and
reads it back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flipline.session import checkpoint_dir, new_run_id, state_dir

#: Names of the tables a state folder holds.
STATE_TABLES = (
    "responses", "source_catalog", "listings", "freshness", "fee_results", "fee_landings", "purchases",
    "purchase_drafts",
    "skus", "sheet_edits", "sheet_uploads", "manual_review", "taxonomy", "departments", "restricted_brands",
)


#: Tables whose rows carry whole reply payloads; parsing them is the costly step.
PAYLOAD_TABLES = ("responses",)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a read and not the work behind it,
    and later steps read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy, cached-by-name access to the tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, payload_partitions: int | None = None):
        """``payload_partitions``, if given, deals the rows of payload tables out over so
        many tasks; ask for it only where such a table is one small file."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._payload_partitions = payload_partitions
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            df = read_table(self.spark, self.tables_dir, name)
            spread = self._payload_partitions and name in PAYLOAD_TABLES
            self._frames[name] = df.repartition(self._payload_partitions) if spread else df
        return self._frames[name]


class SnapshotStore:
    """Writes each table version of one run to ``<root>/<table>/run=<id>``.

    Readers never see a half-written version: a folder is only read back after
    its write has committed, and a run never overwrites a folder it reads.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or state_dir(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/run={self.run_id}"

    def write(self, table: str, df: DataFrame, fmt: str = "parquet", **options) -> DataFrame:
        """Write ``df`` as this run's version of ``table`` and return it read back."""
        target = self.path(table)
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(target)
        if fmt == "parquet":
            return self.spark.read.parquet(target)
        return self.spark.read.format(fmt).options(**options).schema(df.schema).load(target)
