"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.sources.tables import materialize

#: Edges that a task holds at once to join them up before any are shuffled.
EDGES_AT_ONCE = 1 << 20


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For edges between ``a`` and ``b``: every node but the smallest of its component, and that smallest one."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(places, 2)
    root = np.arange(len(nodes))
    while ((x := root[a]) != (y := root[b])).any():
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while ((further := root[root]) != root).any():
            root = further
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def joined_up(stars: DataFrame, tasks: int) -> DataFrame:
    """The same components with fewer edges: those that a task holds together become stars."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def release() -> pa.RecordBatch:
            edges = pa.Table.from_batches(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in star_forest(*(c.to_numpy() for c in edges.columns))], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= EDGES_AT_ONCE:
                yield release()
        if held:
            yield release()

    return stars.coalesce(tasks).mapInArrow(join, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of ``edges`` (``a``, ``b``).

    First every task joins up the edges it holds; a graph that one task can hold is
    done then.  Otherwise two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep the
    components and shorten the paths, so a few rounds leave a star around each root.
    Each step deals its edges out once, by the node that acts.
    """
    def nearest(rows: DataFrame) -> DataFrame:
        own = rows.repartition("a").dropDuplicates(["a", "b"])
        return own.join(own.groupBy("a").agg(F.min("b").alias("m")), "a")

    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    tasks = 1 + stars.count() // EDGES_AT_ONCE
    stars, before = materialize(joined_up(stars, tasks)), None
    while tasks > 1 and (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        ends = F.explode(F.array("a", "b")).alias("a")
        stars = materialize(nearest(up).select(ends, F.col("m").alias("b")).where("a <> b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
