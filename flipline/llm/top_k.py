"""Exact k best inner products of query vectors, by aggregating sorted lists.

A vector's dimensions are split into parts.  For a query, each part gives a list
of partial scores, read from its best entry downwards.  What has been read
bounds every candidate's score from below and above: a part not yet reached is
worth at least the list's least entry and at most the entry read last.  Reading
stops when no candidate outside the lists read so far can be among the best;
then the remaining candidates' scores are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lists per query.  Few long parts let the bounds close early.
LISTS = 2
#: Vectors in a block of candidates, and queries in a block that meets it.
CANDIDATES, QUERIES = 4096, 4096

BLOCKS = "size int, ids array<bigint>, numbers binary"


def quantized(vector: Column, steps: int = 256) -> Column:
    """Each component x as floor(steps * x)."""
    return F.transform(vector, lambda x: F.floor(steps * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``vec_id`` and ``vector`` (whole numbers) into blocks of up to ``rows`` vectors of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), rows):
                    part = pa.array(own[at:at + rows])
                    numbers = lists.take(part).flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), pa.array([ids.take(part).to_pylist()], pa.list_(pa.int64())), pa.array([numbers.tobytes()])],
                        ["size", "ids", "numbers"])

    return vectors.mapInArrow(pack, BLOCKS)


def best_of_block(parts: np.ndarray, k: int) -> np.ndarray:
    """Candidates that can be among the ``k`` best; ``parts`` holds one list of partial scores per row."""
    size = parts.shape[1]
    least, depth = parts.min(axis=1), max(4 * k, size >> 6)
    while depth < size:
        last = np.partition(parts, size - depth, axis=1)[:, size - depth]
        reached = parts >= last[:, None]
        seen = np.flatnonzero(reached.any(axis=0))
        known, there = parts[:, seen], reached[:, seen]
        lower = np.where(there, known, least[:, None]).sum(axis=0)
        worst = np.partition(lower, len(seen) - k)[len(seen) - k]
        if last.sum() < worst:
            return seen[np.where(there, known, last[:, None]).sum(axis=0) >= worst]
        depth *= 2
    return np.arange(size)


def search(blocks: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of each block of candidates for each query it meets."""
    for batch in blocks:
        for row in range(batch.num_rows):
            size, ids, numbers, asked, wanted = (batch.column(i)[row] for i in range(5))
            ids, asked = ids.values.to_numpy(), asked.values.to_numpy()
            held = np.frombuffer(numbers.as_buffer(), np.int64).reshape(len(ids), size.as_py())
            wanted = np.frombuffer(wanted.as_buffer(), np.int64).reshape(len(asked), size.as_py())
            if max(np.abs(held).max(initial=0), 1) * float(np.abs(wanted).max(initial=0)) * max(size.as_py(), 1) < 2 ** 52:
                held, wanted = held.astype(np.float64), wanted.astype(np.float64)  # exact here, and faster
            cuts = np.array_split(np.arange(size.as_py()), LISTS)
            lists = [np.ascontiguousarray(held[:, c].T) for c in cuts]
            out = []
            for query, vector in zip(asked.tolist(), wanted):
                own = ids == query
                parts = np.stack([vector[c] @ part for c, part in zip(cuts, lists)])
                found = best_of_block(parts, k + int(own.sum()))
                found = found[~own[found]]
                scores = parts[:, found].sum(axis=0).astype(np.int64)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query), ids[found][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller
    ``vec_id``.  A query's own id is no candidate.  Rows without id or vector take no
    part, repeated queries count once, vectors of different lengths don't meet.
    """
    def complete(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null and vector is not null").select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))

    candidates, asked = in_blocks(complete(vectors), CANDIDATES), in_blocks(complete(queries).distinct(), QUERIES)
    # Every block of queries meets every block of candidates once.  Both are dealt
    # out by a slot of the candidates, so the meetings spread over all tasks.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = candidates.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    sent = asked.select("size", F.col("ids").alias("asked"), F.col("numbers").alias("wanted"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    # There is a copy of the queries for every slot, far more than Spark expects from their size: never broadcast them.
    met = held.join(sent.withColumn("slot", F.col("slot").cast("long")).hint("merge"), ["slot", "size"]).select("size", "ids", "numbers", "asked", "wanted")
    found = met.mapInArrow(lambda blocks: search(blocks, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
