"""Exact top-k search by inner product over a pivot-distance index.

Vectors of whole numbers get one more coordinate that makes all of them equally
long, so the highest inner product is the smallest distance.  Each vector is
keyed by its nearest pivot and its distance to it.  Sorted by that key, the
table falls into blocks that are rings (annuli) around a pivot.

A search expands the rings in two steps.  First each query looks into the ring
of its own cell that holds it, which gives an upper bound ``r`` for the distance
of its k-th match.  By the triangle inequality no vector within ``r`` of the
query can lie in a ring that is further than ``r`` from the query's own distance
to the pivot, so the second step visits the rings within that reach and stops
there.  Bounds only skip work: the result is exact, ties included.

Pivots are a bounded sample, :data:`PIVOTS` rows by hash of id; every vector is
indexed.  Queries go through the index in blocks.  Vectors that are null, or
hold a null or non-finite component, take no part; a shorter vector counts as
padded with zeros.  A query never matches rows with its own id.  Equal scores
are ordered by id, so repeated vectors have a fixed order.  No valid vectors or
no queries give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.work import bound_batches, join_side, saved
from tallyline.sources.tables import read_table

PIVOTS = 64
BLOCK_ROWS = 2048
QUERY_BLOCK_ROWS = 256

# Share added to every bound, against rounding in the distances.
SLACK = 1e-6

_RING = "cell int, low double, high double, ids binary, vectors binary"
_MATCH = "query_id long, vec_id long, score long"


def whole_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector takes no part."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _pivot_distances(x: np.ndarray, pivots: np.ndarray, longest: float, lifted: bool) -> np.ndarray:
    """Distances to all pivots, which are lifted to the squared length ``longest``, as indexed vectors are and queries are not."""
    x, pivots = x.astype(float), pivots.astype(float)
    squared, product = (x * x).sum(axis=1), x @ pivots.T
    if lifted:
        product += np.outer(*(np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0)) for v in (x, pivots)))
        squared = np.full(len(x), longest)
    return np.sqrt(np.maximum(squared[:, None] + longest - 2 * product, 0))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where every sum fits its 53 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if most < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


class PivotIndex:
    """Rings around pivots, saved as a table with one row per ring block."""

    def __init__(self, vectors: DataFrame):
        """``vectors``: ``vec_id long, vector array<long>``, none of them null."""
        bound_batches(vectors.sparkSession)
        norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        width, longest = vectors.agg(F.max(F.size("vector")), F.max(norm)).first()
        self.width, self.longest = width or 0, longest or 0.0
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
        self.pivots = np.zeros((len(sample), self.width), dtype=np.int64)
        for at, row in enumerate(sample):
            self.pivots[at, : len(row["vector"])] = row["vector"]
        self.rings = saved(self._blocks(vectors, BLOCK_ROWS), "rings")

    def _blocks(self, vectors: DataFrame, rows: int) -> DataFrame:
        width, longest, pivots = self.width, self.longest, self.pivots

        def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = _pivot_distances(_matrix(batch.column(1), width), pivots, longest, lifted=True)
                cell = away.argmin(axis=1)
                columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cell", "away"])

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, cell, away = (batch.column(i).to_numpy() for i in (0, 2, 3))
                x, out = _matrix(batch.column(1), width), []
                for own in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(cell)) + 1):
                    for at in range(0, len(own), rows):
                        a, b = own[at], own[min(at + rows, len(own)) - 1]
                        out.append((int(cell[a]), away[a], away[b], ids[a : b + 1].tobytes(), x[a : b + 1].tobytes()))
                if out:
                    kinds = (pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["cell", "low", "high", "ids", "vectors"]
                    )

        keyed = vectors.select("vec_id", "vector").mapInArrow(key, "vec_id long, vector array<long>, cell int, away double")
        order = ["cell", "away", "vec_id"]
        return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(gather, _RING)

    def _windows(self, queries: DataFrame, seeded: bool) -> DataFrame:
        """Blocks of queries with the part of each cell that they must see.

        ``queries`` holds ``query_id, vector, least``; ``least`` is the k-th
        score found so far.  Unseeded queries see only their own place.
        """
        width, longest, pivots = self.width, self.longest, self.pivots
        margin = SLACK * (1 + np.sqrt(longest))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, x, least = batch.column(0).to_numpy(), _matrix(batch.column(1), width), batch.column(2).to_numpy()
                away, out = _pivot_distances(x, pivots, longest, lifted=False), []
                if seeded:
                    radius = np.sqrt(np.maximum((x.astype(float) ** 2).sum(axis=1) + longest - 2 * least, 0))
                else:
                    radius, home = np.zeros(len(x)), away.argmin(axis=1)
                for cell in range(len(pivots)):
                    seen = np.arange(len(x)) if seeded else np.flatnonzero(home == cell)
                    seen = seen[np.argsort(away[seen, cell], kind="stable")]
                    for at in range(0, len(seen), QUERY_BLOCK_ROWS):
                        q = seen[at : at + QUERY_BLOCK_ROWS]
                        low, high = (away[q, cell] - radius[q]).min() - margin, (away[q, cell] + radius[q]).max() + margin
                        out.append((cell, low, high, ids[q].tobytes(), x[q].tobytes(), least[q].tobytes()))
                if out:
                    kinds = (pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        schema = "cell int, from double, to double, query_ids binary, query_vectors binary, least binary"
        names = [part.split()[0] for part in schema.split(", ")]
        return queries.select("query_id", "vector", "least").mapInArrow(run, schema)

    def _matches(self, windows: DataFrame, k: int) -> DataFrame:
        """The best ``k`` matches of each query in the rings that its windows touch."""
        width = self.width
        met = join_side(self.rings, saved(windows, "windows"), ["cell"], "inner", F.octet_length("query_vectors"))
        met = met.filter("high >= `from` and low <= `to`").select("ids", "vectors", "query_ids", "query_vectors", "least")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, x, query_ids, q, least in zip(*(c.to_pylist() for c in batch.columns)):
                    ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                    x, q = (np.frombuffer(v, np.int64).reshape(-1, width) for v in (x, q))
                    found = []
                    for query, floor, scores in zip(query_ids, np.frombuffer(least), _products(q, x)):
                        able = np.flatnonzero((scores >= floor) & (ids != query))
                        if len(able) > k:
                            able = able[scores[able] >= np.partition(scores[able], -k)[-k]]
                        best = able[np.lexsort((ids[able], -scores[able]))][:k]
                        found.append((np.full(len(best), query), ids[best], scores[best]))
                    columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return met.mapInArrow(score, _MATCH).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``query_id, rank, vec_id, score`` of the ``k`` best matches of each ``query_id, vector`` row."""
        unbounded = F.lit(float("-inf")).alias("least")
        first = self._matches(self._windows(queries.select("query_id", "vector", unbounded), seeded=False), k)
        bounds = first.filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
        known = queries.join(bounds, "query_id", "left").select("query_id", "vector", F.coalesce("least", unbounded).alias("least"))
        return self._matches(self._windows(known, seeded=True), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10, scale: int = 1024, every: int = 100) -> DataFrame:
    """The ``k`` best matches among all embeddings for every embedding whose id is divisible by ``every``."""
    bound_batches(spark)
    table = read_table(spark, root, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), whole_vector(F.col("embedding"), scale).alias("vector"))
    vectors = vectors.filter("vec_id is not null and vector is not null")
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return PivotIndex(vectors).search(queries, k)
