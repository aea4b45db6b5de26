"""Centroid clustering that looks again only at vectors whose cluster may have changed.

When a vector is compared with all centroids, the gap between its second nearest and its
nearest one tells how far centroids may move before another can win.  Each cluster keeps its
vectors in a heap by that gap, offset by what the cluster's centroids had drifted when it was
measured.  A round adds its drift to the cluster's total once, and pops the vectors whose
gap that total has used up.  Only these are compared with all centroids again.

The heap of all clusters is a row of tables sorted by cluster and gap, one for each round.
Popping reads the head of each: the condition reaches the Parquet scan.  An entry stays where
it was written, and counts until the cluster's total has passed it.
"""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import stored

#: Greatest component, as an integer, that keeps squared distances of 64 components exact in a long.
LARGEST = 1 << 27
#: Gaps closer than this to zero count as used up, against rounding.
SLACK = 1e-3

_HEAP = "id long, vector binary, was int, cluster int, due double"
_RESULT = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _vectors(column: pa.Array) -> np.ndarray:
    """The integer vectors of a batch, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.int64)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid."""
    top = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if top * top * vectors.shape[1] < 1 << 50:  # products are exact in double precision
        vectors, centroids = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``(id, vector)`` with ``floor(scale * x)`` of each component as packed 32-bit integers.
    Rows are left out if the vector is null, has another size, or holds a null, a value that is
    not finite or one beyond ``LARGEST``."""

    def convert(batches):
        for batch in batches:
            column = batch.column("vector")
            flat = column.flatten()
            values = np.floor(scale * flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)).reshape(-1, size)
            right = np.isfinite(values).all(1) & (np.abs(np.nan_to_num(values)).max(1, initial=0) <= LARGEST)
            packed = [v.tobytes() for v in values[right].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(right)), pa.array(packed, pa.binary())], ["id", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(F.size("vector") == size)
    return rows.mapInArrow(convert, "id long, vector binary")


def _rescan(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Compare vectors with all centroids, and put them in the heap of the nearest one (ties:
    the first) with the total drift at which they are due again."""

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = _squares(_vectors(batch.column("vector")), centroids)
            nearest = squares.argmin(1)
            near = np.sqrt(squares[np.arange(len(squares)), nearest])
            np.put_along_axis(squares, nearest[:, None], np.iinfo(np.int64).max, 1)
            due = np.sqrt(squares.min(1)) - near + drift[nearest]
            columns = [batch.column("id"), batch.column("vector"), batch.column("was"), pa.array(nearest, pa.int32()), pa.array(due)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "was", "cluster", "due"])

    return stored(rows.mapInArrow(assign, _HEAP).sortWithinPartitions("cluster", "due"), "cluster-heap")


def _moves(heap: DataFrame, n_clusters: int) -> DataFrame:
    """``(cluster, at, value)``: by how much each component's sum changes as vectors of ``heap``
    leave their former cluster for the new one.  The place after the last component counts vectors."""

    def change(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch.column("vector"))
            vectors = np.hstack([vectors, np.ones((len(vectors), 1), np.int64)])
            was, now = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("was", "cluster"))
            sums = np.zeros((n_clusters, vectors.shape[1]), np.int64)
            np.add.at(sums, now, vectors)
            np.subtract.at(sums, was[was >= 0], vectors[was >= 0])
            cluster, at = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(at, pa.int32()), pa.array(sums[cluster, at])], ["cluster", "at", "value"])

    moved = heap.where("was != cluster").mapInArrow(change, "cluster int, at int, value long")
    return moved.groupBy("cluster", "at").agg(F.sum("value").alias("value"))


def _entries(heap: DataFrame, above: np.ndarray | None, upto: np.ndarray | None = None) -> DataFrame:
    """Entries of a heap whose gap lies within the given totals of their cluster."""
    if above is None and upto is None:
        return heap

    def within(cluster: int) -> Column:
        found = F.col("cluster") == cluster
        if above is not None:
            found &= F.col("due") > float(above[cluster])
        return found if upto is None else found & (F.col("due") <= float(upto[cluster]))

    return heap.where(reduce(Column.__or__, map(within, range(len(upto if above is None else above)))))


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 64, n_clusters: int = 16, rounds: int = 3
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every vector that
    ``integer_vectors`` keeps, after ``rounds`` moves of the centroids and a last assignment.

    Vectors are compared as integers, so results are exact and don't depend on how rows are
    spread.  Centroids start as the vectors whose ids come first by SHA-256, fewer if there are
    fewer vectors; then each becomes the floor of its vectors' mean, and stays if it has none.
    Distances are squared, inertia is their sum, null if beyond a long.  Rows that share an id
    are separate vectors; rows without one are assigned but never start a centroid.  If no
    vector can start one, the result is empty.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, id_col, vector_col, size, scale), "integer-vectors")
    first = points.where("id is not null").orderBy(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256), "vector").limit(n_clusters).collect()
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64).reshape(-1, size)
    if not first:
        return spark.createDataFrame([], _RESULT)

    sums = np.zeros((len(centroids), size + 1), np.int64)
    drift = np.zeros(len(centroids))
    # Each heap table with the totals that were popped from it so far.
    heaps = [(_rescan(points.withColumn("was", F.lit(-1)), centroids, drift), None)]
    for _ in range(rounds):
        for r in _moves(heaps[-1][0], len(centroids)).collect():
            sums[r.cluster, r.at] += r.value
        counts = sums[:, -1:]
        moved = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
        steps = np.sqrt(((moved - centroids) ** 2).sum(1).astype(np.float64))
        drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids = moved
        due = reduce(DataFrame.union, [_entries(heap, popped, drift + SLACK) for heap, popped in heaps])
        heaps = [(heap, drift + SLACK) for heap, _ in heaps]
        heaps.append((_rescan(due.withColumn("was", F.col("cluster")), centroids, drift), None))

    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                own = centroids[batch.column("cluster").to_numpy()]
                squares = ((_vectors(batch.column("vector")) - own) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(squares)], ["id", "cluster", "distance"])

    placed = reduce(DataFrame.union, [_entries(heap, popped) for heap, popped in heaps])
    placed = stored(placed.mapInArrow(measure, "id long, cluster int, distance long"), "clustered-vectors")
    digests = [(c, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids.tolist())]
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance")).first()[0]
    facts = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return placed.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
