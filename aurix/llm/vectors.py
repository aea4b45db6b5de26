"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least c lie within a distance r of each other, with
r^2 = 2 - 2c.  Pivots cut the vectors of a label into cells, each vector at home in the
cell of its nearest pivot.  By the triangle inequality, a vector can lie within r of one
at home in another cell only if that cell's pivot is at most 2r farther than its own.
Cells are written once, in blocks, to the folder that all executors share; each task reads
the pairs of blocks that it compares, so disk use grows with the vectors and not with the
pairs.  Pivots only save comparisons: any choice gives the same links.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from aurix.llm.cells import rows_by_cell, task_of
from aurix.llm.components import connected_components
from aurix.llm.near_duplicates import spanning_links
from aurix.llm.scratch import filesystem, new_folder, stored, written
from aurix.llm.text import record_batch

#: Vectors per pivot, on average, and the most pivots.
CELL, MAX_PIVOTS = 4_000, 512
#: Vectors in a block, and in the blocks that a task writes.
BLOCK, WRITTEN = 4_000, 50_000


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows at length 1 in double precision; not finite for those without a direction."""
    values = values.astype(np.float64)
    with np.errstate(all="ignore"):
        values /= np.abs(values).max(axis=1, keepdims=True)
        return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _by_label(batch: pa.RecordBatch, kind: str):
    """``(label, row numbers, values, unit vectors)`` of the vectors that can have links, by
    label and length."""
    vectors = batch.column("vector")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    ends, numbers = np.cumsum(lengths), vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).astype(kind)
    labels = batch.column("label").dictionary_encode()
    codes = pc.fill_null(labels.indices, -1).to_numpy(zero_copy_only=False)
    usable = (lengths > 0) & (codes >= 0) & batch.column("id").is_valid().to_numpy(zero_copy_only=False)
    for length, code in sorted(set(zip(lengths[usable].tolist(), codes[usable].tolist()))):
        rows = np.flatnonzero(usable & (lengths == length) & (codes == code))
        values = numbers[(ends[rows] - length)[:, None] + np.arange(length)]
        unit = _unit(values)
        good = np.isfinite(unit).all(axis=1)
        if good.any():
            yield f"{length}:{labels.dictionary[code].as_py()}", rows[good], values[good], unit[good]


def _distances(unit: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """From each vector to each pivot; without pivots, all share one cell."""
    return np.zeros((len(unit), 1)) if pivots is None else np.sqrt(np.maximum(2 - 2 * unit @ pivots.T, 0))


def _nodes(label: str, values: np.ndarray) -> np.ndarray:
    """A number for each vector of a label, the same for exact copies."""
    start = label.encode() + b"\0"
    return np.array([xxhash.xxh3_64_intdigest(start + v.tobytes()) for v in values], np.uint64).view(np.int64)


def _record(kind: str, length: int) -> np.dtype:
    return np.dtype([("node", "<i8"), ("copies", "<i8"), ("values", kind, (length,))])


def _links(one: np.ndarray, other: np.ndarray | None, cosine: float) -> list[tuple]:
    """``(node, links, null)`` of the linked vectors of two blocks, or within one, and ``(node, 0,
    other node)`` for links that connect them."""
    a = _unit(one["values"])
    b = a if other is None else _unit(other["values"])
    linked = np.concatenate([a[i : i + 256] @ b.T >= cosine for i in range(0, len(a), 256)])
    if other is None:
        np.fill_diagonal(linked, False)
    left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(left):
        return []
    linked = linked[np.ix_(left, right)]
    sides = [(one[left], linked @ (one if other is None else other)["copies"][right].astype(np.float64))]
    if other is not None:
        sides.append((other[right], one["copies"][left].astype(np.float64) @ linked))
        linked = np.block([[np.zeros((len(left),) * 2, bool), linked], [linked.T, np.zeros((len(right),) * 2, bool)]])
    nodes = np.concatenate([side["node"] for side, _ in sides]).tolist()
    counts = np.concatenate([n for _, n in sides]).astype(np.int64).tolist()
    spanning = spanning_links(len(nodes), lambda i, rest: linked[i, rest])
    return [(node, n, None) for node, n in zip(nodes, counts)] + [(nodes[i], 0, nodes[j]) for i, j in spanning]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``(id, n_links, component, kept)`` for every row: how many other vectors of the same
    label it links with, the smallest id that links lead to, and whether that is its own.

    A vector links with nothing if it or its label is null, or if it is zero or holds a null
    or a value that is not finite; vectors of different lengths don't link.  Rows that share an
    id are separate vectors.  Blocks hold about ``block`` vectors.
    """
    spark = vectors.sparkSession
    kind = "<f4" if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else "<f8"
    reach = 2 * np.sqrt(2 - 2 * cosine) + 1e-6
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))

    n_rows, pivots = source.count(), {}
    sample = source.orderBy(F.xxhash64("id"), "id").limit(min(MAX_PIVOTS, n_rows // CELL)).toArrow()
    for batch in sample.to_batches():
        for label, _, _, unit in _by_label(batch, kind):
            pivots[label] = np.unique(np.concatenate([pivots.get(label, unit[:0]), unit]), axis=0)

    def places(batches):
        for batch in batches:
            node, cell = np.zeros(len(batch), np.int64), np.full(len(batch), None, object)
            for label, rows, values, unit in _by_label(batch, kind):
                node[rows] = _nodes(label, values)
                cell[rows] = [f"{home}:{label}" for home in _distances(unit, pivots.get(label)).argmin(axis=1).tolist()]
            cell = pa.array(cell, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(node, mask=cell.is_null().to_numpy(zero_copy_only=False)), cell], ["id", "node", "cell"])

    rows = stored(source.mapInArrow(places, "id long, node long, cell string"), "vector-cells")
    known = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("owner"), F.count("*").alias("copies"), F.first("cell").alias("cell"))
    # At most one cell for each ``block`` vectors.
    large = {r.cell: -(-r["count"] // block) for r in known.groupBy("cell").count().where(F.col("count") > block).collect()}

    def spread(batches):
        schema = pa.schema([("block", pa.int64()), ("label", pa.string()), ("cell", pa.int32()), ("node", pa.int64()), ("copies", pa.int64()), ("values", pa.binary())])
        for batch in batches:
            out = []
            for label, _, values, unit in _by_label(batch, kind):
                nodes, first, copies = np.unique(_nodes(label, values), return_index=True, return_counts=True)
                homes = _distances(unit[first], pivots.get(label)).argmin(axis=1).tolist()
                for node, i, n, home in zip(nodes.tolist(), first, copies.tolist(), homes):
                    piece = node % large.get(f"{home}:{label}", 1)
                    out.append((xxhash.xxh3_64_intdigest(f"{piece}:{home}:{label}") - 2**63, label, home, node, n, values[i].tobytes()))
            yield record_batch(out, schema)

    folder = new_folder(spark, "vector-blocks")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // WRITTEN)

    def write(table: pa.Table) -> pa.Table:
        path, at, out = f"{folder}/{uuid.uuid4().hex}", 0, []
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        with written(path) as file:
            for cell in rows_by_cell(table, "block"):
                unique, first, place = np.unique(nodes[cell], return_index=True, return_inverse=True)
                one = int(cell[0])
                values = np.frombuffer(b"".join(table.column("values").take(pa.array(cell[first])).to_pylist()), kind).reshape(len(unique), -1)
                found = np.zeros(len(unique), _record(kind, values.shape[1]))
                found["node"], found["values"] = unique, values
                np.add.at(found["copies"], place, copies[cell])
                file.write(found.tobytes())
                label, home = table.column("label")[one].as_py(), table.column("cell")[one].as_py()
                far = _distances(_unit(values), pivots.get(label))
                out.append((label, home, (far - far[:, [home]]).min(axis=0).tolist(), (path, at, len(unique), values.shape[1])))
                at += found.nbytes
        place = pa.struct([("path", pa.string()), ("at", pa.int64()), ("size", pa.int32()), ("length", pa.int32())])
        label, home, gaps, places = zip(*out)
        places = [dict(zip(("path", "at", "size", "length"), p)) for p in places]
        return pa.table([pa.array(label), pa.array(home, pa.int32()), pa.array(gaps, pa.list_(pa.float64())), pa.array(places, place)], ["label", "cell", "gaps", "place"])

    blocks = source.mapInArrow(spread, "block long, label string, cell int, node long, copies long, values binary")
    blocks = blocks.groupBy(task_of("block", tasks=tasks).alias("task")).applyInArrow(write, "label string, cell int, gaps array<double>, place struct<path: string, at: long, size: int, length: int>")
    blocks = stored(blocks, "vector-blocks")

    def read(place: dict) -> np.ndarray:
        store, path = filesystem(place["path"])
        record = _record(kind, place["length"])
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_at(place["size"] * record.itemsize, place["at"]), record)

    def compare(batches):
        for batch in batches:
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                found = _links(read(one), None if one == other else read(other), cosine)
                yield record_batch(found, pa.schema([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())]))

    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.get("a.gaps", F.col("b.cell")) <= reach) & (F.get("b.gaps", F.col("a.cell")) <= reach)
    pairs = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.place") <= F.col("b.place")) & near)
    pairs = pairs.where("a.place != b.place or a.place.size > 1").select(F.col("a.place").alias("one"), F.col("b.place").alias("other"))
    found = stored(pairs.repartition(tasks).mapInArrow(compare, "node long, links long, other long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select("node", "other"))
    groups = known.drop("cell").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("owner").alias("least"))
    groups = groups.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("least").alias("component"))
    out = rows.select("id", "node").join(groups, "node", "left")
    out = out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component")))
