"""Near-duplicate documents by MinHash and sequential verification.

1. Each document becomes a set of word shingles, a signature of ``HASHES`` minimum
   hashes and ``BANDS`` band keys.  Documents with equal sets are one from here on.
2. Documents that share a band key are compared by signature, ``BATCH`` hashes at a
   time.  After each batch, a pair is dropped if its matches make it too unlikely to reach
   the threshold; over all batches, one that does is lost with a chance below ``MISS``.
3. What survives forms clusters.  The full shingle sets of a cluster meet in one place,
   where links are confirmed exactly and only a spanning forest of them is kept.
4. Connected components of the links give the groups of near-duplicates.

With the defaults, a pair at a similarity of exactly 0.8 has a chance of 3 in a million
to share no band, and a closer pair less.
"""

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurix.llm.cells import in_cells, rows_by_cell, task_of
from aurix.llm.components import connected_components
from aurix.llm.scratch import stored
from aurix.llm.text import WordHasher, distinct, mix, record_batch, utf8, window_hashes

HASHES, BATCH, BANDS, BAND_ROWS = 128, 32, 24, 4
#: Chance to drop a pair that reaches the threshold, over all batches together.
MISS = 1e-4
#: Documents with a common band key, and shingles of a cluster, that one block holds.
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 3_000_000

_FACTORS = np.random.default_rng(2024).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_set(text: bytes, width: int, hasher: WordHasher) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words, A-Z in lower case.
    A shorter text is one shingle; a text without words has none."""
    hashes = hasher(text.lower())
    return distinct(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    parts = [np.multiply.outer(_FACTORS, shingles[i : i + 4096]).min(axis=1) for i in range(0, len(shingles), 4096)]
    return mix(np.min(parts, axis=0))


def _fewer(m: int, n: int, share: float) -> float:
    """The chance of at most ``m`` matches among ``n`` hashes that match with chance ``share``."""
    return sum(comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(m + 1))


def lost(least: dict[int, int], share: float) -> float:
    """The chance that a pair whose hashes match with chance ``share`` is dropped at some look."""
    batch = [comb(BATCH, i) * share**i * (1 - share) ** (BATCH - i) for i in range(BATCH + 1)]
    left = np.ones(1)
    for m in least.values():
        left = np.convolve(left, batch)
        left[:m] = 0
    return 1 - left.sum()


def least_matches(percent: int) -> dict[int, int]:
    """After how many compared hashes how many must match for a pair to stay.

    A pair stays while its similarity reaches the threshold with a posterior probability of at
    least some bound, all similarities being equally likely before.  The bound starts at
    ``MISS`` and is halved until a pair at the threshold is lost with a chance below ``MISS``, over
    all looks.  Signatures keep 8 bits of a hash, so different ones agree once in 256."""
    share, bound = percent / 100 + (1 - percent / 100) / 256, MISS

    def posterior(m: int, n: int) -> float:
        # With a uniform prior, the posterior is a beta distribution, whose upper tail is a binomial sum.
        return _fewer(m, n + 1, share) / _fewer(m, n + 1, 1 / 256)

    while True:
        least = {n: next(m for m in range(n + 1) if posterior(m, n) >= bound) for n in range(BATCH, HASHES + 1, BATCH)}
        if lost(least, share) <= MISS:
            return least
        bound /= 2


def spanning_links(n: int, near) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``n`` items.  ``near(i, rest)`` says
    which items of the array ``rest`` item i links with.  An item that has been reached is
    never compared again with others that have, so a dense group costs little more than
    its size."""
    links, rest, reached = [], np.arange(n), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        if len(rest) and (hit := near(one, rest)).any():
            found = rest[hit]
            links += [(one, x) for x in found]
            reached += found.tolist()
            rest = rest[~hit]
    return links


def _similar_signatures(percent: int):
    least = least_matches(percent)

    def similar(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
        edges = set()
        for cell in rows_by_cell(table, "key", "low", "high"):
            own = signatures[cell]

            def near(one, rest, own=own):
                alive, same = np.arange(len(rest)), 0
                for n, m in least.items():
                    same = same + (own[rest[alive], n - BATCH : n] == own[one, n - BATCH : n]).sum(axis=1)
                    alive, same = alive[same >= m], same[same >= m]
                hit = np.zeros(len(rest), bool)
                hit[alive] = True
                return hit

            edges.update((int(ids[cell[a]]), int(ids[cell[b]])) for a, b in spanning_links(len(cell), near))
        return pa.Table.from_batches([record_batch(list(edges), _EDGES)])

    return similar


def _similar_sets(percent: int):
    def similar(table: pa.Table) -> pa.Table:
        ids, sets, edges = table.column("id").to_numpy(), table.column("shingles"), []
        for cell in rows_by_cell(table, "component", "low", "high"):
            own = [np.frombuffer(sets[int(i)].as_py(), np.uint64) for i in cell]
            sizes = np.array([len(s) for s in own])
            codes = np.unique(np.concatenate(own), return_inverse=True)[1]
            starts = np.concatenate(([0], np.cumsum(sizes)))
            present = np.zeros(codes.max() + 1, bool)
            left = {"codes": codes, "owner": np.repeat(np.arange(len(own)), sizes)}

            def near(one, rest, sizes=sizes, codes=codes, starts=starts, present=present, left=left):
                if 2 * sizes[rest].sum() < len(left["codes"]):
                    keep = np.isin(left["owner"], rest)
                    left.update(codes=left["codes"][keep], owner=left["owner"][keep])
                mine = codes[starts[one] : starts[one + 1]]
                present[mine] = True
                common = np.bincount(left["owner"][present[left["codes"]]], minlength=len(sizes))[rest]
                present[mine] = False
                return 100 * common >= percent * (sizes[one] + sizes[rest] - common)

            edges += [(int(ids[cell[a]]), int(ids[cell[b]])) for a, b in spanning_links(len(cell), near)]
        return pa.Table.from_batches([record_batch(edges, _EDGES)])

    return similar


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, text_hash, n_shingles, component, kept)`` for every row: Spark's ``xxhash64``
    of the text, the number of distinct shingles, the smallest id that links lead to, and
    whether that is the row's own.

    Documents link if they have at least ``percent`` % of their shingles in common
    (intersection by union).  A document without words, or with a null text or id, links
    with nothing and is kept.  Rows that repeat an id are one document if their texts are
    equal; otherwise each is judged by its own text.
    """
    spark = docs.sparkSession
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))

    def sketch(batches):
        hasher = WordHasher()
        for batch in batches:
            out = []
            for one, text_hash, text in zip(batch.column("id").to_pylist(), batch.column("text_hash").to_pylist(), utf8(batch.column("text"))):
                shingles = shingle_set(text, shingle_words, hasher)
                if one is None or not len(shingles):
                    out.append((one, text_hash, len(shingles), None, None, None))
                    continue
                least = minimum_hashes(shingles)
                bands = window_hashes(least[: BANDS * BAND_ROWS], BAND_ROWS)[::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)
                out.append((one, text_hash, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), least.astype(np.uint8).tobytes(), bands.view(np.int64)))
            yield record_batch(out, _SKETCH)

    sketches = stored(rows.mapInArrow(sketch, "id long, text_hash long, n_shingles long, digest binary, signature binary, bands array<long>"), "sketches")
    # A set goes by the smallest id that has it, its owner.  If an id owns several sets, the
    # others go by a hash.
    first = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("owner"))
    place = F.row_number().over(Window.partitionBy("owner").orderBy("digest"))
    first = first.withColumn("node", F.when(place == 1, F.col("owner")).otherwise(F.xxhash64("digest")))
    first = sketches.withColumnRenamed("id", "owner").join(first, ["digest", "owner"]).dropDuplicates(["digest", "owner"])
    first = stored(first.withColumnRenamed("node", "id"), "distinct-sets")

    keys = first.select("id", F.explode("bands").alias("key"))
    shared = in_cells(keys, "key", "id", F.lit(1), BLOCK_DOCS).join(first.select("id", "signature"), "id")
    pairs = shared.groupBy(task_of("key", "low", "high", tasks=tasks).alias("task")).applyInArrow(_similar_signatures(percent), "a long, b long")
    clusters = connected_components(pairs).withColumnRenamed("node", "id")

    def shingles(batches):
        hasher = WordHasher()
        for batch in batches:
            sets = [shingle_set(text, shingle_words, hasher).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array(sets, pa.binary())], ["id", "component", "shingles"])

    clusters = clusters.join(first.select("id", "owner", "text_hash"), "id")
    texts = rows.withColumnRenamed("id", "owner").dropDuplicates(["owner", "text_hash"]).join(clusters, ["owner", "text_hash"])
    sets = stored(texts.select("id", "component", "text").mapInArrow(shingles, "id long, component long, shingles binary"), "shingle-sets")
    met = in_cells(sets.select("id", "component", (F.length("shingles") / 8).alias("n")), "component", "id", F.col("n"), BLOCK_SHINGLES)
    met = met.join(sets.select("id", "shingles"), "id")
    links = met.groupBy(task_of("component", "low", "high", tasks=tasks).alias("task")).applyInArrow(_similar_sets(percent), "a long, b long")

    groups = first.select("digest", "id", "owner").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("digest", "owner", F.coalesce("component", "id").alias("component"))
    # Where a hash is among the nodes of a component, its smallest node may not be its smallest id.
    least = groups.groupBy("component").agg(F.min("owner").alias("least")).where("least != component")
    groups = groups.join(least, "component", "left").select("digest", F.coalesce("least", "component").alias("component"))
    found = sketches.select("id", "text_hash", "n_shingles", "digest").join(groups, "digest", "left")
    return found.select("id", "text_hash", "n_shingles", F.coalesce("component", "id").alias("component")).withColumn("kept", F.col("id").eqNullSafe(F.col("component")))
