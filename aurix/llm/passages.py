"""Removal of passages that an earlier document already has.

A window is a run of ``width`` consecutive words of one document.  A word is
removed when a window over it also occurs in a document with a smaller id.

Hashing every window of a corpus would move far more data than its text.  So the
first step hashes short anchors, and only at positions whose remainder by
``PERIOD`` is in ``COVER``.  Every remainder is a difference of two members of
``COVER``, so wherever two documents share a window, some anchor within it is
hashed in both.  Anchors that two documents share then mark where a shared window
can be, and only the windows there are hashed and compared.

Occurrences meet by hash in packed arrays.  Each task first settles the ones that
it sees itself and forwards only those of the smallest document, so a passage that
a third of all documents share reaches a task at most once for each chunk of texts.
What a bucket of hashes finds goes back to its documents in two steps, by row and column of a
grid of buckets.  So n buckets send about n ** 1.5 packed rows each time, not n ** 2.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from aurix.llm.text import WordHasher, covered, record_batch, utf8, window_hashes

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Occurrences that a task holds before it sends them on.
CHUNK = 1_500_000

_PACKED = "bucket int, hashes binary, docs binary, spots binary"


def _marks(text: bytes, spots: np.ndarray) -> np.ndarray:
    """Word positions with a checksum of their text in the upper half, so that rows that share an
    id don't take each other's."""
    return spots | (zlib.crc32(text) >> 1) << 32


def own_spots(text: bytes, marks: bytes) -> np.ndarray:
    """The word positions among packed marks that belong to the text."""
    marks = np.frombuffer(marks, np.int64)
    return marks[marks >> 32 == zlib.crc32(text) >> 1] & 0xFFFFFFFF


def repeated(hashes: np.ndarray, docs: np.ndarray, both: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence of a hash: whether another document with a smaller id
    (``both``: any other document) has it too, and whether its own document is the
    smallest that has it."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    new = np.concatenate(([True], h[1:] != h[:-1]))
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    last = np.concatenate((first[1:], [len(h)])) - 1
    smallest = d == d[first][group]
    marked = ~smallest
    if both:
        marked |= (d[first] != d[last])[group]
    out = np.empty(len(h), bool), np.empty(len(h), bool)
    out[0][order], out[1][order] = marked, smallest
    return out


def _dealt(part: np.ndarray, *columns: np.ndarray):
    """For each value of ``part``, it and the packed entries of the columns that have it."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
    for a, b in zip(cuts, [*cuts[1:], len(part)]):
        yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def _packed(chunk: list, buckets: int, both: bool) -> pa.RecordBatch:
    """Rows of ``_PACKED`` for the occurrences of a chunk of documents.  Rows without
    hashes carry what the chunk has settled."""
    docs = np.repeat(np.array([d for d, _, _ in chunk], np.int64), [len(s) for _, _, s in chunk])
    hashes = np.concatenate([h for _, h, _ in chunk])
    spots = np.concatenate([s for _, _, s in chunk])
    marked, smallest = repeated(hashes, docs, both)
    rows = list(_dealt((hashes[smallest] % np.uint64(buckets)).astype(np.int64), hashes[smallest], docs[smallest], spots[smallest]))
    rows += [(bucket, b"", *rest) for bucket, *rest in _dealt(docs[marked] % buckets, docs[marked], spots[marked])]
    return record_batch(rows, pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("spots", pa.binary())]))


def _settle(buckets: int, both: bool):
    """Group function: the marked word positions of a bucket, packed by where they go next."""
    side = math.isqrt(buckets - 1) + 1

    def settle(table: pa.Table) -> pa.Table:
        hashes, docs, spots, done = [], [], [], []
        for h, d, s in zip(*(table.column(c).to_pylist() for c in ("hashes", "docs", "spots"))):
            d, s = np.frombuffer(d, np.int64), np.frombuffer(s, np.int64)
            if h:
                hashes.append(np.frombuffer(h, np.uint64))
                docs.append(d)
                spots.append(s)
            else:
                done.append((d, s))
        if hashes:
            docs, spots = np.concatenate(docs), np.concatenate(spots)
            marked, _ = repeated(np.concatenate(hashes), docs, both)
            done.append((docs[marked], spots[marked]))
        docs, spots = (np.concatenate(x) for x in zip(*done))
        row = table.column("bucket")[0].as_py() % side
        return _table(row * side + docs % buckets % side, docs, spots, "via", pa.int32())

    return settle


def _table(part: np.ndarray, docs: np.ndarray, spots: np.ndarray, name: str, kind: pa.DataType) -> pa.Table:
    schema = pa.schema([(name, kind), ("docs", pa.binary()), ("spots", pa.binary())])
    return pa.Table.from_batches([record_batch(list(_dealt(part, docs, spots)), schema)])


def _positions(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("docs", "spots"))


def _relay(buckets: int):
    """Group function: positions from some of the buckets, packed by where their documents
    gather."""

    def relay(table: pa.Table) -> pa.Table:
        docs, spots = _positions(table)
        return _table(docs % buckets, docs, spots, "part", pa.int32())

    return relay


def _gather(table: pa.Table) -> pa.Table:
    """Group function: one row of positions for each document."""
    docs, spots = _positions(table)
    return pa.Table.from_batches([record_batch(list(_dealt(docs, spots)), pa.schema([("id", pa.int64()), ("spots", pa.binary())]))])


def _marked(rows: DataFrame, occurrences, buckets: int, both: bool) -> DataFrame:
    """``(id, spots)``: word positions of ``rows`` whose hash, as ``occurrences`` gives
    it for a batch, other documents share."""

    def pack(batches):
        chunk, held, hasher = [], 0, WordHasher()
        for batch in batches:
            for one in occurrences(batch, hasher):
                chunk.append(one)
                held += len(one[1])
                if held >= CHUNK:
                    yield _packed(chunk, buckets, both)
                    chunk, held = [], 0
        if chunk:
            yield _packed(chunk, buckets, both)

    packed = rows.mapInArrow(pack, _PACKED)
    marks = packed.groupBy("bucket").applyInArrow(_settle(buckets, both), "via int, docs binary, spots binary")
    relayed = marks.groupBy("via").applyInArrow(_relay(buckets), "part int, docs binary, spots binary")
    return relayed.groupBy("part").applyInArrow(_gather, "id long, spots binary")


def _anchors(width: int):
    """Anchors of documents long enough to have a window, at cover positions."""
    short = width - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(batch, hasher):
        for doc, text in zip(batch.column("id").to_pylist(), utf8(batch.column("text"))):
            words = hasher(text)
            if doc is not None and len(words) >= width:
                hashes = window_hashes(words, short)
                spots = np.flatnonzero(np.resize(cover, len(hashes)))
                yield doc, hashes[spots], _marks(text, spots)

    return anchors


def _windows(width: int):
    """Windows that hold a shared anchor where the other document can have one too."""

    def windows(batch, hasher):
        for doc, text, marks in zip(batch.column("id").to_pylist(), utf8(batch.column("text")), batch.column("spots").to_pylist()):
            if marks is None:
                continue
            hashes = window_hashes(hasher(text), width)
            shared = np.zeros(len(hashes) + PERIOD, np.int64)
            shared[own_spots(text, marks)] = 1
            before = np.concatenate(([0], np.cumsum(shared)))
            spots = np.flatnonzero(before[PERIOD : PERIOD + len(hashes)] > before[: len(hashes)])
            yield doc, hashes[spots], _marks(text, spots)

    return windows


def passage_starts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``(id, spots)`` for the documents that repeat a passage: packed marks of the words at
    which a window begins that a document with a smaller id has too (see ``own_spots``).

    ``width`` is at least ``PERIOD``.  A null text has no words, and a row with a null id
    repeats nothing.  Rows that repeat an id don't remove each other's words, and each loses
    only what its own text repeats.  Words count as equal only if their bytes are.
    """
    if width < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    near = _marked(rows, _anchors(width), buckets, both=True)
    # A left join, as callers use to bring the result to the texts, so that both read one shuffle of them.
    return _marked(rows.join(near, "id", "left"), _windows(width), buckets, both=False)


def kept_words(text: bytes, marks: bytes | None, width: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside the marked windows."""
    words = text.split()
    if not marks:
        return len(words), words
    gone = covered(np.unique(own_spots(text, marks)), width, len(words))
    return len(words), [w for w, out in zip(words, gone.tolist()) if not out]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``docs`` without the words of repeated passages.  A text that loses words becomes the
    rest of its words joined by spaces; any other text stays as it is."""

    def rest(text: bytes, marks: bytes | None) -> str:
        n, words = kept_words(text, marks, width)
        return (text if len(words) == n else b" ".join(words)).decode("utf-8", "replace")

    @arrow_udf("string")
    def strip(texts: pa.Array, spots: pa.Array) -> pa.Array:
        return pa.array(map(rest, utf8(texts), spots.to_pylist()), pa.string())

    starts = passage_starts(docs, id_col, text_col, width).select(F.col("id").alias("_passage_id"), F.col("spots").alias("_passage_spots"))
    marked = docs.join(starts, F.col(id_col) == F.col("_passage_id"), "left")
    text = F.when(F.col("_passage_id").isNull(), F.col(text_col)).otherwise(strip(text_col, "_passage_spots"))
    return marked.withColumn(text_col, text).select(*(F.col(f"`{c}`") for c in docs.columns))
