"""Secrets in texts, told from examples by who else has them.

A key pasted from a manual turns up with many owners; a live one stays with its own.  So
every candidate value of the corpus is counted by the distinct repositories and owners whose
texts hold it.  Patterns with a clear form always count as findings.  A bare random-looking
string counts only if few others have it, as hashes of files, sample keys and the like are
copied widely.
"""

import hashlib
import re
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import stored

#: Kinds of findings, in the order that spans at one place are listed.
KINDS = ("assign", "access", "hex", "bare")
_BARE = KINDS.index("bare")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
_SPANS = "array<struct<start: long, kind: int, end: long, value: binary>>"


def _random_looking(value: str) -> bool:
    """Letters and digits, with at least three bits of entropy in a character."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(s * log2(s) for s in shares) >= 3


def find_candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """``(start, kind, end, hash of the value)`` of each candidate, in code points.

    Values are hashed, so that no intermediate table holds a secret.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    formed = sorted((start, end) for start, _, end, _ in found)
    at, reach = 0, 0
    for m in _LONG.finditer(text):
        while at < len(formed) and formed[at][0] < m.end():
            reach = max(reach, formed[at][1])
            at += 1
        if reach <= m.start() and _random_looking(m[0]):
            found.append((m.start(), _BARE, m.end(), m[0]))
    return [(*span, hashlib.blake2b(value.encode(), digest_size=16).digest()) for *span, value in sorted(found)]


def _copied_values(held: DataFrame, owners: int, repositories: int) -> DataFrame:
    """Values held by at least so many owners or repositories, and how often they occur."""
    counts = held.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"), F.count("*").alias("times"))
    return stored(counts.where((F.col("owners") >= owners) | (F.col("repositories") >= repositories)).select("value", "times"), "copied-values")


def _with_copied(held: DataFrame, copied: DataFrame) -> DataFrame:
    """``held`` with a flag for copied values.

    A value with more than a thousandth of all occurrences would fill one task of a
    join.  There are fewer than a thousand of these, so they are broadcast.
    """
    total = copied.agg(F.sum("times")).first()[0] or 0
    common = F.broadcast(copied.where(F.col("times") * 1000 > total).select("value"))
    rare = copied.where(F.col("times") * 1000 <= total).select("value", F.lit(True).alias("copied"))
    often = held.join(common, "value", "left_semi").withColumn("copied", F.lit(True))
    return often.unionByName(held.join(common, "value", "left_anti").join(rare, "value", "left").fillna(False, "copied"))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    copied_owners: int = 3,
    copied_repositories: int = 20,
) -> DataFrame:
    """``(id, spans, n_live, n_copied)`` for every row: its findings as an array of structs
    ``start, kind, end`` by place (``kind`` is a number in ``KINDS``; code points, end
    exclusive), and how many of them hold a value that few others have or that is copied widely.

    A value is copied widely if at least ``copied_owners`` owners or ``copied_repositories``
    repositories have it.  Bare strings are then no findings; other kinds always are.  Null
    owners and repositories count as none.  A null or empty text has no findings.  Rows that
    share an id, or have none, are judged each by its own text.
    """

    def scan(batches):
        for batch in batches:
            found = [find_candidates(text or "") for text in batch.column("text").to_pylist()]
            spans = pa.array([[dict(zip(("start", "kind", "end", "value"), span)) for span in one] for one in found], pa.list_(_SPAN))
            kept = [batch.column(c) for c in ("id", "repository", "owner")]
            yield pa.RecordBatch.from_arrays([*kept, spans], ["id", "repository", "owner", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text")
    )
    rows = rows.mapInArrow(scan, f"id {id_type}, repository string, owner string, found {_SPANS}")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    held = rows.select("row", "repository", "owner", F.explode("found").alias("span")).select("row", "repository", "owner", "span.*")
    judged = _with_copied(held.drop("repository", "owner"), _copied_values(held, copied_owners, copied_repositories))
    judged = judged.where(~F.col("copied") | (F.col("kind") != _BARE))
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"), F.count_if("copied").alias("n_copied"))
    out = rows.select("row", "id").join(spans, "row", "left").select("id", F.coalesce("spans", F.expr("array()")).alias("spans"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
    return out.select("id", "spans", (F.size("spans") - F.col("n_copied")).alias("n_live"), "n_copied")


def spans_text(spans: str, base_only: bool = False):
    """Spans as text, ``kind:start:end`` joined by commas."""
    spans = F.filter(spans, lambda s: s["kind"] < _BARE) if base_only else F.col(spans)
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str):
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
