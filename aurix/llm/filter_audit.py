"""How the filters of a corpus overlap, and what each costs in every order.

Each filter leaves a table of the ids that fail it.  These tables alone tell what a row of
filters keeps, without reading a text again: an anti-join with the table of each filter so far
leaves the survivors.  They don't depend on the order of these filters, so each set of filters
is worked out once, for all orders that begin with it.
"""

import re
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import new_folder, stored
from aurix.llm.text import record_batch, utf8

_SYMBOL = re.compile(rb"[#$%&*|]")


def _failed_filters(text: bytes) -> list[str]:
    """Which of the filters A to D a text fails: too short, too repetitive, too many capitals,
    symbols."""
    words, codes = text.split(), np.frombuffer(text, np.uint8)
    capitals, characters = np.count_nonzero((codes >= 65) & (codes <= 90)), np.count_nonzero(codes & 0xC0 != 0x80)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * capitals > 10 * characters,
        "D": _SYMBOL.search(text) is not None,
    }
    return [name for name, failed in fails.items() if failed]


def text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> tuple[DataFrame, dict[str, DataFrame]]:
    """What ``audit_filters`` takes, for five filters on texts: (A) under 100 words, (B) under
    80 % distinct words, (C) over 10 % capitals, (D) a symbol of ``#$%&*|``, (E) the same
    text as a document with a smaller id.

    Null texts are empty, null parts are the empty string.  Each row counts by itself, also if it
    shares its id; without an id it never fails E.  ``labels`` tells by id which documents are
    good (``quality`` 1) and ``toxic`` (1); of repeated labels, one is enough.
    """
    schema = pa.schema([("id", pa.int64()), ("part", pa.string()), ("failed", pa.list_(pa.string())), ("digest", pa.binary())])

    def judge(batches):
        for batch in batches:
            texts = utf8(batch.column("text"))
            judged = [(_failed_filters(t), xxhash.xxh3_128_digest(t)) for t in texts]
            yield record_batch(list(zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), *zip(*judged))), schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(judge, "id long, part string, failed array<string>, digest binary")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "filter-verdicts")

    first = rows.groupBy("digest").agg(F.min("id").alias("id"))
    later = rows.where("id is not null").join(first, ["digest", "id"], "left_anti")
    failed = rows.select("row", F.explode("failed").alias("filter")).union(later.select("row", F.lit("E")))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.expr("bool_or(quality <=> 1)").alias("good"), F.expr("bool_or(toxic <=> 1)").alias("toxic"))
    rows = rows.select("row", "id", "part").join(known, "id", "left").select("row", "part", "good", "toxic")
    return stored(rows.fillna(False, ["good", "toxic"]), "filtered-rows"), store_failures(failed, "ABCDE")


def store_failures(failed: DataFrame, filters: str) -> dict[str, DataFrame]:
    """One table of rows per filter, from pairs ``(row, filter)`` of those that fail it."""
    path = new_folder(failed.sparkSession, "filter-failures")
    failed.write.partitionBy("filter").parquet(path)
    tables = failed.sparkSession.read.schema("row long, filter string").parquet(path)
    return {f: tables.where(F.col("filter") == f).select("row") for f in filters}


def _survivors(rows: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """``(part, past, n, good, toxic)``: what each set of filters leaves.  ``past`` names the
    filters of the set in ascending order."""
    names, left = sorted(failures), rows.withColumn("past", F.lit(""))
    counts = [left]
    for size in range(len(names)):
        # A set grows by filters after its last, so that it comes up once.
        grown = [left.where(F.right("past", F.lit(1)) < f).join(failures[f], "row", "left_anti").withColumn("past", F.concat("past", F.lit(f))) for f in names[size:]]
        left = stored(reduce(DataFrame.union, grown), "survivors")
        counts.append(left)
    return reduce(DataFrame.union, counts).groupBy("part", "past").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_filters(rows: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """Each filter's effect at its step of every order: ``part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley``.

    ``rows`` has a unique ``row``, a ``part`` to count by, and booleans ``good`` and ``toxic``.
    ``failures`` gives for each filter, named by one letter, a table of the rows that fail it.
    Counts are per part: rows left after the step, removed by it, failing its filter but removed
    before, failing no other filter, good and toxic ones removed, and what the filter removes
    summed over all orders.  Steps that remove nothing are listed too.  Without rows there are no parts.
    """
    names = sorted(failures)
    left = stored(_survivors(rows, failures), "survivor-counts")
    fails = reduce(DataFrame.union, [rows.join(failures[f], "row", "left_semi").groupBy("part").agg(F.count("*").alias("fails")).withColumn("filter", F.lit(f)) for f in names])

    orders = [(*("".join(part) for part in (order, order[k], sorted(order[:k]), sorted(order[: k + 1]))), k + 1) for order in permutations(names) for k in range(len(names))]
    listed = ", ".join(f"struct('{order}', '{one}', '{before}', '{past}', {step})" for order, one, before, past, step in orders)
    steps = left.where("past = ''").select("part", F.expr(f"inline(array({listed})) AS (filter_order, filter, before, past, step)"))

    none = F.lit(0).cast("long")
    before = left.select("part", F.col("past").alias("before"), *(F.col(c).alias(f"{c}_before") for c in ("n", "good", "toxic")))
    found = steps.join(before, ["part", "before"], "left").join(left, ["part", "past"], "left").join(fails, ["part", "filter"], "left").fillna(0)
    removed = F.col("n_before") - F.col("n")
    overall = found.groupBy("part", "filter").agg(F.sum(removed).alias("shapley"), F.max(F.when(F.col("step") == len(names), removed).otherwise(none)).alias("unique_fails"))
    return found.join(overall, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        F.col("n").alias("kept"),
        removed.alias("removed"),
        (F.col("fails") - removed).alias("redundant"),
        "unique_fails",
        (F.col("good_before") - F.col("good")).alias("good_lost"),
        (F.col("toxic_before") - F.col("toxic")).alias("toxic_lost"),
        "shapley",
    )
