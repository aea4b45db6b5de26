"""Incremental loading: which incoming ticks are new, and stored-table hygiene.

The stored tick table is the largest table.  Anti-joins against it read only
the join columns, and the stored side is first cut to the days of the incoming
batch (``stored_in_spans``), a literal filter that Parquet pushes into the scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurix.operators.ordered import cluster_by_size


def stamp_spans(incoming: DataFrame, stamp: str = "stamp", most: int = 32) -> list[tuple[str, str]]:
    """The days that have incoming stamps, as (first, last) stamps of up to ``most`` spans.

    A span ends where days without stamps follow; if there are too many such gaps, the
    narrowest are spanned.  So one late tick adds a day to read, not all days since."""
    found = incoming.where(F.col(stamp).isNotNull()).select(F.to_date(F.substring(stamp, 1, 8), "yyyyMMdd").alias("day")).distinct()
    days = sorted(r.day for r in found.collect())
    gaps = [i for i in range(1, len(days)) if (days[i] - days[i - 1]).days > 1]
    widest = sorted(gaps, key=lambda i: days[i - 1] - days[i])[: most - 1]
    cuts = [0, *sorted(widest), len(days)]
    return [(f"{days[i]:%Y%m%d}000000", f"{days[j - 1]:%Y%m%d}235959") for i, j in zip(cuts, cuts[1:]) if days]


def stored_in_spans(stored: DataFrame, spans: list[tuple[str, str]], stamp: str = "stamp") -> DataFrame:
    """Stored rows whose stamp lies in one of the spans (none when there are no spans).  The
    days of a table partitioned by ``date`` are pruned too."""

    def inside(first: str, last: str) -> Column:
        found = F.col(stamp).between(F.lit(first), F.lit(last))
        if "date" not in stored.columns:
            return found
        days = [F.lit(f"{s[:4]}-{s[4:6]}-{s[6:8]}").cast("date") for s in (first, last)]
        return found & F.col("date").between(*days)

    return stored.where(reduce(Column.__or__, [inside(*span) for span in spans])) if spans else stored.limit(0)


def new_ticks_only(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose (series, stamp) is not stored; the stored row wins even
    if prices differ; repeats within the batch all pass.  Stamps are compared as
    normalised 14-digit text, which is one-to-one with the UTC instant."""
    keys = stored.select("series", "stamp")
    return incoming.join(keys, ["series", "stamp"], "left_anti")


def absent_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows with no stored row equal in series, stamp, sell and buy; a
    stored null price matches nothing, so corrected prices at a stored time pass."""
    keys = stored.select("series", "stamp", "sell", "buy").where(F.col("sell").isNotNull() & F.col("buy").isNotNull())
    return incoming.join(keys, ["series", "stamp", "sell", "buy"], "left_anti")


def insert_if_absent(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Like ``absent_rows`` but equal incoming rows are inserted once."""
    return absent_rows(incoming.dropDuplicates(["series", "stamp", "sell", "buy"]), stored)


def distinct_stamps(stored: DataFrame) -> DataFrame:
    """(series, ts) pairs of the stored table with how many rows carry each."""
    return stored.groupBy("series", "ts").agg(F.count(F.lit(1)).alias("n_rows"))


TICK_CONTENT = ["series", "buy", "sell", "stamp", "day", "month", "year", "hour", "minute", "second"]


def dedupe_ticks(stored: DataFrame, content=TICK_CONTENT) -> DataFrame:
    """One row per group of rows equal in every column but ``id`` (nulls equal):
    the first insertion (smallest id), all columns unchanged."""
    present = [c for c in content if c in stored.columns]
    return stored.groupBy(*present).agg(F.min("id").alias("id"))


def duplicate_audit(stored: DataFrame) -> DataFrame:
    """Per series: rows, distinct ticks, surplus copies, and stamps that carry
    more than one distinct (buy, sell).  Few rows are equal, so they are shuffled once by series
    and stamp before they are counted."""
    rows = cluster_by_size(stored.select("series", "stamp", "buy", "sell"), ["series", "stamp"])
    groups = rows.groupBy("series", "stamp", "buy", "sell").agg(F.count(F.lit(1)).alias("_n"))
    per_stamp = groups.groupBy("series", "stamp").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    out = per_stamp.groupBy("series").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_distinct").cast("long").alias("n_distinct"),
        F.count(F.when(F.col("_distinct") > 1, F.lit(1))).alias("n_shared_stamps"),
    )
    return out.withColumn("n_copies", F.col("n_rows") - F.col("n_distinct")).select(
        "series", "n_rows", "n_distinct", "n_copies", "n_shared_stamps"
    )
