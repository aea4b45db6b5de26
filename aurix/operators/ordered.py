"""Per-series ordered computations that never put a whole series in one task.

A window ``PARTITION BY series ORDER BY ts`` sorts each series in one task;
a busy series (a tenth, or a third, of all ticks) then becomes the straggler
or runs out of memory.  These helpers partition by ``(series, bucket)``
instead, where ``bucket`` is monotone in the order (``time_buckets``: all time for a
quiet series, the UTC hour or a range within it for a busy one, for time order;
``id_bucket``: an id range for arrival order), and stitch bucket boundaries
with a small per-bucket summary:

* ``with_context`` adds, to every bucket, the ``h`` rows that precede it in
  the series (its "halo"), taken from the last ``h`` rows of earlier buckets.
  Lags and trailing ``h + 1``-row frames computed over ``(series, bucket)``
  then equal those over the whole series.
* ``with_carry`` adds, to every bucket, one row carrying an aggregate over all
  earlier buckets (last non-null value, running max), for forward fills and
  running maxima.

The summaries hold at most ``h`` rows (or one row) per bucket, so their
per-series windows are small whatever the series size.

Callers first ``cluster`` the rows by (series, bucket).  Every later step --
the summaries, the unions with halo and carry rows, and the final window --
then reads that one shuffle (Spark reuses the exchange; no join is involved,
so no inferred filter makes the branches differ), and the input is scanned
and shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurix.storage import materialize

CONTEXT = "_ctx"
CARRY = "_carry"


HOUR_MICROS = 3_600_000_000
# A busy hour of one key is cut into at most this many time ranges.
SUB_BUCKETS = 64
# Rows that a task sorts or aggregates, on average.
TASK_ROWS = 500_000


def time_buckets(df: DataFrame, key: list, ts: str, bucket_rows: int, out: str = "_bucket") -> DataFrame:
    """Add ``out``, a bucket number that never decreases with ``ts`` within a key.

    A key with up to about ``bucket_rows`` rows is one bucket per 142 years.  A busier key is cut by UTC
    hour, and an hour of it with more than about ``bucket_rows`` rows into up to 64 ranges at
    approximate quantiles of ``ts``.  So buckets hold far more rows than the context that
    they need from earlier ones.

    Busy keys and hours are found on a fixed-seed sample of about 2,000 rows per
    ``bucket_rows`` rows; those whose sampled count passes half its expected share are
    cut.  There are at most 2 x total rows / ``bucket_rows`` of them, which bounds what is
    broadcast.  The sample only chooses the cuts; every row is kept, and results do not
    depend on where the cuts fall."""
    micros = F.unix_micros(F.col(ts))
    hour = F.floor(micros / F.lit(HOUR_MICROS)).cast("long")
    fraction = min(1.0, 2000.0 / max(1, bucket_rows))
    threshold = F.lit(0.5 * bucket_rows * fraction)
    # A constant would be optimised away in some branches of a plan, which then share no exchange.
    quiet = F.shiftright(micros, 52)
    sampled = df.select(*key, hour.alias("_hr"))
    sampled = sampled.sample(fraction=fraction, seed=17) if fraction < 1.0 else sampled
    hours = sampled.groupBy(*key, "_hr").agg(F.count(F.lit(1)).alias("_n"))
    busy_hours = F.collect_list(F.when(F.col("_n") > threshold, F.col("_hr")))
    busy = hours.groupBy(*key).agg(F.sum("_n").alias("_n"), busy_hours.alias("_busy"))
    busy = materialize(busy.where(F.col("_n") > threshold).drop("_n"))
    if busy.isEmpty():
        return df.withColumn(out, quiet)
    rows = df.withColumn("_hr", hour)
    hot = busy.select(*key, F.explode("_busy").alias("_hr"))
    qs = [i / SUB_BUCKETS for i in range(1, SUB_BUCKETS)]
    sub = F.lit(0)
    marked = rows.join(F.broadcast(busy), key, "left")
    if not hot.isEmpty():
        cuts = (
            rows.join(F.broadcast(hot), [*key, "_hr"], "left_semi")
            .groupBy(*key, "_hr")
            .agg(F.percentile_approx(micros, qs, 10000).alias("_cuts"))
        )
        marked = marked.join(F.broadcast(cuts), [*key, "_hr"], "left")
        sub = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.size(F.filter("_cuts", lambda c: c <= micros)))
    bucket = F.when(F.col("_busy").isNull(), quiet).otherwise(F.col("_hr") * F.lit(SUB_BUCKETS) + sub)
    return marked.withColumn(out, bucket.cast("long")).drop("_hr", "_cuts", "_busy")


def cluster(df: DataFrame, key: list, bucket: str) -> DataFrame:
    """Hash-partition rows by (key, bucket): the one full shuffle of the input."""
    return df.repartition(*key, bucket)


def cluster_by_size(df: DataFrame, key: list, task_rows: int | None = None) -> DataFrame:
    """Hash-partition rows by ``key`` into one part per ``task_rows`` rows, and as many as the
    session's shuffles have at least.  So what a task sorts or aggregates does not grow with
    the table."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, -(-df.count() // (task_rows or TASK_ROWS))), *key)


def _last_rows(df: DataFrame, key: list, bucket: str, order: list, h: int) -> DataFrame:
    """The last ``h`` rows of every (key, bucket) in ``order``."""
    cols = df.columns
    if h == 1:
        last = df.groupBy(*key, bucket).agg(F.max(F.struct(*[F.col(c) for c in order], F.struct(*cols).alias("_row"))).alias("_m"))
        return last.select("_m._row.*")
    last_first = [F.col(c).desc() for c in order]
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(*key, bucket).orderBy(*last_first)))
    return ranked.where(F.col("_r") <= h).drop("_r")


def with_context(df: DataFrame, key: list, bucket: str, order: list, h: int) -> DataFrame:
    """``df`` (clustered by ``cluster``) plus, for each (key, bucket) with rows,
    copies of the ``h`` rows preceding the bucket in ``order`` (flagged
    ``_ctx = true``; their ``bucket`` set to the bucket they precede).  ``order``
    must be a total order within ``key`` and ``bucket`` must not decrease along
    it.  The result keeps the (key, bucket) partitioning."""
    cols = df.columns
    tail = _last_rows(df, key, bucket, order, h)
    seq = Window.partitionBy(*key).orderBy(bucket, *order)
    tail = tail.select(
        *key,
        bucket,
        F.collect_list(F.struct(*cols)).over(seq.rowsBetween(-h, -1)).alias("_prev"),
        F.coalesce(F.lag(bucket).over(seq) != F.col(bucket), F.lit(True)).alias("_first"),
    )
    ctx = (
        tail.where(F.col("_first") & (F.size("_prev") > 0))
        .select(F.col(bucket).alias("_target"), F.inline("_prev"))
        .withColumn(bucket, F.col("_target"))
        .drop("_target")
        .withColumn(CONTEXT, F.lit(True))
    )
    ctx = cluster(ctx.select(*cols, CONTEXT), key, bucket)
    return df.withColumn(CONTEXT, F.lit(False)).unionByName(ctx)


def carry_rows(df: DataFrame, key: list, bucket: str, order: list, value: str, how: str) -> DataFrame:
    """One row per (key, bucket) carrying ``value`` aggregated over all earlier
    buckets of the key -- ``how="last"``: the last non-null value in ``order``;
    ``how="max"``: the maximum.  The rows have ``df``'s columns, with the
    ``order`` columns null so they sort first, ``_ctx = true`` and
    ``_carry = true``; buckets with nothing to carry get no row.  Unioned with
    the clustered rows, they let running windows over (key, bucket) see the
    whole history without a join."""
    earlier = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # The summaries read every column of ``df`` (as the whole row), so this
    # branch and the row branch read the same clustered input and Spark reuses
    # its exchange instead of scanning twice.
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    if how == "last":
        last = F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], row)))
        summary = df.groupBy(*key, bucket).agg(last.alias("_s")).select(*key, bucket, F.col(f"_s._row.{value}").alias("_v"))
        carried = F.last("_v", ignorenulls=True).over(earlier)
    elif how == "max":
        top = F.max(F.struct(F.col(value), row))
        summary = df.groupBy(*key, bucket).agg(top.alias("_s")).select(*key, bucket, F.col(f"_s.{value}").alias("_v"))
        carried = F.max("_v").over(earlier)
    else:
        raise ValueError(f"unknown carry {how!r}")
    rows = summary.select(*key, bucket, carried.alias("_c")).where(F.col("_c").isNotNull())
    shaped = rows.select(
        *[
            F.col(c) if c in key or c == bucket else (F.col("_c") if c == value else F.lit(None)).cast(df.schema[c].dataType).alias(c)
            for c in df.columns
        ]
    )
    flagged = shaped.withColumns({CONTEXT: F.lit(True), CARRY: F.lit(True)})
    return cluster(flagged, key, bucket)


def with_carry(df: DataFrame, key: list, bucket: str, order: list, value: str, how: str) -> DataFrame:
    """``df`` (clustered, possibly already holding halo rows) plus its carry rows,
    keeping the (key, bucket) partitioning.  ``_carry`` marks the added rows."""
    base = df if CONTEXT in df.columns else df.withColumn(CONTEXT, F.lit(False))
    source = base.where(~F.col(CONTEXT)).drop(CONTEXT)
    carried = carry_rows(source, key, bucket, order, value, how)
    return base.withColumn(CARRY, F.lit(False)).unionByName(carried)


def id_bucket(id_col: str = "id", span: int = 1_000_000):
    """Arrival bucket: a range of ``span`` consecutive ids."""
    return F.floor(F.col(id_col) / F.lit(span)).cast("long")
