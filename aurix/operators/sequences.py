"""Tick-to-tick computations within each series.

Time order within a series is ``(ts, id)``.  All windows here are
partitioned by ``(series, bucket)`` -- a quiet series is one bucket, a busy one is
cut by hour or finer (``ordered.time_buckets``) -- and stitched across buckets with the helpers in ``ordered``, so a busy series, or a
busy hour of one, is spread over many tasks.  Input ticks need
``id, series, ts, date, buy, sell``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurix.operators.ordered import CARRY, CONTEXT, cluster, id_bucket, time_buckets, with_carry, with_context

KEY = ["series"]
TIME_ORDER = ["ts", "id"]
BUCKET = "_bucket"
# Largest number of ticks of one series in one time bucket before it is cut.
BUCKET_ROWS = 2_000_000


def _clustered(ticks: DataFrame, cols: list, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The needed columns plus the time bucket, clustered by (series, bucket)."""
    rows = time_buckets(ticks.select(*cols), KEY, "ts", bucket_rows, BUCKET)
    return cluster(rows, KEY, BUCKET)


def _time_window():
    return Window.partitionBy("series", BUCKET).orderBy(*TIME_ORDER)


def consecutive_pairs(ticks: DataFrame, with_date: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every tick after the first of its series, with the previous tick's id, ts
    and prices (``prev_*``); ``date`` is carried only when asked for, so every
    column of the clustered rows is used and their exchange is shared."""
    base = _clustered(ticks, ["id", "series", "ts", "buy", "sell"] + (["date"] if with_date else []), bucket_rows)
    halo = with_context(base, KEY, BUCKET, TIME_ORDER, 1)
    w = _time_window()
    paired = halo.select(
        "*",
        F.lag("id").over(w).alias("prev_id"),
        F.lag("ts").over(w).alias("prev_ts"),
        F.lag("buy").over(w).alias("prev_buy"),
        F.lag("sell").over(w).alias("prev_sell"),
    )
    return paired.where(~F.col(CONTEXT) & F.col("prev_id").isNotNull()).drop(CONTEXT, BUCKET)


def changed_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with all four prices present where buy or sell differs."""
    present = (
        F.col("buy").isNotNull()
        & F.col("sell").isNotNull()
        & F.col("prev_buy").isNotNull()
        & F.col("prev_sell").isNotNull()
    )
    return pairs.where(present & ((F.col("buy") != F.col("prev_buy")) | (F.col("sell") != F.col("prev_sell"))))


def all_consecutive_changes(ticks: DataFrame) -> DataFrame:
    return changed_pairs(consecutive_pairs(ticks)).select(
        "series",
        F.col("id").alias("tick_id"),
        F.col("prev_id").alias("prev_tick_id"),
        F.col("ts").alias("tick_ts"),
        (F.col("buy") - F.col("prev_buy")).alias("diff_buy"),
        (F.col("sell") - F.col("prev_sell")).alias("diff_sell"),
    )


def change_kind_counts(ticks: DataFrame) -> DataFrame:
    """Per series and UTC day of the later tick: consecutive pairs by kind."""
    p = consecutive_pairs(ticks, with_date=True)
    null_any = (
        F.col("buy").isNull() | F.col("sell").isNull() | F.col("prev_buy").isNull() | F.col("prev_sell").isNull()
    )
    buy_moved = F.col("buy") != F.col("prev_buy")
    sell_moved = F.col("sell") != F.col("prev_sell")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return p.groupBy("series", "date").agg(
        n(~null_any & buy_moved & sell_moved)("n_both"),
        n(~null_any & ~buy_moved & sell_moved)("n_sell_only"),
        n(~null_any & buy_moved & ~sell_moved)("n_buy_only"),
        n(~null_any & ~buy_moved & ~sell_moved)("n_unchanged"),
        n(null_any)("n_null"),
    )


def pct_change(ticks: DataFrame, with_date: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Tick-to-tick percent change of sell with gaps forward-filled:
    x = last non-null sell so far; pct = 100 * (x / x_prev - 1); null on a
    series' first row, when x or x_prev is null, or when x_prev is 0."""
    extra = ["date"] if with_date else []
    base = _clustered(ticks, ["id", "series", "ts", "sell"] + extra, bucket_rows)
    rows = with_carry(base, KEY, BUCKET, TIME_ORDER, "sell", "last")
    w = _time_window()
    x = F.last("sell", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    step = rows.withColumn("_x", x).withColumn("_xp", F.lag("_x").over(w))
    pct = F.when(F.col("_xp") != 0, F.lit(100.0) * (F.col("_x") / F.col("_xp") - F.lit(1.0)))
    return step.where(~F.col(CONTEXT)).select("id", "series", "ts", *extra, "sell", pct.alias("pct"))


def rolling_std(ticks: DataFrame, n: int = 5, with_date: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Trailing ``n``-tick sample standard deviation of sell; null unless ``n``
    rows exist up to this row and all ``n`` sell values are present."""
    base = _clustered(ticks, ["id", "series", "ts", "sell"] + (["date"] if with_date else []), bucket_rows)
    halo = with_context(base, KEY, BUCKET, TIME_ORDER, n - 1)
    frame = _time_window().rowsBetween(-(n - 1), 0)
    sd = F.when(
        (F.count(F.lit(1)).over(frame) == n) & (F.count("sell").over(frame) == n),
        F.stddev_samp("sell").over(frame),
    )
    return halo.select("*", sd.alias("sd")).where(~F.col(CONTEXT)).drop(CONTEXT, BUCKET)


def pct_and_rolling_std(ticks: DataFrame, n: int = 5, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``pct`` as in ``pct_change`` and ``sd`` as in ``rolling_std`` from a single
    (series, date) partitioning: halo rows supply the previous ``n - 1`` ticks
    and a carry row the last non-null sell before the bucket.  The carry row sorts
    first and is left out of the deviation frames."""
    base = _clustered(ticks, ["id", "series", "ts", "date", "sell"], bucket_rows)
    rows = with_carry(with_context(base, KEY, BUCKET, TIME_ORDER, n - 1), KEY, BUCKET, TIME_ORDER, "sell", "last")
    w = _time_window()
    x = F.last("sell", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    frame = w.rowsBetween(-(n - 1), 0)
    real = ~F.col(CARRY)
    sell = F.when(real, F.col("sell"))
    sd = F.when(
        (F.count(F.when(real, F.lit(1))).over(frame) == n) & (F.count(sell).over(frame) == n),
        F.stddev_samp(sell).over(frame),
    )
    step = rows.select("*", x.alias("_x"), sd.alias("sd")).withColumn("_xp", F.lag("_x").over(w))
    pct = F.when(F.col("_xp") != 0, F.lit(100.0) * (F.col("_x") / F.col("_xp") - F.lit(1.0)))
    return step.where(~F.col(CONTEXT)).select("id", "series", "ts", "date", "sell", pct.alias("pct"), "sd")


def late_arrivals(ticks: DataFrame, id_span: int = 1_000_000) -> DataFrame:
    """Ticks stored after a later-stamped tick of the same series: for each row,
    the greatest ts among rows of the series with a smaller id; late when it
    exceeds the row's ts.  Partitioned by (series, id range)."""
    base = cluster(ticks.select("id", "series", "ts").withColumn("_b", id_bucket("id", id_span)), KEY, "_b")
    rows = with_carry(base, KEY, "_b", ["id"], "ts", "max")
    w = Window.partitionBy("series", "_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    out = rows.select("id", "series", "ts", CONTEXT, F.max("ts").over(w).alias("_pm"))
    out = out.where(~F.col(CONTEXT))
    behind = F.expr("(unix_micros(_pm) - unix_micros(ts)) div 1000000")
    return out.where(F.col("_pm") > F.col("ts")).select("id", "series", "ts", behind.alias("behind_seconds"))


def price_spikes(ticks: DataFrame, percent: float = 5.0, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Ticks whose sell lies above both neighbours or below both, and differs from each by
    more than ``percent`` of that neighbour's sell.

    Each tick settles the one before it, so two earlier ticks are all the context that a
    bucket needs.  Ticks without a sell price don't count as neighbours."""
    base = _clustered(ticks.where(F.col("sell").isNotNull()), ["id", "series", "ts", "sell"], bucket_rows)
    w = _time_window()
    rows = with_context(base, KEY, BUCKET, TIME_ORDER, 2).select(
        CONTEXT,
        "series",
        F.lag(F.struct("id", "ts", "sell")).over(w).alias("mid"),
        F.lag("sell", 2).over(w).alias("prev_sell"),
        F.col("sell").alias("next_sell"),
    )
    sell, sides = F.col("mid.sell"), [F.col("prev_sell"), F.col("next_sell")]
    far = [F.abs(sell - side) > F.abs(side) * F.lit(percent / 100) for side in sides]
    same_way = (sell > F.greatest(*sides)) | (sell < F.least(*sides))
    found = rows.where(~F.col(CONTEXT) & F.col("prev_sell").isNotNull() & same_way & far[0] & far[1])
    return found.select("mid.id", "series", "mid.ts", "mid.sell", "prev_sell", "next_sell")


def daily_price_in_force(ticks: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Closing and time-weighted mean sell of each series for every UTC day from its first
    tick to the last day of all ticks.

    The price in force is the sell of the latest tick.  A day's mean is its opening price
    plus, for each tick, the change that it brings times the part of the day left after it,
    so a tick needs to know only the one before it and a busy day is summed in parts.  Days
    without ticks repeat the close before them.  A series' first day counts from its first
    tick.  Ticks without a sell price are ignored."""
    base = _clustered(ticks.where(F.col("sell").isNotNull()), ["id", "series", "ts", "date", "sell"], bucket_rows)
    rows = with_context(base, KEY, BUCKET, TIME_ORDER, 1).withColumn("before", F.lag("sell").over(_time_window()))
    left = (F.unix_date("date") + 1) * F.lit(86400) - F.unix_seconds("ts")
    days = rows.where(~F.col(CONTEXT)).groupBy("series", "date").agg(
        F.min(F.struct("ts", "id", "before", "sell", left.alias("left"))).alias("first"),
        F.max(F.struct("ts", "id", "sell")).alias("last"),
        F.sum((F.col("sell") - F.coalesce("before", "sell")) * left).alias("moved"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    opening = F.coalesce("first.before", "first.sell")
    length = F.when(F.col("first.before").isNull(), F.col("first.left")).otherwise(F.lit(86400))
    days = days.select("series", "date", F.col("last.sell").alias("close_sell"), (opening + F.col("moved") / length).alias("weighted_sell"), "n_ticks")
    end = ticks.where(F.col("sell").isNotNull()).agg(F.date_add(F.max("date"), 1).alias("end"))
    days = days.withColumn("next", F.lead("date").over(Window.partitionBy("series").orderBy("date")))
    until = F.date_sub(F.coalesce("next", "end"), 1)
    spans = days.crossJoin(F.broadcast(end)).withColumn("day", F.explode(F.sequence("date", until)))
    observed = F.col("day") == F.col("date")
    return spans.select(
        "series",
        F.col("day").alias("date"),
        "close_sell",
        F.when(observed, F.col("weighted_sell")).otherwise(F.col("close_sell")).alias("weighted_sell"),
        F.when(observed, F.col("n_ticks")).otherwise(F.lit(0)).cast("long").alias("n_ticks"),
    )


def with_price_in_force(quotes: DataFrame, ticks: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``quotes`` (``source, series, ts, sell``) with ``stored``: id, ts and sell of the latest
    tick of the series at or before the quote, null if there is none.  Among ticks of one
    time the greatest id counts; ticks without a sell price don't.

    Quotes and ticks are stacked and ordered together, and each bucket receives the last tick
    of the buckets before it.  So no join pairs quotes with all earlier ticks."""
    tick = F.struct("id", "ts", "sell")
    stored = ticks.where(F.col("sell").isNotNull()).select("series", "ts", "id", F.lit(None).cast("string").alias("source"), F.lit(None).cast("double").alias("sell"), tick.alias("stored"))
    # Quotes sort after the ticks of their own second.
    asked = quotes.select("series", "ts", F.lit(2**63 - 1).alias("id"), "source", "sell", F.lit(None).cast(stored.schema["stored"].dataType).alias("stored"))
    base = _clustered(stored.unionByName(asked), ["series", "ts", "id", "source", "sell", "stored"], bucket_rows)
    rows = with_carry(base, KEY, BUCKET, TIME_ORDER, "stored", "last")
    latest = F.last("stored", ignorenulls=True).over(_time_window().rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("stored", latest).where(F.col("source").isNotNull()).select("source", "series", "ts", "sell", "stored")
