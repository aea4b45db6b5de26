"""Jobs of the older pipeline: page scraping, whole-number feed loads and the
metrics mart, plus the tick-grain metric building blocks."""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from aurix.functions.prices import PLAIN_DECIMAL, clean_price_text, parse_price, round_half_away_int
from aurix.functions.stamps import calendar_parts, format_local
from aurix.operators import metrics, sequences
from aurix.operators import snapshot_ops
from aurix.operators.ids import next_id, sequential_ids
from aurix.plans.loading import append_ticks, tick_table
from aurix.sinks.tables import Table
from aurix.sinks.writers import append_parquet, write_mart
from aurix.sources.files import path_exists, read_parquet_or_empty
from aurix.sources.pages import BUY_ID, SELL_ID, element_text
from aurix.sources.tables import read_table, stored_ticks, with_tick_time
from aurix.storage import materialize, new_run_dir

RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Series the board pages and the older feed loader track.
BOARD_SERIES = "AU965-BAR"

LEGACY_SCHEMA = StructType(
    [
        StructField("series", StringType()),
        StructField("ts", TimestampType()),
        StructField("sell", IntegerType()),
        StructField("buy", IntegerType()),
    ]
)


def page_prices(pages: DataFrame) -> DataFrame:
    """Sell and buy of every page holding both, truncated to whole numbers."""
    sell = parse_price(element_text(F.col("html"), SELL_ID))
    buy = parse_price(element_text(F.col("html"), BUY_ID))
    out = pages.select("page_id", "fetched_at", sell.try_cast("int").alias("sell"), buy.try_cast("int").alias("buy"))
    return out.where(F.col("sell").isNotNull() & F.col("buy").isNotNull())


HTML_PRICE_EXTRACT_SQL = r"""
WITH x AS (
  SELECT page_id, fetched_at,
         replace(regexp_replace(regexp_replace(regexp_extract(html,
           '(?s)<span[^>]*\sid\s*=\s*["'']board_sell_value["''][^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'),
           '^\s+|\s+$', '', 'g'), ',', '') AS s,
         replace(regexp_replace(regexp_replace(regexp_extract(html,
           '(?s)<span[^>]*\sid\s*=\s*["'']board_buy_value["''][^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'),
           '^\s+|\s+$', '', 'g'), ',', '') AS b
  FROM price_pages
)
SELECT page_id, fetched_at, CAST(trunc(CAST(s AS DOUBLE)) AS INTEGER) AS sell, CAST(trunc(CAST(b AS DOUBLE)) AS INTEGER) AS buy
FROM x WHERE regexp_full_match(s, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(b, '[0-9]+(\.[0-9]+)?')
"""


def html_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell and buy prices of stored board pages as whole numbers, one row per page that holds both."""
    return page_prices(read_table(spark, data_dir, "price_pages"))


def _legacy_stored(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    return stored_ticks(spark, data_dir).where(F.col("series") == F.lit(series))


def absent_candidates(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Whole-number ticks ``(series, ts, sell, buy)`` with no equal one in ``known``, whose prices
    are compared as numbers; equal candidates once."""
    keys = ["series", "ts", "sell", "buy"]
    numbers = [F.col(c).cast("double").alias(f"_{c}") for c in ("sell", "buy")]
    rows = candidates.select(*keys).dropDuplicates(keys).select("*", *numbers)
    return rows.join(known.select("series", "ts", *numbers), ["series", "ts", "_sell", "_buy"], "left_anti").select(*keys)


def insert_new_legacy(spark: SparkSession, candidates: DataFrame, stored: DataFrame, table_path: str) -> DataFrame:
    """Insert whole-number ticks ``(series, ts, sell, buy)`` that are not stored --
    in ``stored`` or in the legacy table at ``table_path``.  Returns the inserted rows; a rerun
    inserts nothing."""
    keys = ["series", "ts", "sell", "buy"]
    known = stored.select(*keys).union(read_parquet_or_empty(spark, table_path, LEGACY_SCHEMA).select(*keys))
    new = materialize(absent_candidates(candidates, known))
    append_parquet(new, table_path)
    return new


def insert_whole_ticks(candidates: DataFrame, table: Table, rounded: bool = False) -> DataFrame:
    """Insert whole-number ticks into a tick table, unless it has an equal one.  With
    ``rounded``, its prices are rounded to compare them.  Returns the inserted rows."""
    series = candidates.select("series").distinct()
    known = with_tick_time(table.read().drop("date")).join(series, "series", "left_semi")
    if rounded:
        known = known.withColumns({c: round_half_away_int(F.col(c)) for c in ("sell", "buy")})
    new = materialize(absent_candidates(candidates, known))
    prices = {c: F.col(c).cast("double") for c in ("sell", "buy")}
    rows = new.withColumns(prices | {"stamp": format_local(F.col("ts"), "yyyyMMddHHmmss", "UTC")} | calendar_parts(F.col("ts")))
    append_ticks(table, rows, table.next_id())
    return new


def legacy_page_scrape_load(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Board-page prices as whole-number ticks of the board series, inserted unless a stored tick
    has the same time and prices: into the tick table at the path ``table``, or without one into
    a table of their own."""
    p = page_prices(read_table(spark, data_dir, "price_pages"))
    cands = p.select(
        F.lit(BOARD_SERIES).alias("series"),
        F.date_trunc("second", F.col("fetched_at")).alias("ts"),
        "sell",
        "buy",
    )
    if table is not None:
        return insert_whole_ticks(cands, tick_table(spark, table, read_table(spark, data_dir, "price_ticks")))
    stored = _legacy_stored(spark, data_dir, BOARD_SERIES).select("series", "ts", "sell", "buy")
    path = new_run_dir(spark, "legacy_page_scrape_load", out_root) + "/gold_prices"
    return insert_new_legacy(spark, cands, stored, path)


def feed_candidates(snapshots: DataFrame, series: str) -> tuple[DataFrame, DataFrame]:
    """Whole-number ticks of ``series`` from kept snapshot versions, and the
    rejected elements.  A missing Buy or Sell key counts as 0; a present value
    must be a plain decimal number (null rejects) and is rounded half away from zero.
    Payloads are parsed once for both."""
    q = snapshot_ops.version_quotes(snapshot_ops.kept_versions(snapshots)).where(F.col("gold_type") == F.lit(series))

    def value(key):
        v = snapshot_ops.quote_value("q", key)
        ok = clean_price_text(v).rlike(PLAIN_DECIMAL)
        return (
            F.when(~F.map_contains_key(F.col("q"), key), F.lit(0))
            .when(ok, round_half_away_int(parse_price(v)))
        )

    rows = q.select("file_name", F.col("stamp").alias("ts"), value("Sell").alias("sell"), value("Buy").alias("buy"), "buy_text", "sell_text")
    rows = materialize(rows).withColumn("series", F.lit(series))
    good = rows.where(F.col("sell").isNotNull() & F.col("buy").isNotNull())
    bad = rows.where(F.col("sell").isNull() | F.col("buy").isNull()).select("file_name", "buy_text", "sell_text")
    return good, bad


def legacy_feed_load(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Load the board series from kept snapshot versions as whole-number ticks, inserting only
    new ones: into the tick table at the path ``table``, or without one into a table of their own.
    Rejected elements are listed beside it."""
    snaps = read_table(spark, data_dir, "quote_snapshots")
    good, bad = feed_candidates(snaps, BOARD_SERIES)
    if table is not None:
        target = tick_table(spark, table, read_table(spark, data_dir, "price_ticks"))
        listed = read_parquet_or_empty(spark, f"{table}-rejected-elements", bad.schema)
        append_parquet(materialize(bad.exceptAll(listed)), f"{table}-rejected-elements")
        return insert_whole_ticks(good, target, rounded=True)
    run = new_run_dir(spark, "legacy_feed_load", out_root)
    append_parquet(bad, f"{run}/rejected_elements")
    stored = _legacy_stored(spark, data_dir, BOARD_SERIES).select(
        "series", "ts", round_half_away_int(F.col("sell")).alias("sell"), round_half_away_int(F.col("buy")).alias("buy")
    )
    return insert_new_legacy(spark, good, stored, f"{run}/gold_hsh_prices")


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-to-tick percent change of sell within each series, gaps forward-filled."""
    return sequences.pct_change(stored_ticks(spark, data_dir)).select("id", "series", "ts", "sell", "pct")


PCT_CHANGE_SQL = """
WITH t AS (
  SELECT id, series, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts, stamp, sell,
         last_value(sell IGNORE NULLS) OVER (PARTITION BY series ORDER BY stamp, id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
  FROM price_ticks
), p AS (SELECT *, lag(x) OVER (PARTITION BY series ORDER BY stamp, id) AS xp FROM t)
SELECT id, series, ts, sell, CASE WHEN xp <> 0 THEN 100.0 * (x / xp - 1) END AS pct FROM p
"""


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-tick sample standard deviation of sell within each series."""
    return sequences.rolling_std(stored_ticks(spark, data_dir)).select("id", "series", "ts", "sell", "sd")


ROLLING_STD_SQL = """
SELECT id, series, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts, sell,
  CASE WHEN count(*) OVER w = 5 AND count(sell) OVER w = 5 THEN stddev_samp(sell) OVER w END AS sd
FROM price_ticks WINDOW w AS (PARTITION BY series ORDER BY stamp, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def mean_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tick-to-tick percent change per series and UTC day (0 for one-tick days)."""
    return metrics.mean_pct_change(stored_ticks(spark, data_dir))


def mean_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trailing five-tick deviation per series and UTC day (0 under five ticks)."""
    return metrics.mean_rolling_volatility(stored_ticks(spark, data_dir))


MEAN_PCT_CHANGE_SQL = PCT_CHANGE_SQL.replace(
    "SELECT id, series, ts, sell, CASE WHEN xp <> 0 THEN 100.0 * (x / xp - 1) END AS pct FROM p",
    """SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE avg(CASE WHEN xp <> 0 THEN 100.0 * (x / xp - 1) END) END AS price_change_avg
FROM p GROUP BY ALL""",
)

MEAN_ROLLING_VOLATILITY_SQL = """
WITH s AS (
  SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date,
    CASE WHEN count(*) OVER w = 5 AND count(sell) OVER w = 5 THEN stddev_samp(sell) OVER w END AS sd
  FROM price_ticks WINDOW w AS (PARTITION BY series ORDER BY stamp, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT series, date, CASE WHEN count(*) < 5 THEN 0.0 ELSE avg(sd) END AS price_volatility_avg FROM s GROUP BY ALL
"""


def tick_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, mean percent change and mean rolling volatility per series and UTC day, at tick grain."""
    return metrics.tick_metrics(stored_ticks(spark, data_dir))


TICK_METRICS_MART_SQL = """
WITH t AS (
  SELECT id, series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, stamp, sell,
         last_value(sell IGNORE NULLS) OVER (PARTITION BY series ORDER BY stamp, id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x,
         CASE WHEN count(*) OVER w5 = 5 AND count(sell) OVER w5 = 5 THEN stddev_samp(sell) OVER w5 END AS sd
  FROM price_ticks
  WINDOW w5 AS (PARTITION BY series ORDER BY stamp, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), p AS (SELECT *, lag(x) OVER (PARTITION BY series ORDER BY stamp, id) AS xp FROM t)
SELECT series AS table_name, date, avg(sell) AS mean_price, median(sell) AS median_price,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE avg(CASE WHEN xp <> 0 THEN 100.0 * (x / xp - 1) END) END AS price_change_avg,
  CASE WHEN count(*) < 5 THEN 0.0 ELSE avg(sd) END AS price_volatility_avg
FROM p GROUP BY series, date
"""


METRICS_SCHEMA_COLUMNS = metrics.METRIC_COLUMNS + ["created_at"]


def upsert_metrics(target: DataFrame, updates: DataFrame, now=RUN_TIME) -> DataFrame:
    """Metrics table after upserting on (table_name, date): matched rows take
    the new metrics (an absent metric stored as 0) and keep ``created_at`` and, if the
    table has one, ``id``; new rows have no id yet."""
    keys = ["table_name", "date"]
    vals = [c for c in metrics.METRIC_COLUMNS if c not in keys]
    upd = updates.select(*keys, *[F.col(c) if c in updates.columns else F.lit(0.0).alias(c) for c in vals])
    own = [c for c in ("id",) if c in target.columns]
    t = target.select(*own, *keys, *vals, "created_at").withColumn("_t", F.lit(True))
    u = upd.withColumn("_u", F.lit(True))
    j = t.alias("t").join(u.alias("u"), keys, "full_outer")
    return j.select(
        *own,
        *keys,
        *[F.when(F.col("u._u").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in vals],
        F.coalesce(F.col("t.created_at"), F.lit(now)).alias("created_at"),
    )


def upsert_metrics_table(target: DataFrame, updates: DataFrame, path: str, now=RUN_TIME) -> DataFrame:
    """Upsert metrics into a table whose rows have ids, write the result to ``path`` and read
    it back.  New rows get ids above all existing ones."""
    merged = materialize(upsert_metrics(target, updates, now))
    new = sequential_ids(merged.where("id IS NULL").drop("id"), [], next_id(target))
    rows = merged.where("id IS NOT NULL").unionByName(new)
    write_mart(rows, path, key="table_name")
    return target.sparkSession.read.schema(rows.schema).parquet(path)


def legacy_metrics_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily mean sell per series first, then the four metrics per date, upserted
    into a (table_name, date) metrics table written partitioned by date."""
    updates = metrics.daily_metrics(stored_ticks(spark, data_dir))
    path = new_run_dir(spark, "legacy_metrics_refresh", out_root) + "/datamart"
    if path_exists(spark, path):
        target = spark.read.parquet(path)
    else:
        target = updates.limit(0).withColumn("created_at", F.lit(None).cast("timestamp"))
    merged = upsert_metrics(target, updates)
    write_mart(merged, path, key="table_name")
    return spark.read.parquet(path).select(*METRICS_SCHEMA_COLUMNS)


LEGACY_METRICS_REFRESH_SQL = """
SELECT series AS table_name, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date,
       avg(sell) AS mean_price, avg(sell) AS median_price, 0.0 AS price_change_avg, 0.0 AS price_volatility_avg,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM price_ticks GROUP BY ALL
"""
