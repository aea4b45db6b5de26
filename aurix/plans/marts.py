"""Daily mart jobs: build, refresh (upsert), compare and revise.

SQL constants below state, in DuckDB SQL over the same tables, what some of
these jobs return; the test suite compares each job with its statement.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurix.operators import cleaning, loading
from aurix.operators import marts as ops
from aurix.operators.ids import next_id
from aurix.sinks.tables import publish
from aurix.sinks.writers import write_mart
from aurix.sources.tables import read_table, stored_ticks
from aurix.storage import materialize, new_run_dir

# Run time stamped on rows a refresh inserts.
RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and UTC day: median, mean, low, high and sample deviation of
    sell, and percent change of the mean from the previous observed day."""
    return ops.daily_mart(stored_ticks(spark, data_dir))


DAILY_MART_SQL = """
WITH t AS (
  SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, sell
  FROM price_ticks WHERE sell IS NOT NULL
), d AS (
  SELECT series, date, median(sell) AS median_price, avg(sell) AS avg_sell,
         min(sell) AS min_price, max(sell) AS max_price,
         CASE WHEN count(sell) > 1 THEN stddev_samp(sell) ELSE 0.0 END AS volatility
  FROM t GROUP BY series, date
)
SELECT series, date, median_price, avg_sell, min_price, max_price, volatility,
       COALESCE(100.0 * (avg_sell - lag(avg_sell) OVER w) / NULLIF(lag(avg_sell) OVER w, 0), 0.0) AS price_change
FROM d WINDOW w AS (PARTITION BY series ORDER BY date)
"""


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sell per series with its percent change from the previous observed day."""
    daily = ops.daily_stats(stored_ticks(spark, data_dir))
    return ops.day_over_day(daily).select("series", "date", "avg_sell", "prev_date", "price_change")


DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (
  SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, avg(sell) AS avg_sell
  FROM price_ticks WHERE sell IS NOT NULL GROUP BY ALL
)
SELECT series, date, avg_sell, lag(date) OVER w AS prev_date,
       COALESCE(100.0 * (avg_sell - lag(avg_sell) OVER w) / NULLIF(lag(avg_sell) OVER w, 0), 0.0) AS price_change
FROM d WINDOW w AS (PARTITION BY series ORDER BY date)
"""


def daily_avg_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sell per series and UTC day over all rows; null for a day whose prices are all null."""
    return ops.daily_avg_legacy(stored_ticks(spark, data_dir))


DAILY_AVG_LEGACY_SQL = """
SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, avg(sell) AS avg_sell
FROM price_ticks GROUP BY ALL
"""


def group_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and interpolated median of sell per series and UTC day."""
    return ops.group_mean_median(stored_ticks(spark, data_dir))


GROUP_MEAN_MEDIAN_SQL = """
SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date,
       avg(sell) AS mean_price, median(sell) AS median_price
FROM price_ticks GROUP BY ALL
"""


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median sell per series (rank error at most 1/10000 of the day's ticks)."""
    return ops.approx_daily_median(stored_ticks(spark, data_dir))


def refresh_mart(target: DataFrame, ticks: DataFrame, now=RUN_TIME) -> DataFrame:
    """The mart table after upserting a fresh daily mart of ``ticks``."""
    fresh = ops.daily_mart(ticks)
    return ops.upsert_mart(target, fresh, now, next_id(target))


def daily_mart_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Recompute the daily mart from stored ticks and upsert it into the mart
    table; the table is written partitioned by month and read back."""
    target = read_table(spark, data_dir, "tick_marts")
    merged = refresh_mart(target, stored_ticks(spark, data_dir))
    path = new_run_dir(spark, "daily_mart_refresh", out_root) + "/tick_marts"
    write_mart(merged, path)
    return spark.read.parquet(path).select(*ops.MART_TABLE_COLUMNS)


def publish_daily_mart(spark: SparkSession, data_dir: str, publication: str | None = None) -> DataFrame:
    """Publish the stored mart for readers of charts and reports, and read it back: files in the
    order of their names hold the rows by series and date, ``line`` counting those of a series.

    Missing averages, medians, volatilities or changes are published as null.  A mart without
    series, date or price range is refused.  The publication at the path ``publication`` is
    replaced; without one, it goes to a place of its own."""
    mart = ops.conform_columns(read_table(spark, data_dir, "tick_marts"), ["series", "date", "min_price", "max_price"], ["median_price", "avg_sell", "price_change", "volatility"])
    line = F.row_number().over(Window.partitionBy("series").orderBy("date", "id")).cast("long")
    rows = ops.order_by_date(mart.withColumn("line", line)).select("series", "line", "date", "median_price", "avg_sell", "min_price", "max_price", "price_change", "volatility")
    path = publication or new_run_dir(spark, "publish_daily_mart") + "/mart"
    return spark.read.schema(rows.schema).parquet(publish(spark, path, rows.write.parquet))


PUBLISH_DAILY_MART_SQL = """
SELECT series, row_number() OVER (PARTITION BY series ORDER BY date, id) AS line, date,
       median_price, avg_sell, min_price, max_price, price_change, volatility
FROM tick_marts
"""


def stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-days where the stored mart is missing, extra or different from a fresh computation."""
    fresh = ops.daily_mart(stored_ticks(spark, data_dir))
    return ops.stale_rows(read_table(spark, data_dir, "tick_marts"), fresh)


STALE_MART_ROWS_SQL = DAILY_MART_SQL.replace(
    "SELECT series, date, median_price, avg_sell, min_price, max_price, volatility,",
    ", fresh AS (SELECT series, date, median_price, avg_sell, min_price, max_price, volatility,",
).replace(
    "FROM d WINDOW w AS (PARTITION BY series ORDER BY date)",
    """FROM d WINDOW w AS (PARTITION BY series ORDER BY date))
SELECT * FROM (
  SELECT coalesce(s.series, f.series) AS series, coalesce(s.date, f.date) AS date,
    CASE WHEN s.series IS NULL THEN 'missing' WHEN f.series IS NULL THEN 'extra'
         WHEN s.median_price IS DISTINCT FROM f.median_price AND (s.median_price IS NULL OR f.median_price IS NULL OR abs(s.median_price - f.median_price) > 1e-9 * greatest(abs(s.median_price), abs(f.median_price)))
           OR s.avg_sell IS DISTINCT FROM f.avg_sell AND (s.avg_sell IS NULL OR f.avg_sell IS NULL OR abs(s.avg_sell - f.avg_sell) > 1e-9 * greatest(abs(s.avg_sell), abs(f.avg_sell)))
           OR s.min_price IS DISTINCT FROM f.min_price AND (s.min_price IS NULL OR f.min_price IS NULL OR abs(s.min_price - f.min_price) > 1e-9 * greatest(abs(s.min_price), abs(f.min_price)))
           OR s.max_price IS DISTINCT FROM f.max_price AND (s.max_price IS NULL OR f.max_price IS NULL OR abs(s.max_price - f.max_price) > 1e-9 * greatest(abs(s.max_price), abs(f.max_price)))
           OR s.volatility IS DISTINCT FROM f.volatility AND (s.volatility IS NULL OR f.volatility IS NULL OR abs(s.volatility - f.volatility) > 1e-9 * greatest(abs(s.volatility), abs(f.volatility)))
           OR s.price_change IS DISTINCT FROM f.price_change AND (s.price_change IS NULL OR f.price_change IS NULL OR abs(s.price_change - f.price_change) > 1e-9 * greatest(abs(s.price_change), abs(f.price_change)))
         THEN 'changed' END AS status,
    s.avg_sell AS stored_avg, f.avg_sell AS fresh_avg
  FROM tick_marts s FULL OUTER JOIN fresh f ON s.series = f.series AND s.date = f.date
) WHERE status IS NOT NULL""",
)


def late_tick_mart_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that newly loaded ticks change: their own days and the next observed day
    of each touched series.  The stored ticks are read once for their daily rows, and once
    for the days of the raw file; both are pinned, as is the parsed file."""
    stored = stored_ticks(spark, data_dir)
    daily = materialize(ops.daily_stats(stored, keep_empty=True))
    raw = cleaning.keep_wanted(read_table(spark, data_dir, "raw_ticks"), cleaning.wanted_series(daily))
    incoming = materialize(cleaning.with_date(cleaning.clean_ticks(raw)).select("series", "stamp", "date", "sell"))
    days = incoming.select("date").distinct()
    same_days = materialize(stored.select("series", "stamp", "date", "sell").join(days, "date", "left_semi"))
    new = materialize(loading.new_ticks_only(incoming, same_days))
    return ops.revised_days(same_days, new, daily.where("avg_sell IS NOT NULL"))
