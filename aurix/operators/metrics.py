"""Legacy metrics: mean, median, mean percent change and mean rolling volatility.

The metrics take any input grain.  At tick grain (``tick_metrics``) the
percent change and rolling deviation run over each series' whole tick
history; the older mart first reduced ticks to one mean per day
(``daily_metrics``), which makes mean equal median and the change and
volatility averages 0 -- both are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.operators.marts import daily_avg_legacy
from aurix.operators.sequences import pct_and_rolling_std, pct_change, rolling_std

METRIC_COLUMNS = ["table_name", "date", "mean_price", "median_price", "price_change_avg", "price_volatility_avg"]


def mean_pct_change(ticks: DataFrame) -> DataFrame:
    """Mean of non-null pct per (series, date); 0 for a one-row group."""
    p = pct_change(ticks, with_date=True)
    return p.groupBy("series", "date").agg(
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.avg("pct")).alias("price_change_avg")
    )


def mean_rolling_volatility(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Mean of non-null trailing deviation per (series, date); 0 under ``n`` rows."""
    s = rolling_std(ticks, n, with_date=True)
    return s.groupBy("series", "date").agg(
        F.when(F.count(F.lit(1)) < n, F.lit(0.0)).otherwise(F.avg("sd")).alias("price_volatility_avg")
    )


def tick_metrics(ticks: DataFrame, n: int = 5) -> DataFrame:
    """All four metrics per (series, date) at tick grain, in one result.

    The percent change and the rolling deviation come from one (series, date)
    partitioning, and the aggregation reuses it."""
    rows = pct_and_rolling_std(ticks, n)
    return rows.groupBy("series", "date").agg(
        F.avg("sell").alias("mean_price"),
        F.median("sell").alias("median_price"),
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.avg("pct")).alias("price_change_avg"),
        F.when(F.count(F.lit(1)) < n, F.lit(0.0)).otherwise(F.avg("sd")).alias("price_volatility_avg"),
    ).withColumnRenamed("series", "table_name").select(*METRIC_COLUMNS)


def daily_metrics(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The older mart: reduce to one mean sell per (series, date) first (all-null
    days kept), then apply the metrics to those daily rows.  Each group then has
    one row, so mean = median = the daily mean and both averages are 0."""
    d = daily_avg_legacy(ticks)
    rows = d.select(
        F.col("series"),
        F.col("date"),
        F.col("avg_sell").alias("sell"),
        F.col("date").cast("timestamp").alias("ts"),
        F.lit(0).cast("long").alias("id"),
    )
    return tick_metrics(rows, n)
