"""Forecasts of a series' mean price on its next day."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Larger daily moves, as a share of the price, are taken for misquotes and not learned from.
LARGEST_MOVE = 0.05


def _share(value: Column, of: Column) -> Column:
    """How far ``value`` lies from ``of``, as a share of it."""
    return F.try_divide(value, of) - 1


def next_day_forecasts(ticks: DataFrame, since: dt.date) -> DataFrame:
    """``(series, date, forecast_sell, actual_sell, last_sell)`` for each day from ``since`` on
    that a series has prices, and for the day after all ticks.

    A day's mean lags behind its closing price, and the next day's mean makes up for a part of
    that.  The part is learned by least squares over all series, anew for each date from the
    days before it, so no forecast knows later prices.  The sums that it needs are added up by
    date first, which leaves one row per date to run over.

    A series' first day has no forecast.  Days whose mean is not finite are no basis for one; a
    series that has had no other is forecast at 0."""
    prices = ticks.where(F.col("sell").isNotNull() & F.col("date").isNotNull())
    days = prices.groupBy("series", "date").agg(F.avg("sell").alias("mean"), F.max(F.struct("ts", "id", "sell")).alias("last"))
    days = days.select("series", "date", "mean", F.col("last.sell").alias("close"))
    end = days.agg(F.date_add(F.max("date"), 1).alias("date"))
    # One row, so the join only adds a column.
    ahead = days.select("series").distinct().crossJoin(F.broadcast(end))
    days = days.unionByName(ahead, allowMissingColumns=True)

    earlier = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    finite = F.abs("mean") < float("inf")
    days = days.select(
        "series",
        "date",
        "mean",
        F.last("mean").over(earlier).alias("last_sell"),
        F.last(F.when(finite, F.struct("mean", "close")), ignorenulls=True).over(earlier).alias("basis"),
    )
    lead, move = _share(F.col("basis.close"), F.col("basis.mean")), _share(F.col("mean"), F.col("basis.mean"))
    days = days.withColumns({"lead": F.when(F.abs(lead) <= LARGEST_MOVE, lead).otherwise(0.0), "move": F.when(F.abs(move) <= LARGEST_MOVE, move)})

    sums = days.groupBy("date").agg(F.sum(F.col("lead") * F.col("move")).alias("xy"), F.sum(F.when(F.col("move").isNotNull(), F.col("lead") ** 2)).alias("xx"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    learned = sums.select("date", F.coalesce(F.try_divide(F.sum("xy").over(before), F.sum("xx").over(before)), F.lit(0.0)).alias("part"))

    forecast = F.coalesce(F.col("basis.mean") * (1 + F.col("part") * F.col("lead")), F.lit(0.0))
    wanted = days.where((F.col("date") >= F.lit(since)) & F.col("last_sell").isNotNull()).join(learned, "date")
    return wanted.select("series", "date", forecast.alias("forecast_sell"), F.col("mean").alias("actual_sell"), "last_sell")
