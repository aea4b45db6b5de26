"""Price moves and forecasts against row-by-row versions."""

import datetime as dt
import random

import pytest
from helpers import ticks
from pyspark.sql import functions as F

from aurix.operators.forecasts import next_day_forecasts
from aurix.operators.levels import significant_moves
from aurix.sources.tables import stored_ticks


def moves_one_by_one(rows, percent=1.0):
    """Alerts of (id, series, sell, ts) rows, as (series, id, sell, level)."""
    levels, alerts = {}, []
    for tick_id, series, sell, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        level = levels.setdefault(series, sell)
        if 100 * abs(sell - level) >= percent * level:
            alerts.append((series, tick_id, sell, level))
            levels[series] = sell
    return sorted(alerts)


def found_moves(df, **options):
    return sorted((r.series, r.tick_id, r.sell, r.level) for r in significant_moves(df, **options).collect())


def usable(df):
    rows = df.where("ts IS NOT NULL AND sell > 0 AND sell < double('Infinity')")
    return [tuple(r) for r in rows.select("id", "series", "sell", F.unix_micros("ts")).collect()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_significant_moves_of_stored_ticks(spark, folder, request):
    df = stored_ticks(spark, request.getfixturevalue(folder))
    want = moves_one_by_one(usable(df))
    assert want
    assert found_moves(df) == want


@pytest.mark.parametrize("drift", [0.0, 0.002])
def test_significant_moves_do_not_depend_on_buckets(spark, drift):
    rng = random.Random(5)
    start, price, rows = dt.datetime(2024, 3, 1), 1000.0, []
    for i in range(3000):
        price = round(price * (1 + rng.gauss(drift, 0.004)), 2)
        # Several ticks share a stamp, and ids don't follow the time.
        stamp = (start + dt.timedelta(seconds=i // 3 * 40)).strftime("%Y%m%d%H%M%S")
        rows.append(((i * 7919) % 3001, "busy", price, price, stamp))
    rows += [(5000 + i, "quiet", None, p, f"2024030100000{i}") for i, p in enumerate([100.0, 100.5, 101.0, None, 0.0, -1.0, float("nan"), float("inf"), 100.0])]
    df = ticks(spark, rows)
    want = moves_one_by_one(usable(df))
    assert ("quiet", 5002, 101.0, 100.0) in want
    assert found_moves(df) == want
    assert found_moves(df, bucket_rows=100) == want


def test_significant_moves_of_no_ticks(spark):
    assert significant_moves(ticks(spark, [])).count() == 0


SINCE = dt.date(2024, 10, 1)


def test_forecasts_beat_the_last_price(spark, small_dir):
    df = stored_ticks(spark, small_dir)
    rows = next_day_forecasts(df, SINCE).collect()
    end = max(r.date for r in rows)
    known = [r for r in rows if r.actual_sell is not None]
    assert {r.date for r in rows if r.actual_sell is None} == {end}
    assert len(rows) - len(known) == df.where("sell IS NOT NULL").select("series").distinct().count()
    assert sum(abs(r.forecast_sell - r.actual_sell) for r in known) < sum(abs(r.last_sell - r.actual_sell) for r in known)


def test_forecasts_ignore_later_prices(spark, small_dir):
    df, day = stored_ticks(spark, small_dir), dt.date(2024, 10, 20)
    later = df.withColumn("sell", F.when(F.col("date") >= F.lit(day), F.col("sell") * 1.01 + F.col("id") % 7).otherwise(F.col("sell")))
    one, other = ({(r.series, r.date): r.forecast_sell for r in next_day_forecasts(d, SINCE).where(F.col("date") <= F.lit(day)).collect()} for d in (df, later))
    assert one.keys() == other.keys()
    assert all(abs(one[k] - other[k]) <= 1e-9 * abs(one[k]) for k in one)


def test_forecasts_of_odd_prices_are_finite(spark):
    prices = {"a": [5.0, float("inf"), 6.0], "b": [float("nan"), 1.0, 2.0], "c": [0.0, 0.0, 3.0], "d": [None, None, 4.0]}
    rows = [(i, s, 1.0, p, f"202410{i + 1:02d}000000") for s, ps in prices.items() for i, p in enumerate(ps)]
    out = {(r.series, r.date.day): r.forecast_sell for r in next_day_forecasts(ticks(spark, rows), SINCE).collect()}
    assert out == {("a", 2): 5.0, ("a", 3): 5.0, ("a", 4): 6.0, ("b", 2): 0.0, ("b", 3): 1.0, ("b", 4): 2.0, ("c", 2): 0.0, ("c", 3): 0.0, ("c", 4): 3.0, ("d", 4): 4.0}
    assert next_day_forecasts(ticks(spark, []), SINCE).count() == 0
