"""Hand-computed daily marts, the upsert rules and mart comparisons."""

import datetime as dt

import pytest
from helpers import approx, ticks
from aurix.operators.metrics import daily_metrics, tick_metrics

D = dt.date


@pytest.fixture()
def one_series(spark):
    # Made-up ticks for the test.
    rows = [
        (1, "S", 1.0, 100.0, "20240101010000"),
        (2, "S", 1.0, 110.0, "20240101020000"),
        (3, "S", 1.0, 120.0, "20240101030000"),
        (4, "S", 1.0, 170.0, "20240101040000"),
        (5, "S", 1.0, None, "20240102010000"),
        (6, "S", 1.0, 150.0, "20240103010000"),
        (7, "S", 1.0, None, "20240103020000"),
        (8, "S", 1.0, 0.0, "20240104010000"),
        (9, "S", 1.0, 0.0, "20240104020000"),
        (10, "S", 1.0, 50.0, "20240105010000"),
        (11, "S", 1.0, 70.0, "20240105020000"),
    ]
    return ticks(spark, rows)


def test_legacy_metrics_on_ticks_and_on_daily_means(spark):
    prices = [100.0, 110.0, 121.0, 110.0, 100.0, 120.0]
    rows = [(i + 1, "S", 1.0, p, f"2024010{1}0{i}0000") for i, p in enumerate(prices)]
    t = ticks(spark, rows)
    r = tick_metrics(t).first()
    assert approx(r["mean_price"], 110.166667) and approx(r["median_price"], 110)
    assert approx(r["price_change_avg"], 4.363636) and approx(r["price_volatility_avg"], 8.671602)
    d = daily_metrics(t).first()
    assert approx(d["mean_price"], 110.166667) and approx(d["median_price"], 110.166667)
    assert d["price_change_avg"] == 0 and d["price_volatility_avg"] == 0
