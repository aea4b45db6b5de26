"""Jobs on the course of prices: against DuckDB, and operators with forced bucket cuts
against a plain walk over small rows."""

import os
import random

import pytest
from helpers import approx, by_key, ticks

from aurix.operators import alerts as alert_ops
from aurix.operators import sequences


def walk(seed):
    rng = random.Random(seed)
    return [(i, rng.choice("ab"), 1.0, rng.choice([None, 0.0, 90.0, 100.0, 101.0, 120.0]), f"202401{rng.randint(1, 3):02d}{rng.randint(0, 3):02d}00{rng.randint(0, 9):02d}") for i in range(60)]


def test_spikes_do_not_depend_on_buckets(spark):
    rows, want = walk(1), set()
    for series in "ab":
        own = sorted((r[4], r[0], r[3]) for r in rows if r[1] == series and r[3] is not None)
        for (_, _, p), (_, i, s), (_, _, n) in zip(own, own[1:], own[2:]):
            if (s > max(p, n) or s < min(p, n)) and abs(s - p) > 0.05 * p and abs(s - n) > 0.05 * n:
                want.add((i, s, p, n))
    got = sequences.price_spikes(ticks(spark, rows), bucket_rows=4)
    assert want and {(r.id, r.sell, r.prev_sell, r.next_sell) for r in got.collect()} == want


def test_days_in_force_do_not_depend_on_buckets(spark):
    rows = ticks(spark, walk(4))
    whole, cut = (by_key(sequences.daily_price_in_force(rows, n), "series", "date") for n in (2_000_000, 4))
    assert whole.keys() == cut.keys()
    assert all(approx(whole[k]["weighted_sell"], cut[k]["weighted_sell"]) and whole[k]["close_sell"] == cut[k]["close_sell"] for k in whole)


def test_price_in_force_is_the_latest_tick(spark):
    rows, asked = walk(2), walk(3)
    quotes = ticks(spark, asked + asked[:5]).selectExpr("'raw' AS source", "series", "ts", "sell")
    want = []
    for _, series, _, sell, stamp in asked + asked[:5]:
        before = [(r[4], r[0], r[3]) for r in rows if r[1] == series and r[3] is not None and r[4] <= stamp]
        want.append((series, stamp, sell, max(before)[1] if before else None))
    got = sequences.with_price_in_force(quotes, ticks(spark, rows), bucket_rows=4)
    got = got.selectExpr("series", "date_format(ts, 'yyyyMMddHHmmss')", "sell", "stored.id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_localized_message(spark):
    pair = spark.sql("SELECT '{time}' AS series, timestamp '2024-01-01 17:05:00' AS cur_ts, 10D AS cur_buy, 9D AS prev_buy, 1234567.5D AS cur_sell, 1234567.5D AS prev_sell")

    def text(template, **marks):
        message = alert_ops.localized_message(template, {"x": "y"}, "EUR", "+", "-", **marks)
        return pair.select(message).first()[0]

    assert text("{label} {time} {other}") == "{time} 02/01/2024 00:05 {other}"
    assert text("{buy_mark}{buy_diff} {prev_buy}>{buy} {currency}") == "+1.00 9.00>10.00 EUR"
    assert text("{sell_mark} {sell}", flat="=") == "= 1234567.50"
    assert text("{sell_mark}") == "-"
