"""Day-split per-series windows against a brute-force walk over each series.

The input is made up for the test: one busy series spread over many days, a
sparse series with one-tick days and gaps, null prices, equal stamps broken by
id, and ids that do not follow stamps (late arrivals)."""

import random
import statistics

import pytest
from helpers import ticks

from aurix.operators import sequences


def _rows():
    rnd = random.Random(7)
    rows, next_id = [], 1
    for day in range(1, 11):
        for _ in range(rnd.randint(3, 40)):
            h, m = rnd.randint(0, 23), rnd.randint(0, 59)
            sell = None if rnd.random() < 0.08 else float(rnd.choice([100, 100, 110, 120, 0]))
            buy = None if rnd.random() < 0.05 else float(rnd.choice([90, 95, 95]))
            rows.append([next_id, "BUSY", buy, sell, f"202401{day:02d}{h:02d}{m:02d}00"])
            next_id += 1
    for day in (1, 2, 5, 9):
        rows.append([next_id, "SPARSE", 10.0, float(day), f"202401{day:02d}120000"])
        next_id += 1
    rows.append([next_id, "SPARSE", 10.0, 7.0, "20240105120000"])
    next_id += 1
    rnd.shuffle(rows)
    for i, r in enumerate(rows):
        r[0] = i + 1
    return [tuple(r) for r in rows]


ROWS = _rows()


def _by_series():
    out = {}
    for r in sorted(ROWS, key=lambda r: (r[4], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.fixture(scope="module")
def t(spark):
    return ticks(spark, ROWS).repartition(5)


# Large: every series is one bucket.  Small: busy series and hours are cut.
BUCKET_SIZES = [sequences.BUCKET_ROWS, 3]


@pytest.mark.parametrize("bucket_rows", BUCKET_SIZES)
def test_consecutive_pairs(t, bucket_rows):
    got = {r.id: r.prev_id for r in sequences.consecutive_pairs(t, bucket_rows=bucket_rows).collect()}
    want = {}
    for rows in _by_series().values():
        for prev, cur in zip(rows, rows[1:]):
            want[cur[0]] = prev[0]
    assert got == want


@pytest.mark.parametrize("bucket_rows", BUCKET_SIZES)
def test_pct_change(t, bucket_rows):
    got = {r.id: r.pct for r in sequences.pct_change(t, bucket_rows=bucket_rows).collect()}
    want = {}
    for rows in _by_series().values():
        x_prev, x = None, None
        for i, r in enumerate(rows):
            x_prev = x if i else None
            x = r[3] if r[3] is not None else x
            want[r[0]] = None if (i == 0 or x is None or x_prev in (None, 0)) else 100 * (x / x_prev - 1)
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None) == (want[k] is None), k
        if want[k] is not None:
            assert abs(got[k] - want[k]) < 1e-9


@pytest.mark.parametrize("bucket_rows", BUCKET_SIZES)
def test_rolling_std(t, bucket_rows):
    got = {r.id: r.sd for r in sequences.rolling_std(t, bucket_rows=bucket_rows).collect()}
    want = {}
    for rows in _by_series().values():
        for i, r in enumerate(rows):
            win = [x[3] for x in rows[max(0, i - 4) : i + 1]]
            want[r[0]] = statistics.stdev(win) if len(win) == 5 and None not in win else None
    for k in want:
        assert (got[k] is None) == (want[k] is None), k
        if want[k] is not None:
            assert abs(got[k] - want[k]) < 1e-9


def test_late_arrivals(spark, t):
    got = {r.id: r.behind_seconds for r in sequences.late_arrivals(t, id_span=7).collect()}
    from datetime import datetime

    def ts(s):
        return datetime.strptime(s, "%Y%m%d%H%M%S")

    want = {}
    for series in {r[1] for r in ROWS}:
        best = None
        for r in sorted((r for r in ROWS if r[1] == series), key=lambda r: r[0]):
            if best is not None and ts(best) > ts(r[4]):
                want[r[0]] = int((ts(best) - ts(r[4])).total_seconds())
            best = r[4] if best is None or r[4] > best else best
    assert got == want


@pytest.mark.parametrize("bucket_rows", BUCKET_SIZES)
def test_pct_and_rolling_std_together(t, bucket_rows):
    both = {r.id: (r.pct, r.sd) for r in sequences.pct_and_rolling_std(t, bucket_rows=bucket_rows).collect()}
    pct = {r.id: r.pct for r in sequences.pct_change(t).collect()}
    sd = {r.id: r.sd for r in sequences.rolling_std(t).collect()}
    for k, (p, d) in both.items():
        assert (p is None) == (pct[k] is None) and (p is None or abs(p - pct[k]) < 1e-9)
        assert (d is None) == (sd[k] is None) and (d is None or abs(d - sd[k]) < 1e-9)


def test_busy_hours_are_cut(spark, t):
    from aurix.operators.ordered import SUB_BUCKETS, time_buckets

    b = time_buckets(t, ["series"], "ts", 3, "_b").collect()
    per_hour = {}
    for r in b:
        per_hour.setdefault((r.series, r.ts.replace(minute=0, second=0)), set()).add(r._b)
    assert any(len(v) > 1 for v in per_hour.values())
    ordered = sorted(b, key=lambda r: (r.series, r.ts, r.id))
    for a, c in zip(ordered, ordered[1:]):
        if a.series == c.series:
            assert a._b <= c._b
    assert all(r._b // SUB_BUCKETS == int(r.ts.timestamp()) // 3600 for r in b)


def test_a_quiet_series_is_one_bucket_beside_a_busy_one(t):
    from aurix.operators.ordered import time_buckets

    buckets = {}
    for r in time_buckets(t, ["series"], "ts", 20, "_b").collect():
        buckets.setdefault(r.series, set()).add(r._b)
    assert len(buckets["SPARSE"]) == 1 and len(buckets["BUSY"]) > 50


def test_a_late_tick_adds_one_day_to_read(spark):
    from aurix.operators.loading import stamp_spans, stored_in_spans

    stamps = ["20210305101010", "20240101000000", "20240102235959", "20240105000001", None]
    rows = spark.createDataFrame([(s,) for s in stamps], "stamp string")
    assert stamp_spans(rows) == [("20210305000000", "20210305235959"), ("20240101000000", "20240102235959"), ("20240105000000", "20240105235959")]
    assert stamp_spans(rows, most=2) == [("20210305000000", "20210305235959"), ("20240101000000", "20240105235959")]
    assert stamp_spans(rows.limit(0)) == [] and stored_in_spans(rows, []).count() == 0
