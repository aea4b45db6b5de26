"""Jobs without a SQL statement, checked by round trips, brute force and properties."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from aurix.plans import alerts, ingest, legacy, loading, marts
from aurix.sources.tables import read_table, stored_ticks


def _out(scratch):
    return os.path.join(scratch, f"out-{uuid.uuid4().hex}")


def test_split_by_series(spark, small_dir, scratch):
    got = loading.split_by_series(spark, small_dir, _out(scratch)).collect()
    want = loading.wanted_clean_ticks(spark, small_dir).select("series", "ts", "stamp", "buy", "sell")
    assert sorted(got) == sorted(want.collect())
    assert len(got) > 0


def test_assign_ids(spark, odd_dir):
    rows = loading.assign_ids(spark, odd_dir).collect()
    m = read_table(spark, odd_dir, "price_ticks").agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in rows)
    assert ids == list(range(m + 1, m + 1 + len(rows)))
    by_ts = sorted(rows, key=lambda r: (r.ts, r.id))
    assert [r.id for r in by_ts] == ids
    again = {r.id: (r.series, r.ts, r.buy, r.sell) for r in loading.assign_ids(spark, odd_dir).collect()}
    assert again == {r.id: (r.series, r.ts, r.buy, r.sell) for r in rows}


def test_hourly_load_ids_and_rerun(spark, odd_dir, scratch):
    root = _out(scratch)
    out = loading.hourly_tick_load(spark, odd_dir, root).collect()
    want = loading.hourly_new_ticks(spark, odd_dir).select("series", "stamp", "buy", "sell").collect()
    assert sorted((r.series, r.stamp, r.buy, r.sell) for r in out) == sorted(tuple(r) for r in want)
    m = read_table(spark, odd_dir, "price_ticks").agg(F.max("id")).first()[0]
    ids = [r.id for r in out]
    assert len(set(ids)) == len(ids) and min(ids) > m


def test_outbox_appends_unsent_once(spark, small_dir, scratch):
    sent = read_table(spark, small_dir, "sent_alerts")
    outbox = alerts.alert_outbox(spark, small_dir, _out(scratch))
    n_sent = sent.count()
    rows = outbox.collect()
    new = [r for r in rows if r.sent_at.year == 2025]
    fan = alerts.alert_fanout(spark, small_dir).collect()
    old_keys = {(r.series, r.tick_id, r.recipient) for r in sent.collect()}
    want = {(r.series, r.cur_id, r.recipient) for r in fan} - old_keys
    assert {(r.series, r.tick_id, r.recipient) for r in new} == want
    assert len(rows) == n_sent + len(want)
    top = sent.agg(F.max("delivery_id")).first()[0]
    assert all(r.delivery_id > top for r in new) and len({r.delivery_id for r in rows}) == len(rows)


def test_deliver_twice_equals_once(spark, small_dir, scratch):
    path = os.path.join(_out(scratch), "outbox")
    sent = read_table(spark, small_dir, "sent_alerts")
    cands = alerts._candidates(spark, small_dir)
    first = alerts.deliver(cands, alerts.outbox_table(spark, path), sent).count()
    assert alerts.deliver(cands, alerts.outbox_table(spark, path), sent).count() == 0
    assert spark.read.parquet(path).count() == first


def test_price_change_alerts_match_fanout_minus_sent(spark, small_dir, scratch):
    got = alerts.price_change_alerts(spark, small_dir, _out(scratch)).collect()
    sent = {(r.series, r.tick_id, r.recipient) for r in read_table(spark, small_dir, "sent_alerts").collect()}
    fan = {(r.series, r.cur_id, r.recipient) for r in alerts.alert_fanout(spark, small_dir).collect()}
    assert {(r.series, r.tick_id, r.recipient) for r in got} == fan - sent
    for r in got:
        assert r.series in r.message and r.local_time in r.message and f"{r.buy:.2f}" in r.message


def test_mart_refresh_properties(spark, odd_dir, scratch):
    out = {(r.series, r.date): r for r in marts.daily_mart_refresh(spark, odd_dir, _out(scratch)).collect()}
    old = {(r.series, r.date): r for r in read_table(spark, odd_dir, "tick_marts").collect()}
    fresh = {(r.series, r.date): r for r in marts.daily_mart(spark, odd_dir).collect()}
    assert set(out) == set(old) | set(fresh)
    top = max(r.id for r in old.values())
    assert len({r.id for r in out.values()}) == len(out)
    for k, r in out.items():
        if k in old:
            assert r.id == old[k].id and r.created_at == old[k].created_at
        else:
            assert r.id > top
        src = fresh.get(k) or old[k]
        assert r.avg_sell == src.avg_sell and r.volatility == src.volatility


def test_approx_daily_median_rank_bound(spark, small_dir):
    t = stored_ticks(spark, small_dir).where("sell is not null").select("series", "date", "sell").toPandas()
    got = {(r.series, r.date): r for r in marts.approx_daily_median(spark, small_dir).collect()}
    for (s, d), g in t.groupby(["series", "date"]):
        vals = sorted(g["sell"])
        r = got[(s, d)]
        n = len(vals)
        assert r.n_ticks == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        tol = max(1.0, 0.01 * n)
        assert any(abs(k - (n + 1) / 2) <= tol for k in ranks)


def test_union_tick_sources_counts(spark, small_dir):
    u = ingest.union_tick_sources(spark, small_dir)
    counts = {r.source: r["count"] for r in u.groupBy("source").count().collect()}
    assert counts.get("raw", 0) == loading.wanted_clean_ticks(spark, small_dir).count()
    assert counts.get("page", 0) == legacy.html_price_extract(spark, small_dir).count()


def test_exactly_once_delivery(spark, small_dir, scratch):
    log = os.path.join(_out(scratch), "log")
    sent = read_table(spark, small_dir, "sent_alerts")
    rec = read_table(spark, small_dir, "alert_recipients")
    first = alerts.deliver_exactly_once(spark, sent, rec, log, "r1").collect()
    keys = [(r.series, r.tick_id, r.recipient) for r in first]
    assert len(keys) == len(set(keys))
    enabled = {r.recipient for r in rec.collect() if r.enabled}
    assert {k[2] for k in keys} <= enabled
    retry = alerts.deliver_exactly_once(spark, sent, rec, log, "r1").collect()
    assert sorted(tuple(r) for r in retry) == sorted(tuple(r) for r in first)
    assert alerts.deliver_exactly_once(spark, sent, rec, log, "r2").count() == 0


def test_legacy_loads_insert_nothing_twice(spark, odd_dir, scratch):
    path = os.path.join(_out(scratch), "legacy")
    stored = stored_ticks(spark, odd_dir).where("series = 'AU965-BAR'").select("series", "ts", "sell", "buy")
    pages = legacy.page_prices(read_table(spark, odd_dir, "price_pages")).select(
        F.lit("AU965-BAR").alias("series"), F.date_trunc("second", "fetched_at").alias("ts"), "sell", "buy"
    )
    inserted = {tuple(r) for r in legacy.insert_new_legacy(spark, pages, stored, path).collect()}
    stored_keys = {(r.series, r.ts, r.sell, r.buy) for r in stored.collect()}
    assert inserted == {tuple(r) for r in pages.collect()} - stored_keys
    assert legacy.insert_new_legacy(spark, pages, stored, path).count() == 0
