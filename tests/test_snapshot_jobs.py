"""Snapshot jobs against a plain-Python reading of the same table."""

import datetime as dt
import json
import os
import re
import uuid

import pandas as pd
import pytest

from aurix.plans import ingest

NAME = re.compile(r"^quotes_(.+)_([0-9]{14})\.json$")
PLAIN = re.compile(r"^[0-9]+(\.[0-9]+)?$")


def _status(payload):
    if payload is None:
        return "null"
    if payload.strip() == "":
        return "blank"
    try:
        v = json.loads(payload)
    except ValueError:
        return "invalid"
    if not isinstance(v, list) or not payload.lstrip().startswith("["):
        return "invalid"
    return "empty" if len(v) == 0 else "ok"


@pytest.fixture(scope="module")
def snaps(odd_dir):
    df = pd.read_parquet(os.path.join(odd_dir, "quote_snapshots.parquet"))
    df["landed_at"] = pd.to_datetime(df["landed_at"], utc=True)
    return df


def _kept(snaps):
    ok = snaps[[_status(p) == "ok" for p in snaps["payload"]]]
    best = {}
    for r in ok.itertuples(index=False):
        k = (r.landed_at, r.payload)
        if r.file_name not in best or k > best[r.file_name]:
            best[r.file_name] = k
    return best


def test_archive_keeps_latest_non_empty_version(spark, odd_dir, snaps, scratch):
    path = os.path.join(scratch, f"archive-{uuid.uuid4().hex}")
    first = ingest.archive(spark, spark.read.parquet(os.path.join(odd_dir, "quote_snapshots.parquet")), path)
    first_rows = sorted(tuple(r) for r in first.collect())
    got = {r[0]: (pd.Timestamp(r[2]).tz_localize("UTC"), r[3]) for r in first_rows}
    assert got == _kept(snaps)
    again = ingest.archive(spark, spark.read.parquet(os.path.join(odd_dir, "quote_snapshots.parquet")), path)
    assert sorted(tuple(r) for r in again.collect()) == first_rows


def test_archive_folders_grow_with_days(spark, scratch):
    # Payloads made up for the test.
    names = [f"quotes_f_202401{day:02d}{hour:02d}0000.json" for day in (1, 2) for hour in range(24)]
    rows = [(n, dt.datetime(2024, 1, 3), '[{"Buy": "1"}]') for n in names]
    path = os.path.join(scratch, f"archive-{uuid.uuid4().hex}")
    ingest.archive(spark, spark.createDataFrame(rows, "file_name string, landed_at timestamp, payload string"), path)
    assert len([n for n in os.listdir(path) if "=" in n]) == 2
    # A file that lands again replaces its own version and no other of its day.
    again = [(names[5], dt.datetime(2024, 1, 4), '[{"Buy": "2"}]')]
    found = ingest.archive(spark, spark.createDataFrame(again, "file_name string, landed_at timestamp, payload string"), path)
    assert {r.file_name: r.payload for r in found.collect()} == {n: p for n, _, p in rows} | {names[5]: again[0][2]}
    assert found.count() == 48


def test_snapshot_to_raw_ticks(spark, odd_dir, snaps):
    want = []
    for name, (_, payload) in _kept(snaps).items():
        stamp = NAME.match(name).group(2)
        for q in json.loads(payload):
            def text(k):
                v = q.get(k)
                return None if v is None else (v if isinstance(v, str) else json.dumps(v))

            want.append((name, text("GoldType"), text("Buy"), text("Sell"), stamp))
    got = [tuple(r) for r in ingest.snapshot_to_raw_ticks(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_bad_snapshot_files(spark, odd_dir, snaps):
    want = {}
    for r in snaps.drop_duplicates(["file_name", "landed_at", "payload"]).itertuples(index=False):
        st = _status(r.payload)
        if st != "ok":
            want[(r.file_name, r.landed_at)] = (st, 0)
            continue
        bad = 0
        for q in json.loads(r.payload):
            for k in ("Buy", "Sell"):
                v = q.get(k)
                if k not in q or not isinstance(v, str) or not PLAIN.match(v.strip().replace(",", "")):
                    bad += 1
                    break
        if bad:
            want[(r.file_name, r.landed_at)] = ("bad_quote", bad)
    got = {
        (r.file_name, pd.Timestamp(r.landed_at).tz_localize("UTC")): (r.reason, r.n_bad_quotes)
        for r in ingest.bad_snapshot_files(spark, odd_dir).collect()
    }
    assert got == want


def test_replay_detection(spark, odd_dir, snaps):
    kept = _kept(snaps)
    by_feed = {}
    for name, (_, payload) in kept.items():
        m = NAME.match(name)
        by_feed.setdefault(m.group(1), []).append((m.group(2), name, payload))
    want = set()
    for rows in by_feed.values():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            if cur[2] == prev[2]:
                want.add((cur[1], prev[1]))
    got = {(r.file_name, r.prev_file_name) for r in ingest.snapshot_replay_detection(spark, odd_dir).collect()}
    assert got == want
