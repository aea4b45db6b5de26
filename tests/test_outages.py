"""Feed outages against a row-by-row version, in one batch and over several with a restart."""

import datetime as dt
import json
import os
import uuid

import pytest

from aurix.plans.streams import stream_feed_outages
from aurix.sources.snapshots import feed_of
from aurix.sources.tables import read_table
from aurix.streaming import jobs

T0 = dt.datetime(2024, 5, 1)


def outages_one_by_one(rows):
    """Outages of (file_name, landed_at, payload, feed) rows."""
    last, payloads, out = {}, {}, set()
    rows = sorted(rows, key=lambda r: (r[1], r[0], r[2] or ""))
    for _, landed, payload, feed in rows:
        try:
            quotes = json.loads(payload or "")
        except ValueError:
            continue
        if feed is None or not isinstance(quotes, list) or not quotes or payloads.get(feed) == payload:
            continue
        if feed in last and landed - last[feed] > dt.timedelta(hours=2):
            out.add((feed, last[feed], landed))
        last[feed], payloads[feed] = landed, payload
    end = rows[-1][1]
    return out | {(feed, at, None) for feed, at in last.items() if end - at > dt.timedelta(hours=2)}


def found(df):
    rows = [tuple(r) for r in df.select("feed", "silent_from", "silent_until").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outages_of_landed_snapshots(spark, scratch, folder, request):
    data = request.getfixturevalue(folder)
    rows = read_table(spark, data, "quote_snapshots").select("file_name", "landed_at", "payload", feed_of("file_name")).collect()
    want = outages_one_by_one([tuple(r) for r in rows])
    assert want
    assert found(stream_feed_outages(spark, data, os.path.join(scratch, uuid.uuid4().hex))) == want


def test_outages_are_reported_while_they_last_and_once_across_restarts(spark, scratch):
    # Hours after the start, feed and payload; made up for the test.
    batches = [
        [(0, "a", "[1]"), (0, "b", "[1]"), (1, "a", "[2]"), (2.5, "b", "[2]")],
        [(3.5, "a", "[2]"), (4, "b", "[3]"), (4, "b", "[]")],
        [(5, "b", "no JSON"), (5.5, "b", "[4]")],
        [(6, "a", "[5]"), (9, "b", None)],
    ]
    run = os.path.join(scratch, uuid.uuid4().hex)
    landing, out = f"{run}/landing", f"{run}/outages"
    seen, reports = [], []
    for rows in batches:
        rows = [(f"quotes_{feed}_20240501000000.json", T0 + dt.timedelta(hours=h), payload) for h, feed, payload in rows]
        spark.createDataFrame(rows, jobs.SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen += [(*r, r[0].split("_")[1]) for r in rows]
        stream = spark.readStream.schema(jobs.SNAPSHOT_SCHEMA).parquet(landing)
        jobs.feed_outages(stream, out, f"{run}/state", f"{run}/checkpoint").awaitTermination()
        assert found(jobs.reported_outages(spark, out)) == outages_one_by_one(seen)
        reports.append(spark.read.schema(jobs.OUTAGE_SCHEMA).parquet(out).count())
    # b's first gap is over at once; a's outage begins, lasts, and ends; then both are silent.
    assert reports == [1, 2, 2, 5]
