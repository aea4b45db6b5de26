"""Quotes that a feed revised, changed in format, or misnamed, against plain Python."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from aurix.operators import snapshot_ops
from aurix.plans import ingest, loading

SNAPSHOTS = "file_name string, landed_at timestamp, payload string"
NAME = "quotes_x_20240101010101.json"


def _day(day):
    return dt.datetime(2024, 1, day)


def test_revisions_hold_from_version_to_version(spark):
    # Made-up versions of one file: a repeat, an unchanged quote, one that goes missing, an error, and bad ones.
    def quotes(*sells):
        return json.dumps([{"GoldType": "A", "Sell": s} for s in sells])

    rows = [(1, quotes("5", "7")), (1, quotes("5", "7")), (2, quotes("5", "8")), (3, quotes("6")), (4, quotes("6", "8")), (5, '{"error": 1}'), (6, "[]"), (7, quotes("6")), (7, quotes("4"))]
    found = snapshot_ops.quote_revisions(spark.createDataFrame([(NAME, _day(d), p) for d, p in rows], SNAPSHOTS)).collect()
    spans = sorted((r.position, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.sell) for r in found)
    assert spans == [(0, 1, 3, "5"), (0, 3, 5, "6"), (0, 7, None, "6"), (1, 1, 2, "7"), (1, 2, 3, "8"), (1, 4, 5, "8")]


def test_last_revisions_are_the_archived_quotes(spark, odd_dir):
    last = ingest.quote_revision_history(spark, odd_dir).where("valid_to is null").select("file_name", "gold_type", "buy", "sell")
    archived = ingest.snapshot_to_raw_ticks(spark, odd_dir).select("file_name", "gold_type", "buy", "sell")
    assert sorted(last.collect(), key=str) == sorted(archived.collect(), key=str)


def test_formats_of_a_feed(spark, odd_dir):
    # Made-up payloads: values of every type, a repeated key, and elements that are no objects.
    payloads = ['[{"a": "1", "b": 2}, {"a": null, "a": 1.5}, 7]', '[{"a": [1], "b": {"c": 1}}, {"b": true}]']
    rows = [(f"quotes_x_2024010{i}010101.json", _day(5), p) for i, p in enumerate(payloads, 1)]
    found = snapshot_ops.quote_formats(snapshot_ops.kept_versions(spark.createDataFrame(rows, SNAPSHOTS)))
    counts = {(r.key, r.value_type): (r.n_quotes, r.first_stamp.day, r.last_stamp.day) for r in found.collect()}
    assert counts == {
        ("a", "string"): (1, 1, 1),
        ("a", "number"): (1, 1, 1),
        ("a", "array"): (1, 2, 2),
        ("a", "missing"): (1, 2, 2),
        ("b", "number"): (1, 1, 1),
        ("b", "missing"): (1, 1, 1),
        ("b", "object"): (1, 2, 2),
        ("b", "boolean"): (1, 2, 2),
    }
    per_key = ingest.feed_schema_profile(spark, odd_dir).groupBy("feed", "key").agg(F.sum("n_quotes").alias("n"))
    assert per_key.groupBy("feed").agg(F.count_distinct("n").alias("n")).where("n != 1").isEmpty() and not per_key.isEmpty()


def test_misnamed_quotes_are_recovered_once(spark, scratch):
    folder = os.path.join(scratch, f"misnamed-{uuid.uuid4().hex}")
    # Made-up quotes whose names differ from the stored ones in case or spaces.
    stored = [(1, "Aa", 1.0, 1.0, "20240101000000"), (2, "Bb", 1.0, 1.0, "20240101000000"), (3, "BB", 1.0, 1.0, "20240101000000")]
    raw = [
        (" aa", "1", "2", "20240102000000"),
        ("AA ", "1", "2", "20240102000000"),
        ("AA", "1", "3", "20240102000000"),
        ("aa", "9", "9", "20240101000000"),
        ("aa", "x", "9", "20240103000000"),
        ("Aa", "1", "2", "20240104000000"),
        ("aA", "5", "5", "20240104000000"),
        ("bb", "1", "2", "20240102000000"),
        ("c", "1", "2", "20240102000000"),
        (None, "1", "2", "20240102000000"),
    ]
    parts = ", ".join(f"0 AS {c}" for c in ("day", "month", "year", "hour", "minute", "second"))
    spark.createDataFrame(stored, "id long, series string, buy double, sell double, stamp string").selectExpr("*", parts.split(", ")[0], *parts.split(", ")[1:]).write.parquet(f"{folder}/price_ticks.parquet")
    spark.createDataFrame(raw, "gold_type string, buy string, sell string, stamp string").write.parquet(f"{folder}/raw_ticks.parquet")
    table = f"{folder}/ticks"
    found = loading.misnamed_tick_recovery(spark, folder, table=table).collect()
    assert sorted((r.series, r.ts.day, r.sell) for r in found) == [("Aa", 2, 2.0), ("Aa", 2, 3.0)]
    assert loading.misnamed_tick_recovery(spark, folder, table=table).count() == 0
    assert sorted((r.gold_type, r.reason) for r in spark.read.parquet(f"{table}-misnamed").collect()) == [("aa", "buy"), ("bb", "ambiguous")]
    assert loading.tick_table(spark, table).read().count() == 6
