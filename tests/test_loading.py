"""Cleaning, incremental loads and ids on made-up raw rows."""

import os
import uuid

from helpers import ticks
from pyspark.sql import functions as F

from aurix.operators import cleaning, loading
from aurix.operators.ids import sequential_ids
from aurix.plans.loading import load_ticks, tick_table

RAW = "gold_type string, buy string, sell string, stamp string"


def _raw(spark):
    # Made-up raw rows for the test, deliberately malformed where noted.
    rows = [
        ("A", "1,000", "1,010", "2024-01-05 10:10:10"),  # dashed stamp, new
        ("A", "1,000", "1,010", "2024-01-05 10:10:10"),  # exact repeat, also new
        ("A", "1,000", "1,020", "20240105101010"),  # same stamp, other price
        ("A", "999", "1,005", "20240101000000"),  # stamp already stored
        ("A", "n/a", "1,005", "20240102000000"),  # bad buy
        ("A", "1", "12d", "20240102000000"),  # bad sell
        ("A", "1", "1", "2024-01-05T10:10:10"),  # bad stamp
        (None, "1", "1", "20240102000000"),  # no series
        ("a", "1", "1", "20240103000000"),  # unwanted (case)
        ("A ", "1", "1", "20240103000000"),  # unwanted (space)
        ("B", " 5 ", "6", "20240103000000"),  # padded price, new
    ]
    return spark.createDataFrame(rows, RAW)


def _stored(spark):
    return ticks(spark, [(7, "A", 1.0, 1.0, "20240101000000"), (9, "B", 1.0, 1.0, "20231231000000")])


def test_clean_plus_rejects_equal_input(spark):
    raw = _raw(spark)
    clean = cleaning.clean_ticks(raw)
    rej = cleaning.reject_bad_rows(raw)
    assert clean.count() + rej.count() == raw.count()
    reasons = sorted(r.reason for r in rej.collect())
    assert reasons == ["buy", "sell", "series", "stamp"]


def test_load_appends_new_stamps_once(spark, scratch):
    run = os.path.join(scratch, f"load-{uuid.uuid4().hex}")
    stored = _stored(spark)
    table = tick_table(spark, f"{run}/ticks")
    out = load_ticks(_raw(spark), table, f"{run}/rejects", stored)
    rows = out.collect()
    assert sorted((r.series, r.stamp, r.sell) for r in rows) == [
        ("A", "20240105101010", 1010.0),
        ("A", "20240105101010", 1010.0),
        ("A", "20240105101010", 1020.0),
        ("B", "20240103000000", 6.0),
    ]
    assert sorted(r.id for r in rows) == [10, 11, 12, 13]
    assert spark.read.parquet(f"{run}/rejects").count() == 3
    n_rejects = spark.read.parquet(f"{run}/rejects").count()
    again = load_ticks(_raw(spark), table, f"{run}/rejects", stored)
    assert again.count() == 0
    assert spark.read.parquet(f"{run}/rejects").count() == n_rejects


def test_absent_rows_and_insert_if_absent(spark):
    incoming = cleaning.clean_ticks(_raw(spark))
    stored = ticks(spark, [(1, "A", 1000.0, 1010.0, "20240105101010"), (2, "A", None, 1020.0, "20240105101010")])
    absent = loading.absent_rows(incoming, stored)
    assert absent.where(F.col("sell") == 1010.0).count() == 0
    assert absent.where(F.col("sell") == 1020.0).count() == 1
    new = loading.new_ticks_only(incoming, stored)
    assert new.where(F.col("stamp") == "20240105101010").count() == 0
    once = loading.insert_if_absent(incoming.unionByName(incoming), stored)
    assert once.count() == once.dropDuplicates(["series", "stamp", "sell", "buy"]).count()


def test_sequential_ids_dense_ordered_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = sequential_ids(df, ["k", "g"], 100).collect()
    ids = sorted(r.id for r in a)
    assert ids == list(range(100, 5100))
    by_k = sorted(a, key=lambda r: (r.k, r.g))
    assert [r.id for r in by_k] == ids
    b = {(r.k, r.g): r.id for r in sequential_ids(df.repartition(3), ["k", "g"], 100).collect()}
    assert b == {(r.k, r.g): r.id for r in a}


def test_dedupe_keeps_first_insertion(spark):
    t = ticks(
        spark,
        [(5, "A", 1.0, 2.0, "20240101000000"), (3, "A", 1.0, 2.0, "20240101000000"), (4, "A", 1.0, 3.0, "20240101000000"), (6, "A", None, 2.0, "20240101000000"), (8, "A", None, 2.0, "20240101000000")],
    ).drop("ts", "date")
    kept = sorted(r.id for r in loading.dedupe_ticks(t).collect())
    assert kept == [3, 4, 6]
    assert sorted(r.id for r in loading.dedupe_ticks(loading.dedupe_ticks(t)).collect()) == kept


def test_union_labelled_keeps_duplicates(spark):
    from aurix.operators.sets import stamp_batch, union_labelled

    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    u = union_labelled({"a": a, "b": b})
    assert sorted(tuple(r) for r in u.collect()) == [("a", 1), ("a", 1), ("b", 1)]
    assert {r.stamp for r in stamp_batch(a, "20240105101010").collect()} == {"20240105101010"}
