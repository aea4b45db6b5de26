"""Readers for landed snapshot files, CSV folders and stored pages."""

import os
import uuid

from pyspark.sql import functions as F

from aurix.operators.snapshot_ops import snapshot_quotes
from aurix.sinks.writers import append_csv
from aurix.sources.files import read_csv
from aurix.sources.pages import element_text
from aurix.sources.snapshots import read_snapshot_files


def test_snapshot_files_read_as_payload_rows(spark, scratch):
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up feed files for the test.
    files = {
        "quotes_feedA_20240105101010.json": '[\n  {"GoldType": "X", "Buy": "1,000", "Sell": "1,010", "Extra": 1},\n  {"GoldType": "Y", "Sell": null}\n]',
        "quotes_feedA_20240105111010.json": "[]",
        "quotes_feedB_20240105101010.json": '[{"GoldType": "X", "Buy": "1,0',
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    snaps = read_snapshot_files(spark, folder)
    assert sorted(r.file_name for r in snaps.collect()) == sorted(files)
    rows = sorted(tuple(r)[2:] for r in snapshot_quotes(snaps).collect())
    assert rows == [(0, "X", "1,000", "1,010"), (1, "Y", None, None)]


def test_missing_csv_reads_as_no_rows(spark, scratch):
    df = read_csv(spark, os.path.join(scratch, "absent"), "a string, b double")
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_large_csv_without_line_breaks_is_split(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "concat('a, ', id, '\"') AS x")
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    append_csv(rows.coalesce(1), path)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "10000")
    try:
        split = read_csv(spark, path, rows.schema, line_breaks=False)
        assert split.rdd.getNumPartitions() > read_csv(spark, path, rows.schema).rdd.getNumPartitions()
        assert sorted(split.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set(size, before)


def test_page_element_text(spark):
    # Made-up page fragments for the test.
    pages = [
        '<div><span id="board_sell_value">41,250.00</span><span id="board_sell_value">1</span></div>',
        '<span class="x" id="board_sell_value">\n  <b>41,300</b>\n</span>',
        '<span id="board_sell_value_old">9</span>',
        '<span data-id="board_sell_value">9</span>',
        None,
    ]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r.t for r in df.select(element_text(F.col("html"), "board_sell_value").alias("t")).collect()]
    assert got == ["41,250.00", "41,300", None, None, None]
