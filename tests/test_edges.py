"""Inputs at the edge of what the jobs accept: payloads, pages, text, session zones and
retries.  All inputs are made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from aurix.functions.stamps import calendar_parts, format_local
from aurix.operators.snapshot_ops import bad_snapshot_files, kept_versions, snapshot_quotes
from aurix.plans.alerts import deliver_exactly_once
from aurix.plans.loading import insert_if_absent
from aurix.sinks.writers import append_csv
from aurix.sources.files import read_csv
from aurix.sources.pages import element_text
from aurix.sources.tables import with_tick_time
from aurix.streaming.jobs import observe_days, refresh_touched_days


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _snapshots(spark, payloads):
    rows = [(f"quotes_x_2024010101010{i}.json", dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, payload string")


def test_payloads_are_whole_json_arrays(spark):
    good = '[{"GoldType": "A", "Buy": "1", "Sell": "2"}, 5]'
    found = snapshot_quotes(_snapshots(spark, [good, good + " junk", "[{'GoldType': 'A'}]", "[1],[2]", "[]"]))
    rows = sorted((r.file_name[-6], r.position, r.gold_type) for r in found.collect())
    assert rows == [("0", 0, "A"), ("0", 1, None)]


def test_payloads_keep_number_texts_and_the_last_of_repeated_keys(spark):
    bodies = ['[{"GoldType": "9 \\" \'", "Buy": 41250.50, "Sell": 1e3}]', '[{"Buy": "1", "Sell": "5", "Buy": "2"}]', "[{'Buy': '1'}]"]
    found = snapshot_quotes(_snapshots(spark, bodies)).collect()
    assert sorted((r.file_name[-6], r.gold_type, r.buy_text, r.sell_text) for r in found) == [("0", "9 \" '", "41250.50", "1e3"), ("1", None, "2", "5")]
    assert [r.file_name[-6] for r in bad_snapshot_files(_snapshots(spark, bodies[1:])).collect()] == ["1"]


def test_a_later_version_that_is_no_array_is_kept(spark):
    versions = [(1, '[{"Buy": "1"}]'), (2, '{"error": "x"}'), (3, "[]"), (4, '{"error": '), (5, " ")]
    rows = [("quotes_x_20240101010101.json", dt.datetime(2024, 1, day), p) for day, p in versions]
    kept = kept_versions(spark.createDataFrame(rows, "file_name string, landed_at timestamp, payload string"))
    assert [(r.payload, r.quotes) for r in kept.collect()] == [('{"error": "x"}', None)]


def test_bad_files_name_prices_that_are_no_text(spark):
    bodies = ['[{"Buy": 1000, "Sell": "2"}]', '[{"Buy": "1,000", "Sell": "2"}]', '[{"Buy": "1"}, 7]', '[{"Buy": "1", "Sell": "2"}] junk']
    found = {r.file_name[-6]: (r.reason, r.n_bad_quotes) for r in bad_snapshot_files(_snapshots(spark, bodies)).collect()}
    assert found == {"0": ("bad_quote", 1), "2": ("bad_quote", 2), "3": ("invalid", 0)}


@pytest.mark.parametrize(
    "html, text",
    [
        ('<span id="ID">1</span>', None),
        ('<span id="id"><span>41</span>,250</span><span>9</span>', "41,250"),
        ("<p><span class=x id=id>7</span>", "7"),
        ('<!-- <span id="id">1</span> --><span id=\'id\'> <b>2</b> </span>', "2"),
        ('<span id="idx">1</span>', None),
        ("<SPAN id='id'>" + "<span>" * 4 + "5" + "</span>" * 4 + "</Span><span>6</span>", "5"),
        ('<b id="id">' + "<b>1</b>" * 20 + "<b>" * 50 + "2" + "</b>" * 50 + "<br></b>3", "1" * 20 + "2"),
        ('<b id="id"><b>1</b>', None),
        (None, None),
    ],
)
def test_page_elements(spark, html, text):
    assert spark.createDataFrame([(html,)], "html string").select(element_text(F.col("html"), "id")).first()[0] == text


def test_csv_keeps_spaces(spark, scratch):
    rows = spark.createDataFrame([(" a ", "b\n c"), ("d", None)], "x string, y string")
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    append_csv(rows, path)
    assert set(read_csv(spark, path, rows.schema).collect()) == set(rows.collect())


def test_utc_parts_while_clocks_go_back(new_york):
    row = new_york.sql("select timestamp_seconds(1730615400) as ts")
    parts = row.select(calendar_parts(F.col("ts"))["hour"].alias("hour"), format_local(F.col("ts"), "HH:mm", "Asia/Bangkok").alias("local")).first()
    assert tuple(parts) == (6, "13:30")


def test_a_retried_run_keeps_its_deliveries(spark, scratch):
    outbox = spark.createDataFrame([(1, "A", 7, "x", "m"), (2, "A", 7, "y", "m")], "delivery_id long, series string, tick_id long, recipient string, message string")

    def recipients(x):
        return spark.createDataFrame([("x", "chat", x), ("y", "mail", True)], "recipient string, channel string, enabled boolean")

    log = os.path.join(scratch, f"log-{uuid.uuid4().hex}")
    assert deliver_exactly_once(spark, outbox, recipients(True), log, "r1").count() == 2
    assert deliver_exactly_once(spark, outbox, recipients(False), log, "r1").count() == 2
    assert deliver_exactly_once(spark, outbox, recipients(True), log, "r2").count() == 0
    assert spark.read.parquet(log).count() == 2


def test_nothing_to_insert(spark, scratch):
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    spark.createDataFrame([("A", "1", "2", "20240101000000")], "gold_type string, buy string, sell string, stamp string").write.parquet(f"{folder}/raw_ticks.parquet")
    spark.createDataFrame([(1, "A", 1.0, 2.0, "20240101000000")], "id long, series string, buy double, sell double, stamp string").write.parquet(f"{folder}/price_ticks.parquet")
    assert insert_if_absent(spark, folder, scratch).count() == 0


def test_days_without_ticks_are_not_observed(spark, scratch):
    path = os.path.join(scratch, f"mart-{uuid.uuid4().hex}")
    made = dt.datetime(2024, 2, 1)
    mart = [(i, "A", dt.date(2024, 1, i), p, p, p, p, 0.0, 0.0, made) for i, p in ((1, 100.0), (2, 50.0))]
    columns = "id long, series string, date date, median_price double, avg_sell double, min_price double, max_price double, price_change double, volatility double, created_at timestamp"
    spark.createDataFrame(mart, columns).withColumn("month", F.lit("2024-01")).write.partitionBy("month").parquet(path)
    ticks = with_tick_time(spark.createDataFrame([("A", "20240101000000", 100.0), ("A", "20240103000000", 110.0)], "series string, stamp string, sell double"))
    observe_days(ticks, f"{path}-observed")
    refresh_touched_days(ticks.where("sell = 110"), ticks, f"{path}-observed", path, F.lit(made))
    changes = {r.date.day: r.price_change for r in spark.read.parquet(path).collect()}
    assert changes[3] == pytest.approx(10.0)
