"""Streams over several micro-batches and a restart equal the one-batch rule.

Each input table is split into several Parquet files; the stream reads one file
per micro-batch, stops after the first half, and resumes from its checkpoint
when the second half lands."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aurix.operators import cleaning
from aurix.plans import streams
from aurix.plans.marts import refresh_mart
from aurix.plans.streams import stream_change_alerts, stream_snapshot_ingest, stream_tick_dedup
from aurix.sinks.writers import write_mart
from aurix.sources.tables import read_table, with_tick_time
from aurix.streaming import jobs

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _split(spark, df, order, folder, parts):
    """Write ``df`` sorted by ``order`` as ``parts`` numbered files in ``folder``."""
    rows = df.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    n = rows.count()
    step = max(1, -(-n // parts))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}")
        rows.where((F.col("_rn") > i * step) & (F.col("_rn") <= (i + 1) * step)).drop("_rn").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(spark, src_paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in src_paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


@pytest.fixture()
def run(scratch):
    d = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    os.makedirs(d)
    return d


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_change_alerts_restart_equals_batch(spark, small_dir, run):
    table = read_table(spark, small_dir, "price_ticks")
    parts = _split(spark, table, ["id"], os.path.join(run, "src"), 4)
    landing = os.path.join(run, "landing")
    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    for half in (parts[:2], parts[2:]):
        _land(spark, half, landing)
        s = with_tick_time(_stream(spark, landing, table.schema))
        jobs.change_alerts(s, out, os.path.join(run, "latest"), ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(jobs.ALERT_SCHEMA).parquet(out).select(*jobs.ALERT_SCHEMA.names).collect())
    want = sorted(tuple(r) for r in stream_change_alerts(spark, small_dir, run).collect())
    assert got == want and len(got) > 0


def test_tick_dedup_restart_equals_batch(spark, small_dir, run):
    raw = read_table(spark, small_dir, "raw_ticks")
    parts = _split(spark, raw.withColumn("_i", F.monotonically_increasing_id()), ["_i"], os.path.join(run, "src"), 4)
    landing = os.path.join(run, "landing")
    stored = read_table(spark, small_dir, "price_ticks")
    store, rej, ck = (os.path.join(run, x) for x in ("store", "rej", "ck"))
    schema = raw.schema.add("_i", "long")
    for half in (parts[:2], parts[2:]):
        _land(spark, half, landing)
        s = jobs.with_source_order(_stream(spark, landing, schema).drop("_i"))
        jobs.tick_dedup(s, stored, store, rej, ck).awaitTermination()
    got = spark.read.schema(jobs.STORED_SCHEMA).parquet(store)
    keys = [tuple(r) for r in got.select("series", "stamp").collect()]
    assert len(keys) == len(set(keys))
    want = sorted(tuple(r) for r in stream_tick_dedup(spark, small_dir, run).collect())
    assert sorted(tuple(r) for r in got.select("series", "ts", "buy", "sell").collect()) == want


def test_snapshot_ingest_restart_equals_batch(spark, small_dir, run):
    snaps = read_table(spark, small_dir, "quote_snapshots")
    parts = _split(spark, snaps, ["landed_at", "file_name", "payload"], os.path.join(run, "src"), 4)
    landing = os.path.join(run, "landing")
    wanted = cleaning.wanted_series(read_table(spark, small_dir, "price_ticks"))
    out, seen, ck = (os.path.join(run, x) for x in ("out", "seen", "ck"))
    for half in (parts[:2], parts[2:]):
        _land(spark, half, landing)
        jobs.snapshot_ingest(_stream(spark, landing, snaps.schema), wanted, out, seen, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("series", "ts", "buy", "sell", "file_name").collect())
    want = sorted(tuple(r) for r in stream_snapshot_ingest(spark, small_dir, run).collect())
    assert got == want and len(got) > 0


def test_daily_mart_stream_equals_refresh_over_union(spark, small_dir, run):
    raw = read_table(spark, small_dir, "raw_ticks")
    parts = _split(spark, raw.withColumn("_i", F.monotonically_increasing_id()), ["_i"], os.path.join(run, "src"), 3)
    landing = os.path.join(run, "landing")
    stored = read_table(spark, small_dir, "price_ticks")
    marts_in = read_table(spark, small_dir, "tick_marts")
    mart = os.path.join(run, "mart")
    write_mart(refresh_mart(marts_in, with_tick_time(stored), NOW), mart)
    store, rej, ck = (os.path.join(run, x) for x in ("store", "rej", "ck"))
    schema = raw.schema.add("_i", "long")
    for half in (parts[:1], parts[1:]):
        _land(spark, half, landing)
        s = jobs.with_source_order(_stream(spark, landing, schema).drop("_i"))
        jobs.daily_mart(s, stored, store, rej, mart, os.path.join(run, "observed"), ck, NOW).awaitTermination()
    new = spark.read.schema(jobs.STORED_SCHEMA).parquet(store)
    union = stored.select("series", "stamp", "sell").unionByName(new.select("series", "stamp", "sell"))
    want = {(r.series, r.date): r for r in refresh_mart(marts_in, with_tick_time(union), NOW).collect()}
    got = {(r.series, r.date): r for r in spark.read.parquet(mart).collect()}
    assert set(got) == set(want)
    ids = [r.id for r in got.values()]
    assert len(ids) == len(set(ids))
    old_ids = {(r.series, r.date): r.id for r in marts_in.collect()}
    for k, r in got.items():
        w = want[k]
        if k in old_ids:
            assert r.id == old_ids[k]
        for m in ("median_price", "avg_sell", "min_price", "max_price", "volatility", "price_change"):
            a, b = r[m], w[m]
            assert (a is None) == (b is None), (k, m)
            if a is not None:
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (k, m, a, b)


def test_change_alerts_match_a_walk_in_id_order(spark, small_dir, run):
    rows = sorted(with_tick_time(read_table(spark, small_dir, "price_ticks")).collect(), key=lambda r: r.id)
    state, want = {}, set()
    for r in rows:
        s = state.get(r.series)
        if s is not None and (r.ts, r.id) <= (s.ts, s.id):
            continue
        if s is not None and None not in (r.buy, r.sell, s.buy, s.sell) and (r.buy != s.buy or r.sell != s.sell):
            want.add((r.series, r.id, s.id, r.buy - s.buy, r.sell - s.sell))
        state[r.series] = r
    got = {(r.series, r.tick_id, r.prev_tick_id, r.diff_buy, r.diff_sell) for r in stream_change_alerts(spark, small_dir, run).collect()}
    assert got == want


def test_snapshot_versions_count_once_for_ever(spark, run):
    # Made-up feed files: each lands again years later, one of them with another price.
    def quotes(price):
        return f'[{{"GoldType": "X", "Buy": "1", "Sell": "{price}"}}]'

    landings = [[("1010", 2024, "5"), ("1110", 2024, "6")], [("1010", 2024, "5"), ("1110", 2031, "6")], [("1010", 2032, "7"), ("1110", 2033, "6"), ("1110", 2033, "6")]]
    wanted = spark.createDataFrame([("X",)], "series string")
    landing, out, seen, ck = (os.path.join(run, x) for x in ("landing", "out", "seen", "ck"))
    counts = []
    for i, files in enumerate(landings):
        rows = [(f"quotes_f_20240105{hour}00.json", dt.datetime(year, 2, 1), quotes(price)) for hour, year, price in files]
        table = spark.createDataFrame(rows + [("stray.json", dt.datetime(2024, 1, 1), quotes("1"))], jobs.SNAPSHOT_SCHEMA)
        table.coalesce(1).write.parquet(os.path.join(run, f"p{i}"))
        _land(spark, [os.path.join(run, f"p{i}")], landing)
        jobs.snapshot_ingest(_stream(spark, landing, jobs.SNAPSHOT_SCHEMA), wanted, out, seen, ck).awaitTermination()
        counts.append(sorted(r.sell for r in spark.read.schema(jobs.SNAPSHOT_TICK_SCHEMA).parquet(out).collect()))
    assert counts == [[5.0, 6.0], [5.0, 6.0], [5.0, 6.0, 7.0]]
    # Nothing is kept in the stream's state.
    assert not os.path.exists(os.path.join(ck, "state"))


def test_snapshot_payloads_are_parsed_once(spark, run, monkeypatch):
    # Made-up snapshot of one quote.
    payload = '[{"GoldType": "A", "Buy": "5", "Sell": "6"}]'
    rows = [("quotes_f_20240101000000.json", dt.datetime(2024, 1, 1), payload)]
    spark.createDataFrame(rows, jobs.SNAPSHOT_SCHEMA).coalesce(1).write.parquet(os.path.join(run, "snaps"))
    plans, pin, write = [], jobs.materialize, jobs.overwrite_partitions

    def planned(then):
        def call(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return then(df, *args, **kwargs)

        return call

    monkeypatch.setattr(jobs, "materialize", planned(pin))
    monkeypatch.setattr(jobs, "overwrite_partitions", planned(write))
    stream = _stream(spark, os.path.join(run, "snaps"), jobs.SNAPSHOT_SCHEMA)
    out, seen, ck = (os.path.join(run, x) for x in ("out", "seen", "ck"))
    jobs.snapshot_ingest(stream, spark.createDataFrame([("A",)], "series string"), out, seen, ck).awaitTermination()
    assert [(r.buy, r.sell) for r in spark.read.parquet(out).collect()] == [(5.0, 6.0)]
    parsing = [plan for plan in plans if "from_json" in plan]
    assert len(parsing) == 1 and "Join" not in parsing[0] and parsing[0] not in plans[-2:]


def test_batches_read_their_own_days(spark, run, monkeypatch):
    # Made-up ticks of three days, and one late tick for the second.
    rows = [(i, "A", 1.0 * i, 1.0 * i, f"2024010{i}000000") for i in (1, 2, 3)]
    table = spark.createDataFrame(rows, "id long, series string, buy double, sell double, stamp string")
    cleaning.with_date(table).write.partitionBy("date").parquet(os.path.join(run, "ticks"))
    stored = spark.read.parquet(os.path.join(run, "ticks"))
    mart, store, observed = (os.path.join(run, x) for x in ("mart", "store", "observed"))
    write_mart(refresh_mart(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "tick_marts").limit(0), with_tick_time(stored), NOW), mart)
    raw = spark.createDataFrame([("A", "8", "8", "20240102120000")], jobs.RAW_SCHEMA)
    raw.coalesce(1).write.parquet(os.path.join(run, "raw"))
    plans, pin = [], jobs.mart_ops.daily_stats

    def planned(ticks, *args, **kwargs):
        plans.append(ticks._jdf.queryExecution().executedPlan().toString())
        return pin(ticks, *args, **kwargs)

    monkeypatch.setattr(jobs.mart_ops, "daily_stats", planned)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    stream = jobs.with_source_order(_stream(spark, os.path.join(run, "raw"), jobs.RAW_SCHEMA))
    jobs.daily_mart(stream, stored, store, os.path.join(run, "rej"), mart, observed, os.path.join(run, "ck"), NOW).awaitTermination()
    scans = [line for line in plans[0].splitlines() if "PushedFilters" in line and "stamp" in line]
    assert scans and all("GreaterThanOrEqual(stamp,20240102000000), LessThanOrEqual(stamp,20240102235959)" in line for line in scans)
    assert all("PartitionFilters: [isnotnull(date" in line for line in scans)
    changes = {r.date.day: (r.avg_sell, r.price_change) for r in spark.read.parquet(mart).collect()}
    assert changes == {1: (1.0, 0.0), 2: (5.0, 400.0), 3: (3.0, pytest.approx(-40.0))}


def test_snapshot_ingest_from_landed_files(spark, run):
    from aurix.sources.snapshots import stream_snapshot_files

    landing = os.path.join(run, "files")
    os.makedirs(landing)
    # Made-up feed files for the test.
    files = {
        "quotes_feedA_20240105101010.json": '[{"GoldType": "X", "Buy": "1,000", "Sell": "1,010"}, {"GoldType": "Z", "Buy": "1", "Sell": "2"}]',
        "quotes_feedA_20240105111010.json": '[{"GoldType": "X", "Buy": "n/a", "Sell": "1,020"}]',
    }
    wanted = spark.createDataFrame([("X",)], "series string")
    out, seen, ck = (os.path.join(run, x) for x in ("out", "seen", "ck"))
    for name, text in files.items():
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
        jobs.snapshot_ingest(stream_snapshot_files(spark, landing, 1), wanted, out, seen, ck).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).select("series", "buy", "sell", "file_name").collect()]
    assert got == [("X", 1000.0, 1010.0, "quotes_feedA_20240105101010.json")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_alerts_of_a_batch_cut_by_id(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made up: prices around the hour that New York's clocks repeat, one late tick and one without a price.
        rows = [(1, "20241103055000", 9.0), (2, "20241103061000", 10.0), (3, "20241103054000", 7.0), (4, "20241103062000", 10.0), (5, "20241103063000", None), (6, "20241103064000", 11.0), (7, "20241103065000", 12.0)]
        table = spark.createDataFrame([(i, "A", p, p, s) for i, s, p in rows], "id long, series string, buy double, sell double, stamp string")
        ticks = with_tick_time(table).select("id", "series", F.struct("ts", "id", "buy", "sell").alias("tick"))
        empty, found = ticks.drop("id").limit(0), []
        first, latest = jobs.alerts_of_batch(ticks.where("id <= 4").drop("id"), empty, id_span=2)
        second, latest = jobs.alerts_of_batch(ticks.where("id > 4").drop("id"), latest, id_span=2)
        for alerts in (first, second):
            found += [(r.prev_tick_id, r.tick_id, r.diff_sell) for r in alerts.collect()]
        assert sorted(found) == [(1, 2, 1.0), (6, 7, 1.0)] and latest.first().tick.id == 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job", [streams.stream_change_alerts, streams.stream_daily_mart, streams.stream_snapshot_ingest, streams.stream_feed_outages, streams.stream_tick_dedup])
def test_small_files_share_a_batch(spark, odd_dir, scratch, job):
    root = os.path.join(scratch, f"small-files-{uuid.uuid4().hex}")
    for name in ("price_ticks", "raw_ticks", "quote_snapshots", "tick_marts"):
        table = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    job(spark, root, out_root=os.path.join(root, "out"))
    runs = glob.glob(os.path.join(root, "out", job.__name__, "run-*", "checkpoint", "commits", "[0-9]*"))
    assert [os.path.basename(r) for r in runs] == ["0"]
