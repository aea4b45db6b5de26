"""Streaming jobs run to completion over the tables under ``data_dir``.

Each job reads its input table as a file stream (``BATCH_BYTES`` bounds a
micro-batch), runs with ``trigger(availableNow=True)`` against a fresh
checkpoint, waits, and returns what the sink holds.  Pointing the same job at
a landing folder with a continuous trigger gives the long-running form.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.functions.stamps import stamp_to_ts
from aurix.operators import cleaning
from aurix.plans.marts import refresh_mart
from aurix.sinks.writers import write_mart
from aurix.sources.tables import read_table, table_path, with_tick_time
from aurix.storage import new_run_dir
from aurix.streaming import jobs

RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
#: Bytes of files in a micro-batch.  Each batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The files of table ``name`` as a stream; the table may be one Parquet file
    or a folder of them."""
    from aurix.sources.files import is_dir

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_snapshot_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean ticks of wanted series from the snapshot stream, each file version once."""
    run = new_run_dir(spark, "stream_snapshot_ingest", out_root)
    snaps = _stream(spark, data_dir, "quote_snapshots", jobs.SNAPSHOT_SCHEMA)
    wanted = cleaning.wanted_series(read_table(spark, data_dir, "price_ticks"))
    q = jobs.snapshot_ingest(snaps, wanted, f"{run}/ticks", f"{run}/seen", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(jobs.SNAPSHOT_TICK_SCHEMA).parquet(f"{run}/ticks").select("series", "ts", "buy", "sell", "file_name")


def stream_tick_dedup(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """New (series, stamp) ticks from the raw tick stream, each stored once."""
    run = new_run_dir(spark, "stream_tick_dedup", out_root)
    raw = jobs.with_source_order(_stream(spark, data_dir, "raw_ticks", jobs.RAW_SCHEMA))
    stored = read_table(spark, data_dir, "price_ticks")
    q = jobs.tick_dedup(raw, stored, f"{run}/ticks", f"{run}/rejects", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(jobs.STORED_SCHEMA).parquet(f"{run}/ticks").select("series", "ts", "buy", "sell")


def stream_daily_mart(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the mart once (full refresh of the existing mart from stored ticks),
    then keep it current as raw ticks stream in and are deduplicated."""
    run = new_run_dir(spark, "stream_daily_mart", out_root)
    stored = read_table(spark, data_dir, "price_ticks")
    mart_path = f"{run}/tick_marts"
    initial = refresh_mart(read_table(spark, data_dir, "tick_marts"), with_tick_time(stored), RUN_TIME)
    write_mart(initial, mart_path)
    raw = jobs.with_source_order(_stream(spark, data_dir, "raw_ticks", jobs.RAW_SCHEMA))
    q = jobs.daily_mart(raw, stored, f"{run}/ticks", f"{run}/rejects", mart_path, f"{run}/observed", f"{run}/checkpoint", RUN_TIME)
    q.awaitTermination()
    return spark.read.parquet(mart_path).select(*jobs.MART_SCHEMA_COLUMNS)


def stream_change_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Alerts on every price change of the stored tick stream, with per-series state."""
    run = new_run_dir(spark, "stream_change_alerts", out_root)
    schema = read_table(spark, data_dir, "price_ticks").schema
    ticks = _stream(spark, data_dir, "price_ticks", schema).withColumn("ts", stamp_to_ts(F.col("stamp")))
    q = jobs.change_alerts(ticks, f"{run}/alerts", f"{run}/latest", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(jobs.ALERT_SCHEMA).parquet(f"{run}/alerts").select(*jobs.ALERT_SCHEMA.names)


def stream_feed_outages(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Spans of more than two hours in which a feed delivered no fresh quotes, from the
    snapshot stream; the end is null while an outage lasts."""
    run = new_run_dir(spark, "stream_feed_outages", out_root)
    snaps = _stream(spark, data_dir, "quote_snapshots", jobs.SNAPSHOT_SCHEMA)
    jobs.feed_outages(snaps, f"{run}/outages", f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    return jobs.reported_outages(spark, f"{run}/outages")
