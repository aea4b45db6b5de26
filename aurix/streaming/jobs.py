"""Streaming jobs over ticks and snapshots.

* ``snapshot_ingest``  -- landed snapshot versions -> clean ticks of wanted series.
* ``tick_dedup``       -- raw ticks -> new (series, stamp) ticks, stored once.
* ``daily_mart``       -- ``tick_dedup`` plus upserting the days each batch touches.
* ``change_alerts``    -- per-series state of the latest tick; an alert per change.
* ``feed_outages``     -- landed snapshots -> feeds that stop delivering fresh quotes.

Each function takes a streaming DataFrame and output/checkpoint folders and
returns the started ``StreamingQuery``; ``trigger`` is passed through, so the
same code runs continuously or as an ``availableNow`` catch-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from aurix.functions.prices import parse_price
from aurix.operators import cleaning, loading
from aurix.operators import marts as mart_ops
from aurix.operators.ids import next_id
from aurix.operators.ordered import CONTEXT, cluster, id_bucket, time_buckets, with_carry, with_context
from aurix.operators.sequences import BUCKET_ROWS, changed_pairs
from aurix.operators.snapshot_ops import quote_fields, quote_rows
from aurix.sinks.writers import append_parquet, mart_month, overwrite_partitions, write_mart
from aurix.sources.files import path_exists, read_parquet_or_empty
from aurix.sources.snapshots import STATUS_OK, feed_of, payload_status, stamp_text_of
from aurix.storage import materialize

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

RAW_SCHEMA = StructType(
    [
        StructField("gold_type", StringType()),
        StructField("buy", StringType()),
        StructField("sell", StringType()),
        StructField("stamp", StringType()),
    ]
)

STORED_SCHEMA = StructType(
    [
        StructField("series", StringType()),
        StructField("ts", TimestampType()),
        StructField("stamp", StringType()),
        StructField("buy", DoubleType()),
        StructField("sell", DoubleType()),
        StructField("date", DateType()),
        StructField("batch", LongType()),
    ]
)

SEEN_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("digest", StringType()), StructField("day", StringType()), StructField("batch", LongType())]
)
SNAPSHOT_TICK_SCHEMA = "series string, ts timestamp, buy double, sell double, file_name string, batch long"

ALERT_SCHEMA = StructType(
    [
        StructField("series", StringType()),
        StructField("tick_id", LongType()),
        StructField("tick_ts", TimestampType()),
        StructField("prev_tick_id", LongType()),
        StructField("buy", DoubleType()),
        StructField("sell", DoubleType()),
        StructField("prev_buy", DoubleType()),
        StructField("prev_sell", DoubleType()),
        StructField("diff_buy", DoubleType()),
        StructField("diff_sell", DoubleType()),
    ]
)

# Latest tick per series, in two slots.
LATEST_SCHEMA = "series string, tick struct<ts: timestamp, id: bigint, buy: double, sell: double>, slot int"
# The id range of what earlier batches left.
_BEFORE_ALL = -(2**62)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --------------------------------------------------------------------------
# Snapshot ingest


def snapshot_ingest(snapshots: DataFrame, wanted: DataFrame, out_path: str, seen_path: str, checkpoint: str, trigger: dict | None = None):
    """Clean ticks of wanted series from each newly seen snapshot version, appended to
    ``out_path`` per micro-batch.

    A version is (file_name, payload), so a re-landed changed file counts as new, and a
    repeat adds nothing, however late it lands.  Digests of the versions seen are kept at
    ``seen_path`` by day of the poll.  As a repeat has the same file name, a batch looks up only
    the days of its own files, and the stream needs no state.  A batch that is repeated
    after a stop replaces its own rows.  Files without a poll stamp in their name give no ticks."""
    spark = snapshots.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        versions = batch.where(F.col("payload").isNotNull()).select("file_name", "landed_at", "payload", F.md5("payload").alias("digest"))
        versions = versions.withColumn("day", F.substring(stamp_text_of(F.col("file_name")), 1, 8)).where(F.col("day").isNotNull())
        days = [r.day for r in versions.select("day").distinct().collect()]
        seen = read_parquet_or_empty(spark, seen_path, SEEN_SCHEMA).where(F.col("day").isin(days) & (F.col("batch") < F.lit(batch_id)))
        # Joins and sorted writes would each parse the payloads again, so both sides of the parsing are stored.
        new = materialize(versions.dropDuplicates(["file_name", "digest"]).join(seen, ["day", "file_name", "digest"], "left_anti"))
        rows = quote_fields(quote_rows(new.select("file_name", "landed_at", "payload")))
        ticks = rows.select(
            F.col("gold_type").alias("series"),
            F.col("stamp").alias("ts"),
            parse_price(F.col("buy_text")).alias("buy"),
            parse_price(F.col("sell_text")).alias("sell"),
            "file_name",
        ).where(F.col("ts").isNotNull() & F.col("buy").isNotNull() & F.col("sell").isNotNull())
        ticks = materialize(ticks).join(wanted.select("series"), "series", "left_semi")
        overwrite_partitions(ticks.withColumn("batch", F.lit(batch_id)), out_path, ["batch"], ["series", "ts"])
        overwrite_partitions(new.select("file_name", "digest", "day").withColumn("batch", F.lit(batch_id)), seen_path, ["day", "batch"])

    return _start(snapshots.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------
# Raw tick dedup and the daily mart


def dedup_batch(
    batch: DataFrame,
    batch_id: int,
    stored: DataFrame,
    wanted: DataFrame,
    store_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Store the accepted rows of ``wanted`` series of one micro-batch whose (series, stamp) is neither
    in ``stored`` nor stored by an earlier batch; the first row in source order
    wins.  The store is partitioned by date and batch: a batch reads only its own days, and a
    replay replaces only its own parts.  Returns the rows stored by this batch."""
    spark = batch.sparkSession
    parsed = materialize(cleaning.parse_raw_ticks(cleaning.keep_wanted(batch, wanted)))
    overwrite_partitions(cleaning.rejected(parsed).withColumn("batch", F.lit(batch_id)), quarantine_path, ["batch"])
    ok = parsed.where(F.col("reason").isNull()).select(
        F.col("p_series").alias("series"),
        F.col("p_ts").alias("ts"),
        F.col("p_stamp").alias("stamp"),
        F.col("p_buy").alias("buy"),
        F.col("p_sell").alias("sell"),
        "_order",
    )
    first = ok.groupBy("series", "stamp").agg(F.min(F.struct("_order", "ts", "buy", "sell")).alias("f"))
    first = first.select("series", "stamp", "f.ts", "f.buy", "f.sell")
    spans = loading.stamp_spans(first)
    store = loading.stored_in_spans(read_parquet_or_empty(spark, store_path, STORED_SCHEMA), spans)
    earlier = store.where(F.col("batch") < F.lit(batch_id)).select("series", "stamp")
    known = loading.stored_in_spans(stored, spans).select("series", "stamp").unionByName(earlier)
    new = loading.new_ticks_only(first, known).select("series", "ts", "stamp", "buy", "sell")
    new = cleaning.with_date(new).withColumn("batch", F.lit(batch_id).cast("long"))
    overwrite_partitions(new, store_path, ["date", "batch"], ["series", "stamp"])
    written = loading.stored_in_spans(read_parquet_or_empty(spark, store_path, STORED_SCHEMA), spans)
    return written.where(F.col("batch") == F.lit(batch_id))


def with_source_order(raw: DataFrame) -> DataFrame:
    """Attach the source order (file path, row index within the file) that decides
    which of several rows with one (series, stamp) is stored."""
    return raw.withColumn("_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def tick_dedup(
    raw: DataFrame,
    stored: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_stored=None,
):
    """Continuously store cleaned raw ticks whose (series, stamp) is not stored.

    ``raw`` must carry ``_order`` (see ``with_source_order``).  ``on_stored`` is
    called with (rows stored by the batch, batch id) after each batch.  The series to keep are
    those that ``stored`` has when the stream starts."""
    wanted = materialize(cleaning.wanted_series(stored))

    def run(batch: DataFrame, batch_id: int) -> None:
        new = dedup_batch(batch, batch_id, stored, wanted, store_path, quarantine_path)
        if on_stored is not None:
            on_stored(new, batch_id)

    writer = raw.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


MART_SCHEMA_COLUMNS = mart_ops.MART_TABLE_COLUMNS


OBSERVED_SCHEMA = "series string, date date"


def observe_days(ticks: DataFrame, observed_path: str) -> None:
    """Note the days on which a series has a sell price.  Repeats do no harm."""
    append_parquet(ticks.where(F.col("sell").isNotNull()).select("series", "date").distinct(), observed_path)


def touched_days(new_ticks: DataFrame, all_ticks: DataFrame, observed: DataFrame, mart: DataFrame) -> DataFrame:
    """Mart rows to upsert for ``new_ticks``: each touched day, recomputed from ``all_ticks``
    (stored plus new), and the next observed day of its series, whose price change moves.

    ``observed`` lists the days on which each series has ticks, since the mart also has rows of
    other days.  So ticks are read for the touched days only."""
    days = materialize(new_ticks.select("series", "date").distinct())
    stamps = days.select(F.date_format("date", "yyyyMMdd").alias("stamp"))
    ticks = loading.stored_in_spans(all_ticks, loading.stamp_spans(stamps))
    fresh_days = mart_ops.daily_stats(ticks.join(days, ["series", "date"], "left_semi"))
    known = observed.join(days.select("series").distinct(), "series", "left_semi").join(days, ["series", "date"], "left_anti")
    daily = mart.select(*fresh_days.columns).join(known, ["series", "date"], "left_semi").unionByName(fresh_days)
    w = Window.partitionBy("series").orderBy("date")
    with_change = mart_ops.day_over_day(daily).withColumn("_touched_prev", F.lag("date").over(w))
    prev_touched = days.select("series", F.col("date").alias("_touched_prev"), F.lit(True).alias("_pt"))
    affected = with_change.join(days.withColumn("_t", F.lit(True)), ["series", "date"], "left").join(
        prev_touched, ["series", "_touched_prev"], "left"
    ).where(F.col("_t").isNotNull() | F.col("_pt").isNotNull())
    return affected.select(*mart_ops.MART_COLUMNS)


def upsert_days(mart: DataFrame, updates: DataFrame, mart_path: str, now) -> None:
    """Upsert ``updates`` into ``mart``, stored at ``mart_path``; only their months are rewritten."""
    touched_months = updates.select(mart_month().alias("_m")).distinct()
    target = mart.withColumn("_m", mart_month()).join(touched_months, "_m", "left_semi").drop("_m")
    write_mart(materialize(mart_ops.upsert_mart(target, updates, now, next_id(mart))), mart_path)


def refresh_touched_days(new_ticks: DataFrame, all_ticks: DataFrame, observed_path: str, mart_path: str, now) -> None:
    """Upsert the mart rows that ``new_ticks`` change (see ``touched_days``)."""
    spark = new_ticks.sparkSession
    if new_ticks.isEmpty():
        return
    mart = spark.read.parquet(mart_path).select(*MART_SCHEMA_COLUMNS)
    observed = spark.read.schema(OBSERVED_SCHEMA).parquet(observed_path).distinct()
    upsert_days(mart, touched_days(new_ticks, all_ticks, observed, mart), mart_path, now)


def daily_mart(
    raw: DataFrame,
    stored_ticks: DataFrame,
    store_path: str,
    quarantine_path: str,
    mart_path: str,
    observed_path: str,
    checkpoint: str,
    now,
    trigger: dict | None = None,
):
    """``tick_dedup`` that also keeps the mart at ``mart_path`` current: after
    each batch the days it touched are recomputed and upserted.  The mart
    must exist (built by a full refresh) before the stream starts.  The days with ticks are
    listed at ``observed_path``, from ``stored_ticks`` on the first start."""
    spark = raw.sparkSession
    if "date" not in stored_ticks.columns:
        stored_ticks = cleaning.with_date(stored_ticks)
    stored_ticks = stored_ticks.select("series", "stamp", "sell", "date")
    if not path_exists(spark, f"{observed_path}/_SUCCESS"):
        observe_days(stored_ticks, observed_path)

    def on_stored(new: DataFrame, batch_id: int) -> None:
        observe_days(new, observed_path)
        streamed = spark.read.schema(STORED_SCHEMA).parquet(store_path).select("series", "stamp", "sell", "date")
        refresh_touched_days(new, stored_ticks.unionByName(streamed), observed_path, mart_path, now)

    return tick_dedup(raw, stored_ticks, store_path, quarantine_path, checkpoint, trigger, on_stored)


# --------------------------------------------------------------------------
# Change alerts


def alerts_of_batch(batch: DataFrame, latest: DataFrame, id_span: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """The alerts of a batch, and the latest tick per series after it.

    ``batch`` and ``latest`` hold ``series`` and ``tick``, a struct of ``ts, id, buy, sell``.
    Rows count in id order.  The latest tick before a row is the greatest earlier one, so a
    running maximum finds it.  That is taken per (series, id range), each range receiving the
    maximum of those before it, and no task holds a whole series."""
    known = latest.select("series", "tick", F.lit(None).cast("long").alias("id"), F.lit(_BEFORE_ALL).alias("_b"))
    arrived = batch.select("series", "tick", "tick.id", id_bucket("tick.id", id_span).alias("_b"))
    rows = with_carry(cluster(known.unionByName(arrived), ["series"], "_b"), ["series"], "_b", ["id"], "tick", "max")
    earlier = Window.partitionBy("series", "_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    pairs = rows.withColumn("prev", F.max("tick").over(earlier)).where(~F.col(CONTEXT) & F.col("id").isNotNull())
    newer = F.struct("tick.ts", "tick.id") > F.struct("prev.ts", "prev.id")
    pairs = pairs.where(newer).select(
        "series",
        F.col("id").alias("tick_id"),
        F.col("tick.ts").alias("tick_ts"),
        F.col("prev.id").alias("prev_tick_id"),
        "tick.buy",
        "tick.sell",
        F.col("prev.buy").alias("prev_buy"),
        F.col("prev.sell").alias("prev_sell"),
    )
    changed = changed_pairs(pairs)
    alerts = changed.withColumns({"diff_buy": F.col("buy") - F.col("prev_buy"), "diff_sell": F.col("sell") - F.col("prev_sell")})
    after = latest.unionByName(batch).groupBy("series").agg(F.max("tick").alias("tick"))
    return alerts, after


def change_alerts(ticks: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None):
    """Alerts from a tick stream (``id, series, ts, buy, sell``), appended to ``out_path`` per
    micro-batch.

    The latest tick of each series is kept at ``state_path``.  Batches write it to two places
    in turn, so a batch that is repeated after a stop finds the state from before it, and
    replaces its own alerts."""
    spark = ticks.sparkSession
    rows = ticks.where(F.col("ts").isNotNull() & F.col("id").isNotNull())
    rows = rows.select("series", F.struct("ts", "id", "buy", "sell").alias("tick"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        stored = read_parquet_or_empty(spark, state_path, LATEST_SCHEMA)
        before = stored.where(F.col("slot") == F.lit((batch_id + 1) % 2)) if batch_id else stored.limit(0)
        alerts, after = alerts_of_batch(batch, materialize(before.drop("slot")))
        overwrite_partitions(alerts.withColumn("batch", F.lit(batch_id)), out_path, ["batch"], ["series", "tick_id"])
        overwrite_partitions(after.withColumn("slot", F.lit(batch_id % 2)), state_path, ["slot"], ["series"])

    return _start(rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------
# Feed outages

OUTAGE_SCHEMA = "feed string, silent_from timestamp, silent_until timestamp, batch long"
# The last fresh landing of each feed and, without a feed, the latest landing of all.
LANDED_SCHEMA = "feed string, landed_at timestamp, digest string, slot int"


def fresh_landings(batch: DataFrame, before: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(feed, landed_at, file_name, payload, digest)`` of the landings whose quotes differ from
    those that the feed delivered before, with its last fresh one from ``before``.

    Landings without quotes are skipped.  An unchanged payload equals the last fresh one, so
    each landing needs to know only the one before it."""
    landed = batch.withColumn("feed", feed_of(F.col("file_name")))
    landed = landed.where(F.col("feed").isNotNull() & (payload_status(F.col("payload")) == STATUS_OK))
    landed = landed.select("feed", "landed_at", "file_name", "payload", F.md5("payload").alias("digest"))
    known = before.where(F.col("feed").isNotNull()).select("feed", "landed_at", F.lit("").alias("file_name"), F.lit("").alias("payload"), "digest")
    order = ["landed_at", "file_name", "payload"]
    rows = cluster(time_buckets(known.unionByName(landed), ["feed"], "landed_at", bucket_rows, "_b"), ["feed"], "_b")
    previous = F.lag("digest").over(Window.partitionBy("feed", "_b").orderBy(*order))
    rows = with_context(rows, ["feed"], "_b", order, 1).withColumn("_previous", previous)
    return rows.where(~F.col(CONTEXT) & ~F.col("digest").eqNullSafe(F.col("_previous"))).drop(CONTEXT, "_b", "_previous")


def outages_of_batch(batch: DataFrame, before: DataFrame, silence_hours: int = 2) -> tuple[DataFrame, DataFrame]:
    """The outages that begin or end with a batch of landings, and the state after it.

    A feed is out once more than ``silence_hours`` pass after a fresh landing.  Such a span never
    fits into one period of that length, so the first and last fresh landing of each period
    are all that has to be put in order."""
    silence = F.lit(silence_hours * 3_600_000_000)
    at = F.unix_micros("landed_at")
    earlier = before.where(F.col("feed").isNull()).agg(F.max(at)).first()[0]
    latest = max((t for t in (earlier, batch.agg(F.max(at)).first()[0]) if t is not None), default=None)
    fresh = materialize(fresh_landings(batch, before))

    periods = fresh.groupBy("feed", F.floor(at / silence).alias("period")).agg(F.min("landed_at").alias("silent_until"), F.max("landed_at").alias("last"))
    spans = periods.select("feed", F.lag("last").over(Window.partitionBy("feed").orderBy("period")).alias("silent_from"), "silent_until")
    ended = spans.where(F.unix_micros("silent_until") - F.unix_micros("silent_from") > silence)

    last = F.max(F.struct("landed_at", "file_name", "payload", "digest")).alias("last")
    feeds = fresh.groupBy("feed").agg(last).select("feed", "last.landed_at", "last.digest")
    reported = before.where(F.lit(earlier).cast("long") - at > silence).select("feed", "landed_at")
    lasting = feeds.where(F.lit(latest).cast("long") - at > silence).join(reported, ["feed", "landed_at"], "left_anti")
    outages = ended.unionByName(lasting.select("feed", F.col("landed_at").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_until")))
    clock = batch.sparkSession.range(1).select(F.lit(None).cast("string").alias("feed"), F.timestamp_micros(F.lit(latest).cast("long")).alias("landed_at"), F.lit(None).cast("string").alias("digest"))
    return outages, feeds.unionByName(clock)


def feed_outages(snapshots: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None, silence_hours: int = 2):
    """Report feeds that stop delivering fresh quotes, from a stream of landed snapshots in
    order of ``landed_at``.

    An outage is written to ``out_path`` without an end as soon as any later landing shows it,
    and again with its end once the feed delivers; ``reported_outages`` puts both together.
    State is kept as in ``change_alerts``, so a batch that is repeated after a stop replaces its
    own reports."""
    spark = snapshots.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.where(F.col("landed_at").isNotNull()))
        stored = read_parquet_or_empty(spark, state_path, LANDED_SCHEMA)
        before = stored.where(F.col("slot") == F.lit((batch_id + 1) % 2)) if batch_id else stored.limit(0)
        outages, after = outages_of_batch(batch, materialize(before.drop("slot")), silence_hours)
        overwrite_partitions(outages.withColumn("batch", F.lit(batch_id)), out_path, ["batch"], ["feed", "silent_from"])
        overwrite_partitions(after.withColumn("slot", F.lit(batch_id % 2)), state_path, ["slot"], ["feed"])

    return _start(snapshots.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


def reported_outages(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per outage that ``feed_outages`` wrote; ``silent_until`` is null while it lasts."""
    reports = read_parquet_or_empty(spark, out_path, OUTAGE_SCHEMA)
    return reports.groupBy("feed", "silent_from").agg(F.max("silent_until").alias("silent_until"))
