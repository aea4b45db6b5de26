"""Alert jobs: latest ticks, change detection, messages, fan-out and outbox."""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from aurix.functions.stamps import ALERT_FORMAT, LOCAL_ZONE, format_local
from aurix.operators import alerts as ops
from aurix.operators import sequences
from aurix.operators.ids import next_id, sequential_ids
from aurix.sinks.tables import Table
from aurix.sinks.writers import overwrite_partitions
from aurix.sources.files import path_exists
from aurix.sources.tables import read_table, stored_ticks
from aurix.storage import materialize, new_run_dir

# Delivery time stamped on outbox rows a run appends.
RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

OUTBOX_COLUMNS = ["delivery_id", "series", "tick_id", "tick_ts", "recipient", "sent_at", "message"]
OUTBOX_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("series", StringType()),
        StructField("tick_id", LongType()),
        StructField("tick_ts", TimestampType()),
        StructField("recipient", StringType()),
        StructField("sent_at", TimestampType()),
        StructField("message", StringType()),
    ]
)

TICK_COLUMNS = ["id", "series", "buy", "sell", "stamp"]


def latest_n_by_time(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The two newest stored ticks of every series by stamp, ties broken by the greater id, with their rank."""
    return ops.latest_n(stored_ticks(spark, data_dir), n).select(*TICK_COLUMNS, F.col("rank").cast("int"))


LATEST_N_BY_TIME_SQL = """
SELECT id, series, buy, sell, stamp, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY stamp DESC, id DESC) AS INTEGER) AS rank
  FROM price_ticks) WHERE rank <= 2
"""


def latest_n_by_arrival(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The two most recently inserted ticks of every series by id, with their rank."""
    return ops.latest_n(stored_ticks(spark, data_dir), n, by_arrival=True).select(
        *TICK_COLUMNS, F.col("rank").cast("int")
    )


LATEST_N_BY_ARRIVAL_SQL = """
SELECT id, series, buy, sell, stamp, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY id DESC) AS INTEGER) AS rank
  FROM price_ticks) WHERE rank <= 2
"""


def latest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' newest tick paired with the one before it, where all four prices are present."""
    return ops.latest_pair(stored_ticks(spark, data_dir))


# The latest pair of every series with all four prices, as DuckDB SQL.
LATEST_PAIR_SQL = """
WITH r AS (
  SELECT id, series, buy, sell, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts,
         row_number() OVER (PARTITION BY series ORDER BY stamp DESC, id DESC) AS rk
  FROM price_ticks
), pair AS (
  SELECT c.series, c.id AS cur_id, c.ts AS cur_ts, c.buy AS cur_buy, c.sell AS cur_sell,
         p.id AS prev_id, p.ts AS prev_ts, p.buy AS prev_buy, p.sell AS prev_sell
  FROM r c JOIN r p ON c.series = p.series AND c.rk = 1 AND p.rk = 2
  WHERE c.buy IS NOT NULL AND c.sell IS NOT NULL AND p.buy IS NOT NULL AND p.sell IS NOT NULL
)
SELECT * FROM pair
"""

DETECT_PRICE_CHANGE_SQL = LATEST_PAIR_SQL.replace(
    "SELECT * FROM pair",
    """SELECT series, cur_id, prev_id, cur_buy - prev_buy AS diff_buy, cur_sell - prev_sell AS diff_sell,
       CASE WHEN cur_buy - prev_buy > 0 THEN 'up' ELSE 'down' END AS buy_direction,
       CASE WHEN cur_sell - prev_sell > 0 THEN 'up' ELSE 'down' END AS sell_direction
FROM pair WHERE cur_sell <> prev_sell OR cur_buy <> prev_buy""",
)

ALERT_FANOUT_SQL = LATEST_PAIR_SQL.replace(
    "SELECT * FROM pair",
    """SELECT p.series, p.cur_id, r.recipient, r.channel
FROM pair p, alert_recipients r
WHERE (p.cur_sell <> p.prev_sell OR p.cur_buy <> p.prev_buy) AND r.enabled""",
)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pairs whose buy or sell differs, with signed deltas and up/down markers (all columns)."""
    return ops.detect_price_change(ops.latest_pair(stored_ticks(spark, data_dir)))


def detect_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pairs whose buy or sell differs exactly, with signed deltas and up/down markers."""
    return changes(spark, data_dir).select(
        "series", "cur_id", "prev_id", "diff_buy", "diff_sell", "buy_direction", "sell_direction"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multi-line alert text of every detected change, with the Bangkok display time."""
    return ops.with_message(changes(spark, data_dir)).select("series", "cur_id", "local_time", "message")


ALERT_TEMPLATE = """{label} {time}
ขายออก {prev_sell} > {sell} {currency} {sell_mark} {sell_diff}
รับซื้อ {prev_buy} > {buy} {currency} {buy_mark} {buy_diff}"""
SERIES_LABELS = {"AU965-BAR": "ทองคำแท่ง"}
CURRENCY = "บาท"
MARKS = {"up": "🟢📈⬆️", "down": "🔴📉⬇️", "flat": "="}


def localized_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every detected change in Thai."""
    message = ops.localized_message(ALERT_TEMPLATE, SERIES_LABELS, CURRENCY, **MARKS)
    return changes(spark, data_dir).select("series", "cur_id", message.alias("message"))


def alert_fanout(spark: SparkSession, data_dir: str, require_all: bool = False) -> DataFrame:
    """Every detected change paired with every enabled recipient; with
    ``require_all``, nothing unless every recipient is enabled."""
    recipients = ops.enabled_recipients(read_table(spark, data_dir, "alert_recipients"), require_all)
    return ops.fan_out(changes(spark, data_dir), recipients).select("series", "cur_id", "recipient", "channel")


def outbox_table(spark: SparkSession, path: str, first: DataFrame | None = None) -> Table:
    """The alert outbox at ``path``.  If there is none and ``first`` is given, it is created with
    these deliveries."""
    outbox = Table(spark, path, OUTBOX_SCHEMA, id_col="delivery_id")
    if first is not None and not outbox.exists():
        outbox.append(first)
    return outbox


def deliver(candidates: DataFrame, outbox: Table, delivered: DataFrame | None = None, now=RUN_TIME) -> DataFrame:
    """Append to ``outbox`` one delivery per candidate ``(series, cur_id, cur_ts, recipient,
    message)`` not already there, or in ``delivered``.  Returns the appended rows.
    Delivery ids continue above every existing id; appending twice equals once."""
    done, start = outbox.read(), outbox.next_id()
    if delivered is not None:
        done, start = done.unionByName(delivered.select(*OUTBOX_COLUMNS)), max(start, next_id(delivered, "delivery_id"))
    rows = sequential_ids(ops.undelivered(candidates, done), [], start, "delivery_id")
    out = rows.select(
        "delivery_id",
        "series",
        F.col("cur_id").alias("tick_id"),
        F.col("cur_ts").alias("tick_ts"),
        "recipient",
        F.lit(now).alias("sent_at"),
        "message",
    )
    outbox.append(out)
    return out


def candidates(ticks: DataFrame, recipients: DataFrame) -> DataFrame:
    """The latest change of each series with its text, for each enabled recipient."""
    changed = ops.detect_price_change(ops.latest_pair(ticks))
    return ops.fan_out(ops.with_message(changed), ops.enabled_recipients(recipients))


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinned once: at most one row per series and recipient, reused by the dedup, the
    append and the result."""
    return materialize(candidates(stored_ticks(spark, data_dir), read_table(spark, data_dir, "alert_recipients")))


def _outbox(spark: SparkSession, data_dir: str, job: str, out_root: str | None, path: str | None) -> tuple[Table, DataFrame | None]:
    """Where a job delivers, and the deliveries that lie elsewhere.  That is the outbox at
    ``path``, at first with those already made, or else a new one."""
    sent = read_table(spark, data_dir, "sent_alerts")
    if path is not None:
        return outbox_table(spark, path, sent), None
    return outbox_table(spark, new_run_dir(spark, job, out_root) + "/outbox"), sent


def alert_outbox(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """The outbox at the path ``table`` after appending new deliveries: existing deliveries
    unchanged plus one row per (change, enabled recipient) not delivered before.  Without a path,
    new deliveries go to an outbox of their own."""
    outbox, sent = _outbox(spark, data_dir, "alert_outbox", out_root, table)
    deliver(_candidates(spark, data_dir), outbox, sent)
    return outbox.read() if sent is None else sent.select(*OUTBOX_COLUMNS).unionByName(outbox.read())


def price_change_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Per series, newest tick versus the one before; on a change, deliver to each enabled
    recipient not already sent, through the outbox at the path ``table`` or a new one.
    Returns the deliveries made."""
    cands = _candidates(spark, data_dir)
    outbox, sent = _outbox(spark, data_dir, "price_change_alerts", out_root, table)
    made = deliver(cands, outbox, sent)
    keys = made.select("series", F.col("tick_id").alias("cur_id"), "recipient")
    return cands.join(keys, ["series", "cur_id", "recipient"], "left_semi").select(
        "series",
        F.col("cur_id").alias("tick_id"),
        F.col("cur_ts").alias("tick_ts"),
        F.col("prev_id").alias("prev_tick_id"),
        F.col("cur_buy").alias("buy"),
        F.col("cur_sell").alias("sell"),
        "prev_buy",
        "prev_sell",
        "diff_buy",
        "diff_sell",
        "buy_direction",
        "sell_direction",
        "local_time",
        "recipient",
        "message",
    )


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest tick of every series (ties by greater id) with Bangkok display time.
    A ``max(struct)`` aggregate: one row per series per partition is shuffled."""
    t = stored_ticks(spark, data_dir)
    best = t.groupBy("series").agg(F.max(F.struct("ts", "id", "buy", "sell")).alias("b"))
    return best.select(
        "series",
        F.col("b.id").alias("id"),
        F.col("b.ts").alias("ts"),
        F.col("b.buy").alias("buy"),
        F.col("b.sell").alias("sell"),
        format_local(F.col("b.ts"), ALERT_FORMAT, LOCAL_ZONE).alias("local_time"),
    )


LATEST_PRICE_BOARD_SQL = """
WITH r AS (
  SELECT id, series, buy, sell, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts,
         row_number() OVER (PARTITION BY series ORDER BY stamp DESC, id DESC) AS rk
  FROM price_ticks
)
SELECT series, id, ts, buy, sell, strftime(timezone('Asia/Bangkok', ts), '%d/%m/%Y %H:%M') AS local_time
FROM r WHERE rk = 1
"""


def all_consecutive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consecutive pair of ticks within a series, in stamp order, whose prices changed."""
    return sequences.all_consecutive_changes(stored_ticks(spark, data_dir))


ALL_CONSECUTIVE_CHANGES_SQL = """
WITH p AS (
  SELECT series, id AS tick_id, lag(id) OVER w AS prev_tick_id,
         CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS tick_ts,
         buy, sell, lag(buy) OVER w AS pb, lag(sell) OVER w AS ps
  FROM price_ticks WINDOW w AS (PARTITION BY series ORDER BY stamp, id)
)
SELECT series, tick_id, prev_tick_id, tick_ts, buy - pb AS diff_buy, sell - ps AS diff_sell
FROM p WHERE prev_tick_id IS NOT NULL AND buy IS NOT NULL AND sell IS NOT NULL
  AND pb IS NOT NULL AND ps IS NOT NULL AND (buy <> pb OR sell <> ps)
"""


def change_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and UTC day, consecutive tick pairs counted by kind of change."""
    return sequences.change_kind_counts(stored_ticks(spark, data_dir))


CHANGE_KIND_COUNTS_SQL = """
WITH p AS (
  SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, id,
         buy, sell, lag(id) OVER w AS pid, lag(buy) OVER w AS pb, lag(sell) OVER w AS ps
  FROM price_ticks WINDOW w AS (PARTITION BY series ORDER BY stamp, id)
), q AS (
  SELECT *, (buy IS NULL OR sell IS NULL OR pb IS NULL OR ps IS NULL) AS nul FROM p WHERE pid IS NOT NULL
)
SELECT series, date,
  count(*) FILTER (WHERE NOT nul AND buy <> pb AND sell <> ps) AS n_both,
  count(*) FILTER (WHERE NOT nul AND buy = pb AND sell <> ps) AS n_sell_only,
  count(*) FILTER (WHERE NOT nul AND buy <> pb AND sell = ps) AS n_buy_only,
  count(*) FILTER (WHERE NOT nul AND buy = pb AND sell = ps) AS n_unchanged,
  count(*) FILTER (WHERE nul) AS n_null
FROM q GROUP BY ALL
"""


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts delivered more than once to the same recipient for the same tick."""
    sent = read_table(spark, data_dir, "sent_alerts")
    g = sent.groupBy("series", "tick_id", "recipient").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )
    return g.where(F.col("n_deliveries") > 1)


REPEATED_DELIVERIES_SQL = """
SELECT series, tick_id, recipient, count(*) AS n_deliveries, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM sent_alerts GROUP BY ALL HAVING count(*) > 1
"""


def alert_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and enabled recipient: price changes alerted and missed, alerts without a
    change, and how late alerts came."""
    ticks = stored_ticks(spark, data_dir)
    recipients = ops.enabled_recipients(read_table(spark, data_dir, "alert_recipients"))
    return ops.alert_coverage(sequences.all_consecutive_changes(ticks), ticks.select("series").distinct(), recipients, read_table(spark, data_dir, "sent_alerts"))


ALERT_COVERAGE_AUDIT_SQL = f"""
WITH c AS ({ALL_CONSECUTIVE_CHANGES_SQL}),
d AS (SELECT series, recipient, tick_id, min(sent_at) AS sent_at FROM sent_alerts GROUP BY ALL),
k AS (SELECT s.series, r.recipient FROM (SELECT DISTINCT series FROM price_ticks) s, alert_recipients r WHERE r.enabled),
m AS (SELECT d.*, c.tick_ts, (epoch_us(d.sent_at) - epoch_us(c.tick_ts)) / 1e6 AS delay FROM d LEFT JOIN c USING (series, tick_id)),
n AS (SELECT series, count(*) AS n FROM c GROUP BY series)
SELECT k.series, k.recipient, coalesce(any_value(n.n), 0) AS n_changes, count(m.tick_ts) AS n_alerted,
       coalesce(any_value(n.n), 0) - count(m.tick_ts) AS n_missed, count(m.tick_id) - count(m.tick_ts) AS n_unfounded,
       avg(m.delay) AS mean_delay_seconds, max(m.delay) AS max_delay_seconds
FROM k LEFT JOIN n USING (series) LEFT JOIN m ON m.series = k.series AND m.recipient = k.recipient
GROUP BY k.series, k.recipient
"""


def legacy_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the two most recently inserted ticks; on a change of either
    price, a plain message to every enabled recipient (no send log consulted)."""
    pairs = ops.latest_pair(stored_ticks(spark, data_dir), by_arrival=True)
    changed = pairs.where((F.col("cur_sell") != F.col("prev_sell")) | (F.col("cur_buy") != F.col("prev_buy")))
    recipients = ops.enabled_recipients(read_table(spark, data_dir, "alert_recipients"))
    out = ops.fan_out(ops.with_plain_message(changed), recipients)
    return out.select(
        "series",
        F.col("cur_id").alias("tick_id"),
        F.col("prev_id").alias("prev_tick_id"),
        F.col("cur_buy").alias("buy"),
        F.col("cur_sell").alias("sell"),
        "prev_buy",
        "prev_sell",
        "recipient",
        "message",
    )


DELIVERY_LOG_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("series", StringType()),
        StructField("tick_id", LongType()),
        StructField("recipient", StringType()),
        StructField("channel", StringType()),
        StructField("message", StringType()),
        StructField("run", StringType()),
    ]
)


def deliver_exactly_once(
    spark: SparkSession, outbox: DataFrame, recipients: DataFrame, log_path: str, run_id: str
) -> DataFrame:
    """Hand each outbox alert to its recipient's channel once.

    An alert is keyed by (series, tick_id, recipient); repeated outbox rows of a
    key collapse to the earliest delivery.  Keys already in the delivery log are
    skipped, so a retry or a restart after a failure never sends twice; only
    enabled recipients are served.  A run logs under its own ``run`` partition; a
    retry with the same ``run_id`` keeps what is logged there and only adds to it.
    Returns the rows handed over by this run."""
    first = outbox.groupBy("series", "tick_id", "recipient").agg(
        F.min(F.struct("delivery_id", "message")).alias("f")
    )
    targets = ops.enabled_recipients(recipients)
    due = first.join(targets, "recipient").select(
        F.col("f.delivery_id").alias("delivery_id"), "series", "tick_id", "recipient", "channel", F.col("f.message").alias("message")
    )
    if path_exists(spark, log_path):
        done = spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(log_path)
        due = due.join(done.select("series", "tick_id", "recipient"), ["series", "tick_id", "recipient"], "left_anti")
        due = materialize(due.unionByName(done.where(F.col("run") == F.lit(run_id)).drop("run")))
    overwrite_partitions(due.withColumn("run", F.lit(run_id)), log_path, ["run"])
    return spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(log_path).where(F.col("run") == F.lit(run_id)).drop("run")


def exactly_once_alert_delivery(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Hand every outbox alert to its recipient's channel once, into a fresh delivery log."""
    log = new_run_dir(spark, "exactly_once_alert_delivery", out_root) + "/delivery_log"
    return deliver_exactly_once(
        spark, read_table(spark, data_dir, "sent_alerts"), read_table(spark, data_dir, "alert_recipients"), log, "run-1"
    )
