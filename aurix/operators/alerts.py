"""Latest ticks, change detection, alert text, recipient fan-out and the outbox.

``latest_n`` ranks ticks per series with ``row_number() <= n``, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: each input
partition forwards at most ``n`` rows per series, so even the busiest series
costs ``n`` rows per partition in the exchange.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurix.functions.changes import alert_text, direction, money, plain_change_text
from aurix.functions.stamps import ALERT_FORMAT, LOCAL_ZONE, format_local

# Recipients are broadcast to every alert; this is the largest recipient
# table accepted for that (checked before broadcasting).
MAX_BROADCAST_RECIPIENTS = 100_000

PAIR_COLUMNS = [
    "series",
    "cur_id",
    "cur_ts",
    "cur_buy",
    "cur_sell",
    "prev_id",
    "prev_ts",
    "prev_buy",
    "prev_sell",
]


def latest_n(ticks: DataFrame, n: int = 2, by_arrival: bool = False) -> DataFrame:
    """Rows ranked 1..n per series: newest by (ts, id), or by id when ``by_arrival``."""
    order = [F.col("id").desc()] if by_arrival else [F.col("ts").desc(), F.col("id").desc()]
    w = Window.partitionBy("series").orderBy(*order)
    return ticks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def pair_latest(ranked: DataFrame) -> DataFrame:
    """One row per series holding its rank-1 (cur) and rank-2 (prev) ticks; prev
    is null for a series with one row."""
    def side(rank):
        return F.max(F.when(F.col("rank") == rank, F.struct("id", "ts", "buy", "sell")))

    g = ranked.groupBy("series").agg(side(1).alias("c"), side(2).alias("p"))
    return g.select(
        "series",
        F.col("c.id").alias("cur_id"),
        F.col("c.ts").alias("cur_ts"),
        F.col("c.buy").alias("cur_buy"),
        F.col("c.sell").alias("cur_sell"),
        F.col("p.id").alias("prev_id"),
        F.col("p.ts").alias("prev_ts"),
        F.col("p.buy").alias("prev_buy"),
        F.col("p.sell").alias("prev_sell"),
    )


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs where cur and prev exist with all four prices present."""
    return pairs.where(
        F.col("prev_id").isNotNull()
        & F.col("cur_buy").isNotNull()
        & F.col("cur_sell").isNotNull()
        & F.col("prev_buy").isNotNull()
        & F.col("prev_sell").isNotNull()
    )


def latest_pair(ticks: DataFrame, by_arrival: bool = False) -> DataFrame:
    return complete_pairs(pair_latest(latest_n(ticks, 2, by_arrival))).select(*PAIR_COLUMNS)


def detect_price_change(pairs: DataFrame) -> DataFrame:
    """Pairs whose sell or buy differs exactly, with signed deltas and markers."""
    changed = pairs.where((F.col("cur_sell") != F.col("prev_sell")) | (F.col("cur_buy") != F.col("prev_buy")))
    return changed.withColumns(
        {
            "diff_buy": F.col("cur_buy") - F.col("prev_buy"),
            "diff_sell": F.col("cur_sell") - F.col("prev_sell"),
        }
    ).withColumns(
        {
            "buy_direction": direction(F.col("diff_buy")),
            "sell_direction": direction(F.col("diff_sell")),
        }
    )


def with_message(changes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``local_time`` (cur_ts in ``zone``) and the multi-line ``message``."""
    local = format_local(F.col("cur_ts"), ALERT_FORMAT, zone)
    out = changes.withColumn("local_time", local)
    return out.withColumn(
        "message",
        alert_text(
            F.col("series"),
            F.col("local_time"),
            F.col("prev_buy"),
            F.col("prev_sell"),
            F.col("cur_buy"),
            F.col("cur_sell"),
            F.col("buy_direction"),
            F.col("diff_buy"),
            F.col("sell_direction"),
            F.col("diff_sell"),
        ),
    )


def with_plain_message(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "message", plain_change_text(F.col("prev_buy"), F.col("prev_sell"), F.col("cur_buy"), F.col("cur_sell"))
    )


def enabled_recipients(recipients: DataFrame, require_all: bool = False) -> DataFrame:
    """Recipients to deliver to: those with ``enabled`` true; with ``require_all``,
    none at all unless every recipient is enabled (null counts as not configured)."""
    if not require_all:
        return recipients.where(F.col("enabled") == F.lit(True)).select("recipient", "channel")
    # The recipient list is a small configuration table, so one window over all
    # of it is cheap.
    all_on = F.min(F.coalesce(F.col("enabled"), F.lit(False)).cast("int")).over(Window.partitionBy())
    gated = recipients.withColumn("_all", all_on == 1)
    return gated.where(F.col("_all") & (F.col("enabled") == F.lit(True))).select("recipient", "channel")


def fan_out(alerts: DataFrame, recipients: DataFrame) -> DataFrame:
    """Every alert paired with every recipient: the delivery list is by
    definition alerts times recipients.  The recipient list is a configuration
    table; when its checked size is within the bound it is broadcast, so the
    alert side is never shuffled; beyond the bound Spark chooses the join."""
    n = recipients.count()
    if n <= MAX_BROADCAST_RECIPIENTS:
        return alerts.crossJoin(F.broadcast(recipients))
    return alerts.crossJoin(recipients)


def undelivered(candidates: DataFrame, delivered: DataFrame) -> DataFrame:
    """Candidates ``(series, cur_id, recipient)`` without a delivery of the same
    series, tick and recipient.  Deliveries are first cut down to the candidate
    keys, so the large delivery log is only scanned and filtered, not shuffled whole."""
    keys = candidates.select("series", F.col("cur_id").alias("tick_id"), "recipient")
    seen = delivered.select("series", "tick_id", "recipient").join(keys, ["series", "tick_id", "recipient"], "left_semi")
    return candidates.join(
        seen.withColumnRenamed("tick_id", "cur_id"), ["series", "cur_id", "recipient"], "left_anti"
    )


def alert_coverage(changes: DataFrame, series: DataFrame, recipients: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per series and recipient: the price changes (``series, tick_id, tick_ts``) that were
    alerted and missed, the alerts without a change, and the delays of alerts in seconds.
    Repeated deliveries of a tick count once, at the earliest time.

    Changes meet deliveries, of which there are few, and never all recipients."""
    first = delivered.groupBy("series", "recipient", "tick_id").agg(F.min("sent_at").alias("sent_at"))
    met = first.join(changes.select("series", "tick_id", "tick_ts"), ["series", "tick_id"], "left")
    founded = F.col("tick_ts").isNotNull()
    delay = (F.unix_micros("sent_at") - F.unix_micros("tick_ts")) / F.lit(1e6)
    sent = met.groupBy("series", "recipient").agg(
        F.count(F.when(founded, F.lit(1))).alias("n_alerted"),
        F.count(F.when(~founded, F.lit(1))).alias("n_unfounded"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
    totals = series.join(changes.groupBy("series").agg(F.count(F.lit(1)).alias("n_changes")), "series", "left")
    rows = fan_out(totals, recipients.select("recipient")).join(sent, ["series", "recipient"], "left")
    rows = rows.fillna(0, ["n_changes", "n_alerted", "n_unfounded"])
    missed = (F.col("n_changes") - F.col("n_alerted")).alias("n_missed")
    return rows.select("series", "recipient", "n_changes", "n_alerted", missed, "n_unfounded", "mean_delay_seconds", "max_delay_seconds")


def localized_message(template: str, labels: dict[str, str], currency: str, up: str, down: str, flat: str | None = None, zone: str = LOCAL_ZONE) -> Column:
    """Alert text of a detected change by ``template``: ``{label}``, ``{time}``, ``{currency}``,
    and for ``buy`` and ``sell`` ``{prev_buy}``, ``{buy}``, ``{buy_diff}`` and ``{buy_mark}``.
    Other text stays as it is.  A series without a label shows its name; without a mark for
    no change, that shows as down."""
    names = [F.lit(text) for pair in labels.items() for text in pair]
    values = {
        "label": F.coalesce(F.try_element_at(F.create_map(*names), F.col("series")), F.col("series")) if names else F.col("series"),
        "time": format_local(F.col("cur_ts"), ALERT_FORMAT, zone),
        "currency": F.lit(currency),
    }
    for side in ("buy", "sell"):
        diff = F.col(f"cur_{side}") - F.col(f"prev_{side}")
        mark = F.when(diff > 0, F.lit(up)).when(diff < 0, F.lit(down)).otherwise(F.lit(down if flat is None else flat))
        values |= {side: money(F.col(f"cur_{side}")), f"prev_{side}": money(F.col(f"prev_{side}")), f"{side}_diff": money(diff), f"{side}_mark": mark}
    parts = re.split("({(?:" + "|".join(values) + ")})", template)
    return F.concat(*(values[part[1:-1]] if i % 2 else F.lit(part) for i, part in enumerate(parts)))
