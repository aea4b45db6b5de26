"""Price moves against a level that follows the price in steps.

A series' level stays until the price has moved from it by a given percentage; that tick
raises an alert and sets the new level.  So each alert depends on the one before it.  A busy
series is still worked on in parallel: every time bucket first finds out, for any level it may
receive, which level it leaves; following these answers from bucket to bucket gives each its
starting level, and then all buckets list their alerts at once.
"""

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.operators.ordered import cluster, time_buckets
from aurix.storage import materialize

_ALERTS = "series string, tick_id long, ts long, sell double, level double"


def has_moved(sell, level: float, percent: float):
    """Whether ``sell`` differs from ``level`` by at least ``percent`` of it."""
    return 100 * abs(sell - level) >= percent * level


def levels_left(sells: list, percent: float) -> list[tuple[int, float, float]]:
    """``(place, sell, left)`` of each tick that can raise a bucket's first alert, and the
    level that the bucket leaves if it does.

    These are the new highs and lows of the bucket, as any other price was reached before.
    Going backwards, two stacks hold the highs and lows seen from the current tick, the nearest
    on top, so the next alert after each tick is found by bisection."""
    stacks = {1: [], -1: []}
    left = list(sells)
    for i in reversed(range(len(sells))):
        level = sells[i]
        alerts = []
        for sign, stack in stacks.items():
            n = bisect_left(stack, True, key=lambda j, sign=sign, level=level: 100 * (sign * (sells[j] - level)) < percent * level)
            alerts += stack[n - 1 : n] if n else []
        if alerts:
            left[i] = left[min(alerts)]
        for sign, stack in stacks.items():
            while stack and sign * sells[stack[-1]] <= sign * level:
                stack.pop()
            stack.append(i)
    return [(i, sells[i], left[i]) for i in sorted({*stacks[1], *stacks[-1]})]


def significant_moves(ticks: DataFrame, percent: float = 1.0, bucket_rows: int = 2_000_000) -> DataFrame:
    """``(series, tick_id, tick_ts, sell, level, change_pct)`` for every tick that lies at least
    ``percent`` away from its series' level.

    The level is the sell of the series' previous alert or, before any, of its first tick.
    Ticks count in order of ``(ts, id)``; those without a time or a finite price above 0 are
    skipped."""
    usable = ticks.where(F.col("ts").isNotNull() & (F.col("sell") > 0) & (F.col("sell") < float("inf")))
    rows = usable.select("series", "ts", F.col("id").alias("tick_id"), "sell")
    rows = time_buckets(rows, ["series"], "ts", bucket_rows, "bucket").withColumns({"ts": F.unix_micros("ts"), "is_level": F.lit(False)})
    # Written once, as the three steps below would each read and shuffle the ticks again.
    rows = materialize(cluster(rows, ["series"], "bucket"))

    def summarise(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["ts", "tick_id"])
        out = pd.DataFrame(levels_left(part["sell"].tolist(), percent), columns=["place", "sell", "left"])
        return out.assign(series=part["series"].iloc[0], bucket=part["bucket"].iloc[0])[["series", "bucket", "place", "sell", "left"]]

    def follow(part: pd.DataFrame) -> pd.DataFrame:
        level, out = None, []
        for bucket, first in part.sort_values(["bucket", "place"]).groupby("bucket"):
            if level is not None:
                out.append((part["series"].iloc[0], bucket, level))
            reached = first["place"] == 0 if level is None else has_moved(first["sell"], level, percent)
            if reached.any():
                level = first["left"][reached].iloc[0]
        return pd.DataFrame(out, columns=["series", "bucket", "sell"])

    def alert(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["is_level", "ts", "tick_id"], ascending=[False, True, True])
        level, out = part["sell"].iloc[0], []
        for tick_id, ts, sell in zip(part["tick_id"].tolist(), part["ts"].tolist(), part["sell"].tolist()):
            if has_moved(sell, level, percent):
                out.append((part["series"].iloc[0], tick_id, ts, sell, level))
                level = sell
        return pd.DataFrame(out, columns=["series", "tick_id", "ts", "sell", "level"])

    cut = rows.groupBy("series").agg(F.min("bucket").alias("first"), F.max("bucket").alias("last")).where("first < last")
    answers = rows.join(cut.select("series"), "series", "left_semi").groupBy("series", "bucket")
    answers = answers.applyInPandas(summarise, "series string, bucket long, place long, sell double, left double")
    levels = answers.groupBy("series").applyInPandas(follow, "series string, bucket long, sell double")
    levels = levels.withColumns({"ts": F.lit(0).cast("long"), "tick_id": F.lit(0).cast("long"), "is_level": F.lit(True)})
    found = rows.unionByName(levels).groupBy("series", "bucket").applyInPandas(alert, _ALERTS)
    change = F.lit(100.0) * (F.col("sell") - F.col("level")) / F.col("level")
    return found.select("series", "tick_id", F.timestamp_micros("ts").alias("tick_ts"), "sell", "level", change.alias("change_pct"))
