"""Monitoring jobs: gaps in series coverage and daily feed health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurix.operators import snapshot_ops
from aurix.sources.snapshots import stamp_text_of, with_snapshot_fields
from aurix.sources.tables import read_table, stored_ticks


def gap_report(ticks: DataFrame) -> DataFrame:
    """Per series, every run of UTC days without a tick between two observed
    days: the days around it and how many days are missing.  Reads only the
    distinct (series, date) pairs, so each per-series window holds one row
    per observed day."""
    days = ticks.select("series", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("series").orderBy("date")
    paired = days.select("series", F.lag("date").over(w).alias("prev_date"), F.col("date").alias("next_date"))
    gaps = paired.where(F.datediff("next_date", "prev_date") > 1)
    return gaps.select(
        "series",
        "prev_date",
        "next_date",
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "prev_date") - 1).alias("missing_days"),
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of UTC days without ticks between observed days, per series."""
    return gap_report(stored_ticks(spark, data_dir))


SERIES_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date FROM price_ticks),
p AS (SELECT series, lag(date) OVER (PARTITION BY series ORDER BY date) AS prev_date, date AS next_date FROM d)
SELECT series, prev_date, next_date, CAST(prev_date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - prev_date - 1 AS INTEGER) AS missing_days
FROM p WHERE next_date - prev_date > 1
"""


def feed_health(snapshots: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed and UTC day of the poll stamp: landings, distinct files, landed
    payloads that are empty (null, blank or []) or invalid, late landings and
    replayed files.  Each measure is one aggregate on (feed, day); they are
    joined on that key."""
    # Status and a digest are computed where the rows lie; the distinct then
    # shuffles small columns, not payload text.
    s = with_snapshot_fields(snapshots.select("file_name", "landed_at", "payload"))
    s = s.select(
        "feed", "stamp_text", "stamp", "file_name", "landed_at", "status", F.sha2(F.col("payload"), 256).alias("_digest")
    ).distinct()
    s = s.withColumn("day", F.to_date(F.col("stamp_text").substr(1, 8), "yyyyMMdd"))
    lag = F.expr("(unix_micros(landed_at) - unix_micros(stamp)) div 1000000")
    base = s.groupBy("feed", "day").agg(
        F.count_distinct("file_name", "landed_at").alias("n_landings"),
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.when(F.col("status").isin("null", "blank", "empty"), F.lit(1))).alias("n_empty"),
        F.count(F.when(F.col("status") == "invalid", F.lit(1))).alias("n_invalid"),
    )
    late = (
        s.select("feed", "day", "file_name", "landed_at", (lag > late_after_seconds).alias("_late"))
        .distinct()
        .groupBy("feed", "day")
        .agg(F.count(F.when(F.col("_late"), F.lit(1))).alias("n_late_landings"))
    )
    replays = snapshot_ops.replayed_snapshots(snapshot_ops.kept_versions(snapshots))
    replays = replays.select(
        "feed", F.to_date(stamp_text_of(F.col("file_name")).substr(1, 8), "yyyyMMdd").alias("day"), "file_name"
    )
    rep = replays.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n_replays"))
    out = base.join(late, ["feed", "day"], "left").join(rep, ["feed", "day"], "left")
    return out.select(
        "feed",
        "day",
        "n_landings",
        "n_files",
        "n_empty",
        "n_invalid",
        F.coalesce("n_late_landings", F.lit(0)).alias("n_late_landings"),
        F.coalesce("n_replays", F.lit(0)).alias("n_replays"),
    ).where(F.col("feed").isNotNull())


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day: landings, files, empty and invalid payloads, late landings and replays."""
    return feed_health(read_table(spark, data_dir, "quote_snapshots"))



# Tier rules: a series with at least this share of all ticks is busy; one with
# fewer ticks than this per active day on average is sparse; others are regular.
BUSY_SHARE = 0.01
SPARSE_PER_DAY = 2.0


def activity_tiers(ticks: DataFrame) -> DataFrame:
    """Per series: ticks, active UTC days, mean and max ticks per active day,
    share of all ticks, and a tier (busy, regular, sparse) used to size loads
    and decide which series need split keys.  Two pre-aggregated passes: per
    (series, day), then per series; the total is summed over the per-series rows
    (one row per series)."""
    per_day = ticks.groupBy("series", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_series = per_day.groupBy("series").agg(
        F.sum("_n").cast("long").alias("n_ticks"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("_n").alias("max_per_day"),
    )
    out = per_series.withColumn("_total", F.sum("n_ticks").over(Window.partitionBy())).select(
        "series",
        "n_ticks",
        "n_days",
        (F.col("n_ticks") / F.col("n_days")).alias("mean_per_day"),
        "max_per_day",
        (F.col("n_ticks") / F.col("_total")).alias("share"),
    )
    tier = (
        F.when(F.col("share") >= F.lit(BUSY_SHARE), F.lit("busy"))
        .when(F.col("mean_per_day") < F.lit(SPARSE_PER_DAY), F.lit("sparse"))
        .otherwise(F.lit("regular"))
    )
    return out.withColumn("tier", tier)


def series_activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: ticks, active days, ticks per day, share of all ticks and an activity tier."""
    return activity_tiers(stored_ticks(spark, data_dir))


SERIES_ACTIVITY_TIERS_SQL = """
WITH d AS (SELECT series, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS date, count(*) AS n FROM price_ticks GROUP BY ALL),
s AS (SELECT series, CAST(sum(n) AS BIGINT) AS n_ticks, count(*) AS n_days, max(n) AS max_per_day FROM d GROUP BY series),
t AS (SELECT count(*) AS total FROM price_ticks)
SELECT series, n_ticks, n_days, n_ticks / n_days AS mean_per_day, max_per_day, n_ticks / total AS share,
       CASE WHEN n_ticks / total >= 0.01 THEN 'busy' WHEN n_ticks / n_days < 2.0 THEN 'sparse' ELSE 'regular' END AS tier
FROM s, t
"""
