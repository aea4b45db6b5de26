"""Monitoring jobs against their building blocks and a SQL statement."""


from oracle import assert_same
from pyspark.sql import functions as F

from aurix.plans import ingest, monitoring


def test_series_gap_report_matches_sql(spark, odd_dir):
    assert assert_same(monitoring.series_gap_report(spark, odd_dir), odd_dir, monitoring.SERIES_GAP_REPORT_SQL) > 0


def test_feed_health_agrees_with_parts(spark, odd_dir):
    h = monitoring.feed_health_daily(spark, odd_dir)
    tot = h.agg(*[F.sum(c).alias(c) for c in ["n_landings", "n_invalid", "n_late_landings", "n_replays"]]).first()
    lag = ingest.feed_landing_lag(spark, odd_dir).where(F.col("feed").isNotNull())
    assert tot.n_landings == lag.count()
    assert tot.n_late_landings == lag.where("late").count()
    assert tot.n_replays == ingest.snapshot_replay_detection(spark, odd_dir).count()
    bad = ingest.bad_snapshot_files(spark, odd_dir)
    assert tot.n_invalid == bad.where("reason = 'invalid'").join(
        lag.select("file_name").distinct(), "file_name", "left_semi"
    ).count()
    keys = [(r.feed, r.day) for r in h.select("feed", "day").collect()]
    assert len(keys) == len(set(keys))


def test_series_activity_tiers_match_sql(spark, odd_dir):
    assert assert_same(monitoring.series_activity_tiers(spark, odd_dir), odd_dir, monitoring.SERIES_ACTIVITY_TIERS_SQL) > 0
