"""Physical-plan checks: pushdown, pruning, partial top-k, one scan per
windowed job, and no Python in the batch jobs."""

import pytest
from aurix.plans import alerts, legacy, loading, marts


def _final_plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_prunes_columns_and_pushes_the_null_filter(spark, small_dir):
    plan = marts.daily_mart(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<series:string,sell:double,stamp:string>" in plan
    assert "IsNotNull(sell)" in plan


def test_stored_side_of_the_load_is_cut_to_the_batch_range(spark, small_dir):
    plan = loading.new_ticks_only(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(stamp," in plan and "LessThanOrEqual(stamp," in plan


def test_latest_ticks_use_a_partial_group_limit(spark, small_dir):
    plan = alerts.latest_n_by_time(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [alerts.all_consecutive_changes, legacy.pct_change, legacy.rolling_std, legacy.tick_metrics_mart],
    ids=lambda j: j.__name__,
)
def test_windowed_jobs_scan_the_ticks_once(spark, small_dir, job):
    # A final adaptive plan leaves out branches that turned out empty; the static plan shows all.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_mart_revision_reads_each_tick_table_once_or_twice(spark, small_dir, monkeypatch):
    plans, pin = [], marts.materialize

    def pinned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return pin(df)

    monkeypatch.setattr(marts, "materialize", pinned)
    plans.append(_final_plan(marts.late_tick_mart_revision(spark, small_dir)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan parquet" in line]
    assert sorted("gold_type" in line for line in scans) == [False, False, True]


def test_feed_load_parses_payloads_once(spark):
    # A made-up payload for the test; its second quote has no usable price.
    quotes = '[{"GoldType": "A", "Buy": "1,000", "Sell": "1,001.5"}, {"GoldType": "A", "Buy": "x", "Sell": "2"}]'
    snapshots = spark.createDataFrame([("quotes_feed1_20240105101010.json", quotes)], "file_name string, payload string")
    good, bad = legacy.feed_candidates(snapshots.selectExpr("file_name", "timestamp'2024-01-05' AS landed_at", "payload"), "A")
    assert [(r.sell, r.buy) for r in good.collect()] == [(1002, 1000)] and [r.buy_text for r in bad.collect()] == ["x"]
    for part in (good, bad):
        assert "from_json" not in part._jdf.queryExecution().optimizedPlan().toString()
