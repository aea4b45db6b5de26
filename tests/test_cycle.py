"""The hourly chain on lasting tables, with runs that stop between its steps."""

import os
import uuid

import pytest
from oracle import assert_same
from pyspark.sql import functions as F
from aurix.plans import cycle, loading, marts
from aurix.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, small_dir, scratch):
    """The tables of the small folder from November on, for a few series."""
    path = os.path.join(scratch, f"cycle-{uuid.uuid4().hex}")
    some = F.col("series").startswith("AU965")
    read_table(spark, small_dir, "price_ticks").where(some & (F.col("stamp") > "202411")).write.parquet(f"{path}/price_ticks.parquet")
    read_table(spark, small_dir, "tick_marts").where(some).write.parquet(f"{path}/tick_marts.parquet")
    for name in ("raw_ticks", "sent_alerts", "alert_recipients"):
        read_table(spark, small_dir, name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_cycle_counts(spark, folder, scratch):
    found = {r.series: r for r in cycle.hourly_cycle(spark, folder, os.path.join(scratch, f"cycle-{uuid.uuid4().hex}")).collect()}
    loaded = {r.series: r["count"] for r in loading.hourly_new_ticks(spark, folder).groupBy("series").count().collect()}
    revised = {r.series: r["count"] for r in marts.late_tick_mart_revision(spark, folder).groupBy("series").count().collect()}
    assert {s: r.n_loaded for s, r in found.items() if r.n_loaded} == loaded
    assert {s: r.n_revised_days for s, r in found.items() if r.n_revised_days} == revised


def test_publication(spark, odd_dir, scratch):
    path = os.path.join(scratch, f"published-{uuid.uuid4().hex}")
    for version in (1, 2):
        rows = marts.publish_daily_mart(spark, odd_dir, path)
        files = sorted(os.listdir(f"{path}/_versions/{version:08d}"))
        in_order = [tuple(r) for f in files if f.endswith(".parquet") for r in spark.read.parquet(f"{path}/_versions/{version:08d}/{f}").select("series", "line").toLocalIterator()]
        assert in_order == sorted(in_order) and assert_same(rows, odd_dir, marts.PUBLISH_DAILY_MART_SQL) == len(in_order)
    partial = os.path.join(scratch, f"partial-{uuid.uuid4().hex}")
    read_table(spark, odd_dir, "tick_marts").drop("volatility").write.parquet(f"{partial}/tick_marts.parquet")
    assert marts.publish_daily_mart(spark, partial, path).where("volatility is not null").isEmpty()
    read_table(spark, odd_dir, "tick_marts").drop("min_price").write.parquet(f"{partial}/2/tick_marts.parquet")
    with pytest.raises(ValueError):
        marts.publish_daily_mart(spark, f"{partial}/2", path)
    assert len(os.listdir(f"{path}/_versions")) == 3
