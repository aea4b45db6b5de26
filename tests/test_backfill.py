"""Backfilling ticks from snapshots, and upserts into a metrics table with ids."""

import datetime as dt

from helpers import by_key, ticks
from aurix.plans.legacy import upsert_metrics_table

NOW = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def test_metrics_upsert_keeps_ids(spark, scratch):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    columns = "table_name string, date date, mean_price double, median_price double, price_change_avg double, price_volatility_avg double"
    target = spark.createDataFrame([(5, "A", day, 1.0, 1.0, 1.0, 1.0, NOW), (9, "A", other, 2.0, 2.0, 2.0, 2.0, NOW)], f"id long, {columns}, created_at timestamp")
    updates = spark.createDataFrame([("A", day, 3.0, None, 3.0, 3.0), ("a", day, 4.0, 4.0, 4.0, 4.0)], columns).drop("price_change_avg")
    later = NOW + dt.timedelta(days=1)
    once = upsert_metrics_table(target, updates, f"{scratch}/metrics-1", later)
    rows = by_key(once, "table_name", "date")
    assert {k: (r["id"], r["mean_price"], r["median_price"], r["price_change_avg"]) for k, r in rows.items()} == {
        ("A", day): (5, 3.0, None, 0.0),
        ("A", other): (9, 2.0, 2.0, 2.0),
        ("a", day): (10, 4.0, 4.0, 0.0),
    }
    assert rows["A", day]["created_at"] < rows["a", day]["created_at"]
    again = upsert_metrics_table(once, updates, f"{scratch}/metrics-2", later + dt.timedelta(days=1))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
