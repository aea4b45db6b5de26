"""The hourly chain on lasting tables: load new ticks, revise the daily mart, send alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.operators.marts import MART_TABLE_COLUMNS, changed_rows
from aurix.plans.alerts import candidates, deliver, outbox_table
from aurix.plans.loading import load_ticks, tick_table
from aurix.plans.marts import RUN_TIME, refresh_mart
from aurix.sinks.tables import Table
from aurix.sinks.writers import append_parquet, write_mart
from aurix.sources.files import path_exists
from aurix.sources.tables import read_table, with_tick_time
from aurix.storage import materialize, new_run_dir
from aurix.streaming.jobs import OBSERVED_SCHEMA, observe_days, touched_days, upsert_days


class DailyMart:
    """A daily mart at ``path`` that follows a tick table.

    Beside it lie the days on which each series has ticks, and up to which tick id the mart
    counts.  Both are written after the mart, so a run that stops in between is made up for
    by the next one."""

    def __init__(self, ticks: Table, path: str):
        self.spark, self.ticks, self.path = ticks.spark, ticks, path

    def _note(self, ticks: DataFrame, through: int) -> None:
        observe_days(ticks, f"{self.path}-observed")
        append_parquet(self.spark.createDataFrame([(through,)], "id long"), f"{self.path}-through")

    def create(self, first: DataFrame) -> None:
        """Build the mart from all ticks, keeping the ids of ``first``, unless it exists."""
        if not path_exists(self.spark, f"{self.path}-through"):
            ticks, through = with_tick_time(self.ticks.read()), self.ticks.next_id() - 1
            write_mart(refresh_mart(first, ticks), self.path)
            self._note(ticks, through)

    def revise(self) -> DataFrame:
        """Bring the mart up to date with ticks that it doesn't count yet, and return the rows
        that they changed."""
        through = self.spark.read.parquet(f"{self.path}-through").agg(F.max("id")).first()[0]
        mart = self.spark.read.parquet(self.path).select(*MART_TABLE_COLUMNS)
        new = materialize(self.ticks.read().where(F.col("id") > through).select("id", "series", "stamp", "sell", "date"))
        if new.isEmpty():
            return changed_rows(mart.limit(0), mart.limit(0))
        observed = self.spark.read.schema(OBSERVED_SCHEMA).parquet(f"{self.path}-observed").distinct()
        updates = materialize(touched_days(new, self.ticks.read(), observed, mart))
        changed = materialize(changed_rows(mart.join(observed, ["series", "date"], "left_semi"), updates))
        upsert_days(mart, updates, self.path, RUN_TIME)
        self._note(new, new.agg(F.max("id")).first()[0])
        return changed


def hourly_cycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load new ticks of the raw file, revise the daily mart, and alert on changes, on the tables
    ``ticks``, ``tick_marts`` and ``outbox`` in the folder ``root`` (a new one by default).  Tables
    that don't exist yet start with the rows of the data folder.

    Returns what happened to each series.  A second run finds nothing to do, and a run after
    one that stopped completes it."""
    root = root or new_run_dir(spark, "hourly_cycle")
    table = tick_table(spark, f"{root}/ticks", read_table(spark, data_dir, "price_ticks"))
    outbox = outbox_table(spark, f"{root}/outbox", read_table(spark, data_dir, "sent_alerts"))
    mart = DailyMart(table, f"{root}/tick_marts")
    mart.create(read_table(spark, data_dir, "tick_marts"))

    loaded = load_ticks(read_table(spark, data_dir, "raw_ticks"), table, f"{root}/rejects")
    revised = mart.revise()
    ticks = with_tick_time(table.read())
    made = deliver(materialize(candidates(ticks, read_table(spark, data_dir, "alert_recipients"))), outbox)

    newest = ticks.groupBy("series").agg(F.max(F.struct("ts", "id", "sell")).alias("t"))
    out = newest.select("series", F.col("t.ts").alias("newest_ts"), F.col("t.sell").alias("newest_sell"))
    for name, rows in {"n_loaded": loaded, "n_revised_days": revised, "n_alerts": made}.items():
        out = out.join(rows.groupBy("series").agg(F.count("*").alias(name)), "series", "left").fillna(0, [name])
    return out.select("series", "n_loaded", "n_revised_days", "newest_ts", "newest_sell", "n_alerts")
