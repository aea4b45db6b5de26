"""Backfill: load quotes of landed snapshots whose poll never reached the tick table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.operators import cleaning, loading
from aurix.operators.ids import next_id
from aurix.plans.ingest import raw_tick_rows
from aurix.plans.loading import append_ticks, tick_table
from aurix.plans.marts import RUN_TIME, refresh_mart
from aurix.sinks.writers import append_parquet, write_mart
from aurix.sources.files import path_exists, read_parquet_or_empty
from aurix.sources.tables import read_table, stored_ticks, with_tick_time
from aurix.storage import materialize, new_run_dir
from aurix.streaming.jobs import observe_days, refresh_touched_days


def backfill_ticks(spark: SparkSession, snapshots: DataFrame, stored: DataFrame, mart: DataFrame, root: str) -> DataFrame:
    """Append to the table ``<root>/ticks`` the quotes of stored series whose (series, time)
    is neither in ``stored`` nor there, and bring the daily mart ``<root>/tick_marts`` (at
    first ``mart``) up to date.  Equal quotes are inserted once.  Quotes that fail to parse go
    to ``<root>/rejects`` with file name and reason.  Returns the rows inserted by this run; a
    rerun inserts nothing and changes no mart row."""
    table, marts, quarantine = tick_table(spark, f"{root}/ticks"), f"{root}/tick_marts", f"{root}/rejects"
    columns = ["id", "series", "stamp", "sell"]
    parsed = materialize(cleaning.parse_raw_ticks(cleaning.keep_wanted(raw_tick_rows(snapshots), cleaning.wanted_series(stored))))
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_name", *cleaning.RAW_COLUMNS, "reason")
    append_parquet(materialize(rejects.exceptAll(read_parquet_or_empty(spark, quarantine, rejects.schema))), quarantine)

    quotes = cleaning.accepted(parsed).dropDuplicates(["series", "stamp", "buy", "sell"])
    spans = loading.stamp_spans(quotes)
    known = loading.stored_in_spans(stored, spans).select(*columns).unionByName(loading.stored_in_spans(table.read(), spans).select(*columns))
    start = max(next_id(stored), table.next_id())
    inserted = append_ticks(table, loading.new_ticks_only(quotes, known), start)

    every = with_tick_time(stored.select(*columns).unionByName(table.read().select(*columns)))
    if not path_exists(spark, marts):
        write_mart(refresh_mart(mart, every), marts)
    elif not inserted.isEmpty():
        if not path_exists(spark, f"{root}/observed"):
            observe_days(every, f"{root}/observed")
        new = cleaning.with_date(inserted)
        observe_days(new, f"{root}/observed")
        refresh_touched_days(new, every, f"{root}/observed", marts, RUN_TIME)
    return inserted


def archive_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load snapshot quotes that never reached the tick table, and refresh the daily mart."""
    snapshots, mart = (read_table(spark, data_dir, name) for name in ("quote_snapshots", "tick_marts"))
    root = new_run_dir(spark, "archive_backfill", out_root)
    return backfill_ticks(spark, snapshots, stored_ticks(spark, data_dir), mart, root).select("id", "series", "ts", "stamp", "buy", "sell")
