"""Snapshot jobs: scan, validate, archive, convert to raw ticks, and monitor feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from aurix.functions.prices import parse_price
from aurix.functions.stamps import stamp_to_ts
from aurix.operators import snapshot_ops as ops
from aurix.sinks.writers import append_csv, append_parquet, overwrite_partitions
from aurix.sources.files import path_exists
from aurix.sources.snapshots import STATUS_INVALID, STATUS_OK, STATUS_OTHER, with_snapshot_fields
from aurix.sources.tables import read_table
from aurix.storage import materialize, new_run_dir

ARCHIVE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("feed", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("payload", StringType()),
        StructField("stamp", StringType()),
        StructField("stamp_day", StringType()),
    ]
)


# Snapshot rows with feed, stamp and validity, as DuckDB SQL; the statements below build on it.
SNAPSHOT_FIELDS_SQL = r"""
WITH f AS (
  SELECT file_name, landed_at, payload,
         nullif(regexp_extract(file_name, '^quotes_(.+)_([0-9]{14})\.json$', 1), '') AS feed,
         CAST(strptime(nullif(regexp_extract(file_name, '^quotes_(.+)_([0-9]{14})\.json$', 2), '') || '+0000',
                       '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS stamp,
         payload IS NOT NULL AND regexp_matches(payload, '^\s*\[') AND json_valid(payload)
           AND json_type(payload) = 'ARRAY' AND json_array_length(payload) > 0 AS ok,
         ok OR json_valid(payload) AND json_type(payload) <> 'ARRAY' AS kept
  FROM quote_snapshots
)
"""

JSON_SNAPSHOT_SCAN_SQL = SNAPSHOT_FIELDS_SQL + """
, e AS (SELECT file_name, landed_at, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS position FROM f WHERE ok)
SELECT file_name, landed_at, CAST(position AS INTEGER) AS position,
       json_extract_string(payload, '$[' || position || '].GoldType') AS gold_type,
       json_extract_string(payload, '$[' || position || '].Buy') AS buy_text,
       json_extract_string(payload, '$[' || position || '].Sell') AS sell_text
FROM e
"""

LATEST_SNAPSHOT_SQL = SNAPSHOT_FIELDS_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY stamp DESC, landed_at DESC, payload DESC) AS rk FROM f WHERE kept)
SELECT feed, file_name, stamp, landed_at, payload FROM r WHERE rk = 1
"""

FEED_LANDING_LAG_SQL = SNAPSHOT_FIELDS_SQL + """
, d AS (SELECT DISTINCT file_name, landed_at, feed, stamp FROM f)
SELECT feed, file_name, stamp, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(stamp)) / 1000000.0) AS BIGINT) AS lag_seconds,
       trunc((epoch_us(landed_at) - epoch_us(stamp)) / 1000000.0) > 3600 AS late,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS INTEGER) AS version
FROM d
"""


def json_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed snapshot payload as quote rows, one per array element, with the fields loaders use."""
    return ops.snapshot_quotes(read_table(spark, data_dir, "quote_snapshots"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the non-empty snapshot with the greatest poll stamp (then the
    latest landing, then the greater payload).  A ``max(struct)`` aggregate."""
    s = with_snapshot_fields(read_table(spark, data_dir, "quote_snapshots")).where(F.col("status").isin(STATUS_OK, STATUS_OTHER))
    best = s.groupBy("feed").agg(F.max(F.struct("stamp", "landed_at", "payload", "file_name")).alias("b"))
    return best.select(
        "feed",
        F.col("b.file_name").alias("file_name"),
        F.col("b.stamp").alias("stamp"),
        F.col("b.landed_at").alias("landed_at"),
        F.col("b.payload").alias("payload"),
    )


def archive(spark: SparkSession, snapshots: DataFrame, archive_path: str) -> DataFrame:
    """Archive the kept version of every non-empty snapshot under its poll stamp.

    Nearly every poll has a stamp of its own, so a folder holds the stamps of a day: the
    number of folders and files does not grow with the number of polls.  The folders of
    touched days are rewritten whole (dynamic partition overwrite), so what the archive
    already holds for these days is merged with the new versions, the later version of a
    file winning; files of other stamps stay as they are.  The merge is checkpointed before
    the overwrite, because it reads the partitions it replaces.  Rerunning over the same
    input gives the same archive."""
    new = ops.kept_versions(snapshots).select("file_name", "feed", "landed_at", "payload", F.col("stamp_text").alias("stamp"))
    new = new.withColumn("stamp_day", F.substring("stamp", 1, 8))
    if path_exists(spark, archive_path):
        old = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
        touched = new.select("stamp_day").distinct()
        old = old.join(touched, "stamp_day", "left_semi").select(*new.columns)
        best = new.unionByName(old).groupBy("file_name").agg(F.max(F.struct("landed_at", "payload", "feed", "stamp", "stamp_day")).alias("v"))
        new = materialize(best.select("file_name", "v.*"))
    overwrite_partitions(new, archive_path, ["stamp_day"], ["stamp"])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def archive_snapshots(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Archive the kept version of every non-empty snapshot under its poll stamp and read the archive back."""
    path = new_run_dir(spark, "archive_snapshots", out_root) + "/archive"
    back = archive(spark, read_table(spark, data_dir, "quote_snapshots"), path)
    return back.select("file_name", "feed", stamp_to_ts(F.col("stamp")).alias("stamp"), "landed_at", "payload")


def raw_tick_rows(snapshots: DataFrame) -> DataFrame:
    """Raw text tick rows (gold_type, buy, sell, stamp) from kept snapshot versions."""
    q = ops.version_quotes(ops.kept_versions(snapshots))
    return q.select(
        "file_name",
        "gold_type",
        F.col("buy_text").alias("buy"),
        F.col("sell_text").alias("sell"),
        F.col("stamp_text").alias("stamp"),
    )


def unreadable_files(snapshots: DataFrame) -> DataFrame:
    """Landed files whose payload is not a valid JSON array."""
    s = with_snapshot_fields(snapshots.select("file_name", "landed_at", "payload"))
    return s.where(F.col("status").isin(STATUS_INVALID, STATUS_OTHER)).select("file_name", "landed_at").distinct()


def snapshot_to_raw_ticks(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append raw tick rows of every kept snapshot to the cumulative raw tick CSV
    folder (header; gold_type, buy, sell, stamp) and list unreadable files."""
    snaps = read_table(spark, data_dir, "quote_snapshots")
    run = new_run_dir(spark, "snapshot_to_raw_ticks", out_root)
    rows = materialize(raw_tick_rows(snaps))
    append_csv(rows.select("gold_type", "buy", "sell", "stamp"), f"{run}/raw_csv")
    append_parquet(unreadable_files(snaps), f"{run}/rejected_files")
    return rows


def bad_snapshot_files(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """List invalid snapshot files with a reason and copy them to a quarantine
    folder, apart from the archive."""
    bad = materialize(ops.bad_snapshot_files(read_table(spark, data_dir, "quote_snapshots")))
    append_parquet(bad, new_run_dir(spark, "bad_snapshot_files", out_root) + "/quarantine")
    return bad.select("file_name", "landed_at", "reason", "n_bad_quotes")


def feed_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its poll stamp each snapshot file landed, with a late flag and a version number."""
    return ops.landing_lag(read_table(spark, data_dir, "quote_snapshots"))


def snapshot_replay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files whose payload repeats the previous file of the same feed."""
    return ops.replayed_snapshots(ops.kept_versions(read_table(spark, data_dir, "quote_snapshots")))


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price a feed ever stated for a poll, with the time it held."""
    return ops.quote_revisions(read_table(spark, data_dir, "quote_snapshots"))


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of each feed's quotes over time, to notice a changed format."""
    return ops.quote_formats(ops.kept_versions(read_table(spark, data_dir, "quote_snapshots")))


def snapshot_ticks(snapshots: DataFrame, wanted: DataFrame) -> DataFrame:
    """Clean ticks of wanted series from snapshots: one per quote element of every
    distinct (file_name, payload) version whose GoldType is wanted and whose
    prices parse; ts is the file's poll stamp."""
    versions = snapshots.select("file_name", "payload").distinct()
    rows = ops.quote_fields(ops.quote_rows(versions.withColumn("landed_at", F.lit(None).cast("timestamp"))))
    parsed = rows.select(
        F.col("gold_type").alias("series"),
        F.col("stamp").alias("ts"),
        parse_price(F.col("buy_text")).alias("buy"),
        parse_price(F.col("sell_text")).alias("sell"),
        "file_name",
    ).where(F.col("buy").isNotNull() & F.col("sell").isNotNull() & F.col("ts").isNotNull())
    return parsed.join(wanted.select(F.col("series")), "series", "left_semi")


def union_tick_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks from snapshots, raw text and board pages in one labelled set,
    duplicates kept."""
    from aurix.operators.cleaning import wanted_series
    from aurix.operators.sets import union_labelled
    from aurix.plans.legacy import BOARD_SERIES, page_prices
    from aurix.plans.loading import wanted_clean_ticks

    wanted = wanted_series(read_table(spark, data_dir, "price_ticks"))
    cols = ["series", "ts", "buy", "sell"]
    snap = snapshot_ticks(read_table(spark, data_dir, "quote_snapshots"), wanted).select(*cols)
    raw = wanted_clean_ticks(spark, data_dir).select(*cols)
    page = page_prices(read_table(spark, data_dir, "price_pages")).select(
        F.lit(BOARD_SERIES).alias("series"),
        F.date_trunc("second", F.col("fetched_at")).alias("ts"),
        F.col("buy").cast("double").alias("buy"),
        F.col("sell").cast("double").alias("sell"),
    )
    return union_labelled({"snapshot": snap, "raw": raw, "page": page})
