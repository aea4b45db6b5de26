"""Cleaning and loading jobs over the raw tick file and the stored tick table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from aurix.functions.prices import parse_price, price_default_int, price_trunc_int, strip_space
from aurix.operators import cleaning, loading
from aurix.operators.ids import next_id, sequential_ids
from aurix.sinks.tables import Table
from aurix.sinks.writers import append_parquet
from aurix.sources.files import read_parquet_or_empty
from aurix.sources.tables import read_table, stored_ticks
from aurix.storage import materialize, new_run_dir

LOADED_COLUMNS = ["id", "series", "ts", "stamp", "buy", "sell", "day", "month", "year", "hour", "minute", "second"]

# A stored tick as the tick table holds it, partitioned by the UTC date of its stamp.
TICK_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("series", StringType()),
        StructField("buy", DoubleType()),
        StructField("sell", DoubleType()),
        StructField("stamp", StringType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("second", IntegerType()),
        StructField("date", DateType()),
    ]
)

# Tie-break columns that make the id order total.
ID_ORDER = ["ts", "series", "sell", "buy"]


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text ticks parsed into typed clean ticks with UTC calendar parts, for all series."""
    return cleaning.clean_ticks(read_table(spark, data_dir, "raw_ticks"))


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick rows that fail to parse, with their raw text and the first failing field."""
    return cleaning.reject_bad_rows(read_table(spark, data_dir, "raw_ticks"))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sell text parsed as a plain decimal, a truncated integer and a default-to-zero rounded integer."""
    raw = read_table(spark, data_dir, "raw_ticks")
    t = F.col("sell")
    return raw.select(
        t.alias("sell_text"),
        parse_price(t).alias("price"),
        price_trunc_int(t).alias("price_trunc"),
        price_default_int(t).alias("price_default"),
    )


PARSE_PRICES_SQL = r"""
WITH t AS (
  SELECT sell AS sell_text, replace(regexp_replace(sell, '^\s+|\s+$', '', 'g'), ',', '') AS c FROM raw_ticks
), p AS (
  SELECT sell_text, CASE WHEN regexp_full_match(c, '[0-9]+(\.[0-9]+)?') THEN CAST(c AS DOUBLE) END AS price FROM t
)
SELECT sell_text, price, CAST(trunc(price) AS INTEGER) AS price_trunc,
       CASE WHEN sell_text IS NULL THEN 0 ELSE CAST(round(price) AS INTEGER) END AS price_default
FROM p
"""


# Raw ticks with the parsed fields, as DuckDB SQL; the statements below build on it.
RAW_PARSED_SQL = r"""
WITH p AS (
  SELECT gold_type, buy, sell, stamp,
         replace(replace(replace(stamp, '-', ''), ' ', ''), ':', '') AS n,
         replace(regexp_replace(buy, '^\s+|\s+$', '', 'g'), ',', '') AS b,
         replace(regexp_replace(sell, '^\s+|\s+$', '', 'g'), ',', '') AS s
  FROM raw_ticks
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(n, '[0-9]{14}') THEN try_strptime(n, '%Y%m%d%H%M%S') END AS t,
         CASE WHEN regexp_full_match(b, '[0-9]+(\.[0-9]+)?') THEN CAST(b AS DOUBLE) END AS pb,
         CASE WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?') THEN CAST(s AS DOUBLE) END AS ps
  FROM p
), clean AS (
  SELECT gold_type AS series, CAST(t AS TIMESTAMPTZ) AS ts, n AS stamp, pb AS buy, ps AS sell,
         CAST(day(t) AS INTEGER) AS day, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
         CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute, CAST(second(t) AS INTEGER) AS second
  FROM parsed WHERE gold_type IS NOT NULL AND t IS NOT NULL AND pb IS NOT NULL AND ps IS NOT NULL
), stored AS (
  SELECT series, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts, buy, sell FROM price_ticks
)
"""

CLEAN_TICKS_SQL = RAW_PARSED_SQL + "SELECT * FROM clean"

REJECT_BAD_ROWS_SQL = RAW_PARSED_SQL + """
SELECT gold_type, buy, sell, stamp,
       CASE WHEN gold_type IS NULL THEN 'series' WHEN t IS NULL THEN 'stamp'
            WHEN pb IS NULL THEN 'buy' WHEN ps IS NULL THEN 'sell' END AS reason
FROM parsed WHERE gold_type IS NULL OR t IS NULL OR pb IS NULL OR ps IS NULL
"""

NEW_TICKS_ONLY_SQL = RAW_PARSED_SQL + """
SELECT series, ts, buy, sell FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.series = c.series AND s.ts = c.ts)
"""

ABSENT_ROWS_SQL = RAW_PARSED_SQL + """
SELECT series, ts, buy, sell FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.series = c.series AND s.ts = c.ts AND s.sell = c.sell AND s.buy = c.buy)
"""

INSERT_IF_ABSENT_SQL = RAW_PARSED_SQL + """
SELECT DISTINCT series, ts, buy, sell FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.series = c.series AND s.ts = c.ts AND s.sell = c.sell AND s.buy = c.buy)
"""


STAMP_PARTS_SQL = r"""
WITH n AS (
  SELECT stamp AS stamp_text, replace(replace(replace(stamp, '-', ''), ' ', ''), ':', '') AS normalized FROM raw_ticks
), t AS (
  SELECT *, CASE WHEN regexp_full_match(normalized, '[0-9]{14}') THEN try_strptime(normalized, '%Y%m%d%H%M%S') END AS t FROM n
)
SELECT stamp_text, normalized, CAST(t AS TIMESTAMPTZ) AS ts, CAST(t AS DATE) AS date,
       CAST(day(t) AS INTEGER) AS day, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute, CAST(second(t) AS INTEGER) AS second,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS dashed,
       strftime(timezone('Asia/Bangkok', CAST(t AS TIMESTAMPTZ)), '%d/%m/%Y %H:%M') AS alert_local,
       strftime(timezone('Asia/Bangkok', CAST(t AS TIMESTAMPTZ)), '%-d/%-m/%Y %-H:%-M') AS legacy_local
FROM t
"""


def stamp_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stamps normalised, parsed and split into UTC parts and three display forms."""
    return cleaning.stamp_parts(read_table(spark, data_dir, "raw_ticks"))


def _incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ticks(read_table(spark, data_dir, "raw_ticks"))


def new_ticks_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming clean ticks whose (series, stamp) is not stored yet."""
    incoming = _incoming(spark, data_dir)
    stored = read_table(spark, data_dir, "price_ticks")
    spans = loading.stamp_spans(incoming)
    out = loading.new_ticks_only(incoming, loading.stored_in_spans(stored, spans))
    return out.select("series", "ts", "buy", "sell")


def absent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming clean ticks with no stored tick of equal series, time and both prices."""
    incoming = _incoming(spark, data_dir)
    stored = read_table(spark, data_dir, "price_ticks")
    spans = loading.stamp_spans(incoming)
    out = loading.absent_rows(incoming, loading.stored_in_spans(stored, spans))
    return out.select("series", "ts", "buy", "sell")


def distinct_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (series, ts) pairs with how many rows carry each."""
    return loading.distinct_stamps(stored_ticks(spark, data_dir))


DISTINCT_STAMPS_SQL = """
SELECT series, CAST(strptime(stamp || '+0000', '%Y%m%d%H%M%S%z') AS TIMESTAMPTZ) AS ts, count(*) AS n_rows
FROM price_ticks GROUP BY ALL
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming clean ticks with ids continuing the stored sequence in ts order."""
    incoming = _incoming(spark, data_dir).select("series", "ts", "stamp", "buy", "sell")
    start = next_id(read_table(spark, data_dir, "price_ticks"))
    return sequential_ids(incoming, ID_ORDER, start).select("id", "series", "ts", "buy", "sell")


def tick_table(spark: SparkSession, path: str, first: DataFrame | None = None) -> Table:
    """The tick table at ``path``.  If there is none and ``first`` is given, it is created with
    these stored ticks."""
    table = Table(spark, path, TICK_SCHEMA, partition_by="date")
    if first is not None and not table.exists():
        table.append(cleaning.with_date(first))
    return table


def append_ticks(table: Table, new: DataFrame, start: int) -> DataFrame:
    """Append clean ticks to ``table``, numbered from ``start``, and return the appended rows."""
    rows = cleaning.with_date(sequential_ids(new, ID_ORDER, start))
    table.append(rows)
    return rows.select(*LOADED_COLUMNS)


def load_ticks(raw: DataFrame, table: Table, quarantine_path: str, stored: DataFrame | None = None) -> DataFrame:
    """Clean ``raw``, keep series already stored, quarantine unparsable rows, and append rows
    whose (series, stamp) is not stored to ``table``.  Returns the rows appended by this run; a
    rerun appends nothing.

    The table's greatest ids tell which series it has and where numbering goes on, so only
    its ticks on the days of ``raw`` are read.  Ticks in ``stored``, which lie elsewhere, count
    as stored too."""
    known = table.greatest_ids()
    if stored is not None:
        known = known.unionByName(stored.groupBy("series").agg(F.max("id").alias("id")))
    known = materialize(known)
    # The incoming batch is parsed once and pinned: rejects, the stamp range and
    # the anti-join all read the pinned rows.
    parsed = materialize(cleaning.parse_raw_ticks(cleaning.keep_wanted(raw, cleaning.wanted_series(known))))
    rejects = cleaning.rejected(parsed)
    # The raw file is cumulative, so rejects of earlier runs come again.
    append_parquet(materialize(rejects.exceptAll(read_parquet_or_empty(table.spark, quarantine_path, rejects.schema))), quarantine_path)
    ok = cleaning.accepted(parsed)
    return append_ticks(table, loading.new_ticks_only(ok, _stored_keys(table, stored, ok)), next_id(known))


def _stored_keys(table: Table, stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Stored ticks on the days of ``incoming``, of the table and of ``stored``."""
    spans, columns = loading.stamp_spans(incoming), ["series", "stamp", "sell", "buy"]
    found = loading.stored_in_spans(table.read(), spans).select(*columns)
    return found if stored is None else found.unionByName(loading.stored_in_spans(stored, spans).select(*columns))


def _target(spark: SparkSession, data_dir: str, job: str, out_root: str | None, path: str | None) -> tuple[Table, DataFrame | None]:
    """Where a load appends, and the stored ticks that lie elsewhere.  That is the table at
    ``path``, at first with the stored ticks, or else a new table of its own."""
    stored = read_table(spark, data_dir, "price_ticks")
    if path is not None:
        return tick_table(spark, path, stored), None
    return tick_table(spark, new_run_dir(spark, job, out_root) + "/ticks"), stored


def hourly_tick_load(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Load the raw tick file: clean, quarantine rejects, append new stamps to the tick table at
    the path ``table``.  Without one, new ticks go to a table of their own."""
    target, stored = _target(spark, data_dir, "hourly_tick_load", out_root, table)
    return load_ticks(read_table(spark, data_dir, "raw_ticks"), target, f"{target.path}-rejects", stored)


def recover_misnamed(raw: DataFrame, table: Table, quarantine_path: str, stored: DataFrame | None = None) -> DataFrame:
    """Insert quotes whose series name differs from a stored one only in case or outer spaces,
    under the stored name, and return the inserted rows; a rerun inserts nothing.

    A (series, stamp) that ``table`` or ``stored`` has is left out, whatever the prices; equal
    quotes are inserted once.  Names that fit several series, and quotes that fail to parse, are
    listed at ``quarantine_path`` with a reason."""
    known = table.greatest_ids()
    if stored is not None:
        known = known.unionByName(stored.groupBy("series").agg(F.max("id").alias("id")))
    known = materialize(known)

    def plain(name: str) -> Column:
        return F.lower(strip_space(F.col(name)))

    names = cleaning.wanted_series(known).groupBy(plain("series").alias("_plain")).agg(F.min("series").alias("_series"), F.count("*").alias("_fits"))
    exact = cleaning.wanted_series(known).withColumnRenamed("series", "gold_type")
    misnamed = raw.select(*cleaning.RAW_COLUMNS).join(exact, "gold_type", "left_anti").withColumn("_plain", plain("gold_type")).join(names, "_plain")
    parsed = cleaning.parse_raw_ticks(misnamed).withColumn("p_series", F.col("_series"))
    parsed = materialize(parsed.withColumn("reason", F.when(F.col("_fits") > 1, F.lit("ambiguous")).otherwise(F.col("reason"))))
    rejects = cleaning.rejected(parsed)
    append_parquet(materialize(rejects.exceptAll(read_parquet_or_empty(table.spark, quarantine_path, rejects.schema))), quarantine_path)
    found = cleaning.accepted(parsed).dropDuplicates(["series", "stamp", "buy", "sell"])
    return append_ticks(table, loading.new_ticks_only(found, _stored_keys(table, stored, found)), next_id(known))


def misnamed_tick_recovery(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Load the raw tick file, then recover what was dropped only because a series was misnamed."""
    target, stored = _target(spark, data_dir, "misnamed_tick_recovery", out_root, table)
    raw = read_table(spark, data_dir, "raw_ticks")
    load_ticks(raw, target, f"{target.path}-rejects", stored)
    return recover_misnamed(raw, target, f"{target.path}-misnamed", stored).select("series", "ts", "buy", "sell")


def hourly_new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``hourly_tick_load`` would append, without writing: accepted rows of
    stored series whose (series, stamp) is not stored, with ``date``."""
    raw = read_table(spark, data_dir, "raw_ticks")
    stored = read_table(spark, data_dir, "price_ticks")
    parsed = cleaning.parse_raw_ticks(cleaning.keep_wanted(raw, cleaning.wanted_series(stored)))
    ok = cleaning.accepted(parsed)
    spans = loading.stamp_spans(ok)
    return cleaning.with_date(loading.new_ticks_only(ok, loading.stored_in_spans(stored, spans)))


def wanted_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ticks of the series already stored."""
    raw = read_table(spark, data_dir, "raw_ticks")
    stored = read_table(spark, data_dir, "price_ticks")
    return cleaning.clean_ticks(cleaning.keep_wanted(raw, cleaning.wanted_series(stored)))


def insert_if_absent(spark: SparkSession, data_dir: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Insert incoming ticks with no identical stored tick (equal series, time and
    both prices), equal incoming rows once, into the tick table at the path ``table``.
    Without one, they go to a table of their own."""
    target, stored = _target(spark, data_dir, "insert_if_absent", out_root, table)
    # Parsed once for the days to read, the anti-join and the numbering.
    incoming = materialize(_incoming(spark, data_dir))
    new = loading.insert_if_absent(incoming, _stored_keys(target, stored, incoming))
    start = target.next_id() if stored is None else next_id(stored)
    return append_ticks(target, new, start).select("series", "ts", "buy", "sell")


def split_by_series(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write clean ticks of stored series to one folder per series in one pass
    (``partitionBy``), and read all folders back with series from the folder."""
    rows = wanted_clean_ticks(spark, data_dir).select("series", "ts", "stamp", "buy", "sell")
    path = new_run_dir(spark, "split_by_series", out_root) + "/by_series"
    append_parquet(rows, path, ["series"], ["stamp"])
    schema = StructType(
        [
            StructField("ts", TimestampType()),
            StructField("stamp", StringType()),
            StructField("buy", DoubleType()),
            StructField("sell", DoubleType()),
            StructField("series", StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(path).select("series", "ts", "stamp", "buy", "sell")
