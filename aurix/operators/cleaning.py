"""Raw text ticks -> typed clean ticks, with a reason for every rejected row.

Raw rows are ``(gold_type, buy, sell, stamp)`` text as landed.  A row is
accepted when the series is present, the stamp normalises to a valid
14-digit UTC date-time and both prices are plain decimal numbers.  Rejected
rows keep their raw text and get the first failing field as ``reason``
(series, stamp, buy, sell), so clean plus rejected rows always equal the input.
Everything is one narrow projection: no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.functions.prices import parse_price
from aurix.functions.stamps import calendar_parts, normalize_stamp, stamp_date, stamp_to_ts

RAW_COLUMNS = ["gold_type", "buy", "sell", "stamp"]
CLEAN_COLUMNS = [
    "series",
    "ts",
    "stamp",
    "buy",
    "sell",
    "day",
    "month",
    "year",
    "hour",
    "minute",
    "second",
]


def parse_raw_ticks(raw: DataFrame) -> DataFrame:
    """Add the parsed fields (``p_series``, ``p_stamp``, ``p_ts``, ``p_buy``,
    ``p_sell``) and ``reason`` (null for a clean row) to raw tick rows."""
    norm = normalize_stamp(F.col("stamp"))
    parsed = raw.withColumns(
        {
            "p_series": F.col("gold_type"),
            "p_stamp": norm,
            "p_ts": stamp_to_ts(norm),
            "p_buy": parse_price(F.col("buy")),
            "p_sell": parse_price(F.col("sell")),
        }
    )
    reason = (
        F.when(F.col("p_series").isNull(), F.lit("series"))
        .when(F.col("p_ts").isNull(), F.lit("stamp"))
        .when(F.col("p_buy").isNull(), F.lit("buy"))
        .when(F.col("p_sell").isNull(), F.lit("sell"))
    )
    return parsed.withColumn("reason", reason)


def accepted(parsed: DataFrame) -> DataFrame:
    """Clean ticks from parsed rows: series, ts, stamp, prices and UTC calendar parts."""
    ok = parsed.where(F.col("reason").isNull())
    parts = calendar_parts(F.col("p_ts"))
    return ok.select(
        F.col("p_series").alias("series"),
        F.col("p_ts").alias("ts"),
        F.col("p_stamp").alias("stamp"),
        F.col("p_buy").alias("buy"),
        F.col("p_sell").alias("sell"),
        *[parts[k].alias(k) for k in ("day", "month", "year", "hour", "minute", "second")],
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows that fail to parse, with their raw text and ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def clean_ticks(raw: DataFrame) -> DataFrame:
    return accepted(parse_raw_ticks(raw))


def reject_bad_rows(raw: DataFrame) -> DataFrame:
    return rejected(parse_raw_ticks(raw))


def wanted_series(stored: DataFrame) -> DataFrame:
    """Distinct series names of a tick table (partial aggregation before the shuffle)."""
    return stored.select("series").where(F.col("series").isNotNull()).distinct()


def keep_wanted(rows: DataFrame, wanted: DataFrame, column: str = "gold_type") -> DataFrame:
    """Rows whose ``column`` equals a wanted series exactly (case and spaces matter).
    A semi-join: AQE broadcasts the series list when its measured size is small."""
    names = wanted.select(F.col("series").alias("_wanted"))
    return rows.join(names, rows[column] == names["_wanted"], "left_semi")


def with_date(clean: DataFrame) -> DataFrame:
    """Add the UTC ``date`` of the normalised stamp (partition key of tick tables)."""
    return clean.withColumn("date", stamp_date(F.col("stamp")))


def stamp_parts(raw: DataFrame) -> DataFrame:
    """Raw stamp -> normalised text, instant, UTC parts and three display forms."""
    from aurix.functions.stamps import (
        ALERT_FORMAT,
        DASHED_FORMAT,
        LEGACY_ALERT_FORMAT,
        LOCAL_ZONE,
        format_local,
        utc_date,
    )

    norm = normalize_stamp(F.col("stamp"))
    out = raw.select(F.col("stamp").alias("stamp_text"), norm.alias("normalized"))
    out = out.withColumn("ts", stamp_to_ts(F.col("normalized")))
    parts = calendar_parts(F.col("ts"))
    return out.select(
        "stamp_text",
        "normalized",
        "ts",
        utc_date(F.col("ts")).alias("date"),
        *[parts[k].alias(k) for k in ("day", "month", "year", "hour", "minute", "second")],
        format_local(F.col("ts"), DASHED_FORMAT, "UTC").alias("dashed"),
        format_local(F.col("ts"), ALERT_FORMAT, LOCAL_ZONE).alias("alert_local"),
        format_local(F.col("ts"), LEGACY_ALERT_FORMAT, LOCAL_ZONE).alias("legacy_local"),
    )
