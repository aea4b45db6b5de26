"""Snapshot versions, quote rows, validation, landing lag and replay detection.

Snapshots carry ``file_name, landed_at, payload`` plus the fields added by
``sources.snapshots.with_snapshot_fields`` (feed, stamp_text, stamp, quotes,
status).  A file may land more than once; the version kept for a file name
is the valid, non-empty one with the greatest ``landed_at``, ties broken by the
greater payload text.  That choice is a ``max(struct)`` aggregate, so it is
pre-aggregated map-side and never gathers a file's versions in one place.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurix.functions.prices import PLAIN_DECIMAL, clean_price_text
from aurix.operators.ordered import CONTEXT, cluster, with_context
from aurix.sources.snapshots import STATUS_INVALID, STATUS_OK, STATUS_OTHER, with_snapshot_fields

VERSION_COLUMNS = ["file_name", "feed", "stamp_text", "stamp", "landed_at", "payload"]


def kept_versions(snapshots: DataFrame) -> DataFrame:
    """One row per file name with a non-empty valid payload: its kept version.  One that is no
    array, such as an error message, is kept too, without quotes."""
    s = with_snapshot_fields(snapshots).where(F.col("status").isin(STATUS_OK, STATUS_OTHER))
    best = s.groupBy("file_name").agg(F.max(F.struct("landed_at", "payload")).alias("_v"))
    out = best.select("file_name", F.col("_v.landed_at").alias("landed_at"), F.col("_v.payload").alias("payload"))
    return with_snapshot_fields(out).select(*VERSION_COLUMNS, "quotes")


def quote_rows(snapshots: DataFrame) -> DataFrame:
    """One row per element of each valid array payload (every input row counts),
    with its 0-based ``position`` and the quote map ``q``."""
    s = with_snapshot_fields(snapshots).where(F.col("status") == STATUS_OK)
    return s.select("*", F.posexplode("quotes").alias("position", "q")).drop("quotes")


def quote_value(quote, key: str) -> Column:
    """A value of a quote map as text, null when missing.  The last value of a repeated key counts."""
    return F.try_element_at(F.filter(F.map_entries(quote), lambda e: e["key"] == key), F.lit(-1))["value"]


def quote_fields(rows: DataFrame) -> DataFrame:
    """GoldType, Buy and Sell values of the quote map ``q`` as text (null when missing)."""
    return rows.withColumns({name: quote_value("q", key) for name, key in (("gold_type", "GoldType"), ("buy_text", "Buy"), ("sell_text", "Sell"))})


def snapshot_quotes(snapshots: DataFrame) -> DataFrame:
    return quote_fields(quote_rows(snapshots)).select(
        "file_name", "landed_at", F.col("position").cast("int").alias("position"), "gold_type", "buy_text", "sell_text"
    )


def version_quotes(versions: DataFrame) -> DataFrame:
    """Quote rows of kept versions, with the file's stamp."""
    rows = versions.select("*", F.posexplode("quotes").alias("position", "q")).drop("quotes")
    return quote_fields(rows)


def _bad_quote(q) -> Column:
    """Whether a quote, as a variant, lacks a Buy or Sell that is the text of a number."""

    def bad(key):
        value = F.try_variant_get(q, f"$.{key}", "variant")
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return ~F.coalesce(clean_price_text(text).rlike(PLAIN_DECIMAL), F.lit(False))

    return bad("Buy") | bad("Sell")


def _bad_text(q) -> Column:
    """Like ``_bad_quote`` for a quote as a map of texts, which can't tell a number from its text."""
    return ~F.coalesce(clean_price_text(quote_value(q, "Buy")).rlike(PLAIN_DECIMAL) & clean_price_text(quote_value(q, "Sell")).rlike(PLAIN_DECIMAL), F.lit(False))


def bad_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Files that are null, blank, invalid, empty, or carry quotes without a
    usable Buy or Sell, with ``reason`` and the count of bad quotes.  Rows are
    checked where they lie and only the (few) bad ones are deduplicated, so
    payload text is not shuffled for good files."""
    s = with_snapshot_fields(snapshots.select("file_name", "landed_at", "payload"))
    quotes = F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>")
    # Variants don't take objects that repeat a key.
    n_bad = F.when(quotes.isNotNull(), F.size(F.filter(quotes, _bad_quote))).otherwise(F.size(F.filter("quotes", _bad_text)))
    checked = s.withColumn("n_bad_quotes", F.when(F.col("status") == STATUS_OK, n_bad).otherwise(F.lit(0)))
    status = F.when(F.col("status") == STATUS_OTHER, F.lit(STATUS_INVALID)).otherwise(F.col("status"))
    reason = F.when(status != STATUS_OK, status).when(F.col("n_bad_quotes") > 0, F.lit("bad_quote"))
    bad = checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return bad.select(
        "file_name", "landed_at", "reason", F.col("n_bad_quotes").cast("int").alias("n_bad_quotes"), "payload"
    ).distinct()


def landing_lag(snapshots: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per distinct (file_name, landed_at): lag behind the poll stamp, a late
    flag and the landing version number of the file name."""
    s = with_snapshot_fields(snapshots.select("file_name", "landed_at").distinct().withColumn("payload", F.lit(None).cast("string")))
    lag = F.expr("(unix_micros(landed_at) - unix_micros(stamp)) div 1000000")
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return s.select(
        "feed",
        "file_name",
        "stamp",
        "landed_at",
        lag.alias("lag_seconds"),
        (lag > late_after_seconds).alias("late"),
        F.row_number().over(w).cast("int").alias("version"),
    )


def replayed_snapshots(versions: DataFrame) -> DataFrame:
    """Kept versions whose payload equals, byte for byte, the payload of the
    feed's previous file by stamp.  Feeds are few and long, so the previous
    file is found per (feed, UTC day) with a one-row halo from earlier days;
    only a payload digest travels through that shuffle, and candidate
    replays are confirmed on the full text afterwards."""
    v = versions.select(
        "feed",
        "file_name",
        "stamp",
        F.to_date(F.col("stamp_text").substr(1, 8), "yyyyMMdd").alias("day"),
        F.sha2(F.col("payload"), 256).alias("digest"),
    )
    halo = with_context(cluster(v, ["feed"], "day"), ["feed"], "day", ["stamp", "file_name"], 1)
    w = Window.partitionBy("feed", "day").orderBy("stamp", "file_name")
    paired = halo.select(
        "*", F.lag("file_name").over(w).alias("prev_file_name"), F.lag("digest").over(w).alias("prev_digest")
    ).where(~F.col(CONTEXT) & (F.col("digest") == F.col("prev_digest")))
    texts = versions.select("file_name", "payload")
    confirmed = (
        paired.join(texts, "file_name")
        .join(texts.select(F.col("file_name").alias("prev_file_name"), F.col("payload").alias("prev_payload")), "prev_file_name")
        .where(F.col("payload") == F.col("prev_payload"))
    )
    return confirmed.select("feed", "file_name", "stamp", "prev_file_name")


def quote_revisions(snapshots: DataFrame) -> DataFrame:
    """Every price that a file's versions stated for a quote, with the time it held:
    ``file_name, position, gold_type, buy, sell, valid_from, valid_to``.

    Versions are valid, non-empty payloads; of those that landed at one time, the greatest text
    counts.  Consecutive versions that state the same at a position form one row, which ends
    with the file's next version (null for none)."""
    s = with_snapshot_fields(snapshots).where(F.col("status").isin(STATUS_OK, STATUS_OTHER))
    landed = s.groupBy("file_name", "landed_at").agg(F.max("payload").alias("payload"))
    by_file = Window.partitionBy("file_name").orderBy("landed_at")
    versions = landed.select("*", F.row_number().over(by_file).alias("version"), F.lead("landed_at").over(by_file).alias("until"))
    stated = F.struct("gold_type", "buy_text", "sell_text")
    rows = quote_fields(quote_rows(versions)).select("file_name", "position", "landed_at", "version", "until", stated.alias("stated"))
    by_quote = Window.partitionBy("file_name", "position").orderBy("version")
    goes_on = (F.lag("version").over(by_quote) == F.col("version") - 1) & F.lag("stated").over(by_quote).eqNullSafe(F.col("stated"))
    rows = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_quote))
    runs = rows.groupBy("file_name", "position", "run").agg(F.first("stated").alias("q"), F.min("landed_at").alias("valid_from"), F.max_by("until", "version").alias("valid_to"))
    return runs.select("file_name", F.col("position").cast("int").alias("position"), "q.gold_type", F.col("q.buy_text").alias("buy"), F.col("q.sell_text").alias("sell"), "valid_from", "valid_to")


def _value_type(value: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    out = F.when(value.isNull(), F.lit("null"))
    for name, json_type in named.items():
        out = out.when(kind == name, F.lit(json_type))
    return out.otherwise(F.lit("number"))


def quote_formats(versions: DataFrame) -> DataFrame:
    """How often, and from when to when, each key of a feed's quotes had each type of value:
    ``feed, key, value_type, n_quotes, first_stamp, last_stamp``; ``missing`` where quotes lack it.

    ``versions`` are kept ones.  Quotes with the same keys and types are summed up first, so what
    is shuffled grows with the variety of formats, not with the number of quotes."""
    elements = F.transform(F.from_json("payload", "array<string>"), lambda e: F.from_json(e, "map<string,variant>"))
    quotes = versions.where("quotes is not null").select("feed", "stamp", F.explode(F.coalesce(F.from_json("payload", "array<map<string,variant>>"), elements)).alias("q"))

    def last_type(key: Column) -> Column:
        entry = F.try_element_at(F.filter(F.map_entries("q"), lambda e: e["key"] == key), F.lit(-1))
        return F.struct(key.alias("key"), _value_type(entry["value"]).alias("value_type"))

    types = F.transform(F.array_sort(F.array_distinct(F.map_keys("q"))), last_type)
    formats = quotes.where("q is not null").groupBy("feed", types.alias("types"))
    formats = formats.agg(F.count("*").alias("n"), F.min("stamp").alias("first"), F.max("stamp").alias("last"))
    keys = formats.select("feed", F.explode("types.key").alias("key")).groupBy("feed").agg(F.collect_set("key").alias("keys"))
    lacking = F.transform(F.array_except("keys", F.col("types.key")), lambda key: F.struct(key.alias("key"), F.lit("missing").alias("value_type")))
    found = formats.join(keys, "feed").select("feed", F.inline(F.concat("types", lacking)), "n", "first", "last")
    return found.groupBy("feed", "key", "value_type").agg(F.sum("n").alias("n_quotes"), F.min("first").alias("first_stamp"), F.max("last").alias("last_stamp"))
