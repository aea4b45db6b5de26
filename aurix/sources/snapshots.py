"""Landed quote snapshots.

A snapshot is one poll of one feed, landed as a file named
``quotes_<feed>_<yyyyMMddHHmmss>.json`` holding a JSON array of flat quote
objects.  Snapshots may come from files (``read_snapshot_files``) or from a
table with ``file_name``, ``landed_at`` and ``payload`` columns; both give
the same columns.

Payloads are parsed once with ``from_json`` into ``array<map<string,string>>``,
which keeps key presence (a missing ``Buy`` key is not the same as
``"Buy": null``) and ignores unknown keys, all inside the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.functions.stamps import stamp_to_ts

# File name pattern: feed and 14-digit poll stamp.
FILE_NAME_PATTERN = r"^quotes_(.+)_([0-9]{14})\.json$"

# Each quote object as a map of key -> value text.
QUOTE_ARRAY = "array<map<string,string>>"

# Payload status values, in the order they are tested; "other" is valid JSON but no array.
STATUS_NULL, STATUS_BLANK, STATUS_INVALID, STATUS_OTHER, STATUS_EMPTY, STATUS_OK = (
    "null",
    "blank",
    "invalid",
    "other",
    "empty",
    "ok",
)

# A JSON string, and up to the next number outside of strings.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TO_NUMBER = rf'\G((?:[^"0-9\-]++|{_STRING})*+)(-?[0-9][0-9.eE+\-]*+)'


def feed_of(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, FILE_NAME_PATTERN, 1), F.lit(""))


def stamp_text_of(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, FILE_NAME_PATTERN, 2), F.lit(""))


def parse_payload(payload: Column) -> Column:
    """JSON array -> array<map<string,string>>, for valid JSON; null if it is no array.  An
    element that is not an object becomes a null map.  Numbers keep their text."""
    number = payload.rlike(r'"(?:GoldType|Buy|Sell)"\s*:\s*-?[0-9]')
    text = F.when(number, F.regexp_replace(payload, _TO_NUMBER, '$1"$2"')).otherwise(payload)
    elements = F.transform(F.from_json(text, "array<string>"), lambda e: F.from_json(e, "map<string,string>"))
    return F.when(payload.rlike(r"^\s*\["), F.coalesce(F.from_json(text, QUOTE_ARRAY), elements))


def is_json(payload: Column) -> Column:
    """Whether the whole text is one JSON value; an object may repeat a key.  The parser stops
    after the first value, so the text has to fit inside an array and inside an object.  It
    also takes strings in single quotes, which are no JSON."""
    in_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), payload, F.lit("}")))) == 1
    single = payload.contains("'") & F.regexp_replace(payload, _STRING, "").contains("'")
    return F.coalesce(in_array & in_object & ~single, F.lit(False))


def payload_status(payload: Column) -> Column:
    """Classify a payload: null, blank, invalid, other, empty or ok.  Quotes are not parsed for it."""
    return (
        F.when(payload.isNull(), F.lit(STATUS_NULL))
        .when(payload.rlike(r"^\s*$"), F.lit(STATUS_BLANK))
        .when(~is_json(payload), F.lit(STATUS_INVALID))
        .when(~payload.rlike(r"^\s*\["), F.lit(STATUS_OTHER))
        .when(payload.rlike(r"^\s*\[\s*\]"), F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )


def with_snapshot_fields(snapshots: DataFrame) -> DataFrame:
    """Add feed, stamp_text, stamp (UTC instant), quotes (parsed) and status."""
    out = snapshots.withColumns(
        {
            "feed": feed_of(F.col("file_name")),
            "stamp_text": stamp_text_of(F.col("file_name")),
            "quotes": parse_payload(F.col("payload")),
        }
    )
    return out.withColumns(
        {
            "stamp": stamp_to_ts(F.col("stamp_text")),
            "status": payload_status(F.col("payload")),
        }
    )


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed snapshot files as (file_name, landed_at, payload): one row per file,
    the whole file text as payload and the file's modification time as landed_at."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def stream_snapshot_files(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Snapshot files as they land in ``path``, as a stream of (file_name,
    landed_at, payload) rows: one row per file, the whole file as payload and
    the file's modification time as landed_at.  The file source's checkpointed
    log makes each landed file count once across restarts."""
    raw = spark.readStream.option("wholetext", True).option("maxFilesPerTrigger", files_per_batch).text(path)
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )
