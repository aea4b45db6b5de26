"""Tick stamps and time display.

A stamp is 14 digits ``yyyyMMddHHmmss`` in UTC.  Every conversion here is
independent of ``spark.sql.session.timeZone``: instants are parsed with an
explicit ``+0000`` offset, and wall-clock values for a zone are produced by
``convert_timezone`` from the session zone, so jobs give the same answer on
any cluster configuration.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_DIGITS = r"^[0-9]{14}$"

# Display formats: compact stamp, dashed UTC text, alert local time, and the
# unpadded form used by the older alert text.
COMPACT_FORMAT = "yyyyMMddHHmmss"
DASHED_FORMAT = "yyyy-MM-dd HH:mm:ss"
ALERT_FORMAT = "dd/MM/yyyy HH:mm"
LEGACY_ALERT_FORMAT = "d/M/yyyy H:m"

LOCAL_ZONE = "Asia/Bangkok"


def normalize_stamp(c: Column) -> Column:
    """Delete '-', ' ' and ':' from a raw stamp (null stays null)."""
    return F.translate(c, "- :", "")


def stamp_to_ts(c: Column) -> Column:
    """14-digit stamp text -> TIMESTAMP read as UTC; null unless it is exactly
    14 digits forming a valid date-time."""
    digits = F.when(c.rlike(STAMP_DIGITS), c)
    return F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit(COMPACT_FORMAT + "Z"))


def stamp_date(c: Column) -> Column:
    """UTC day of a valid 14-digit stamp, taken from its text without parsing a timestamp."""
    return F.try_to_date(F.substring(F.when(c.rlike(STAMP_DIGITS), c), 1, 8), "yyyyMMdd")


def wall_clock(ts: Column, zone: str) -> Column:
    """Instant -> zone-free wall-clock timestamp (TIMESTAMP_NTZ) in ``zone``.  Counts from
    the epoch, as the session zone's own clock repeats an hour each autumn."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(wall_clock(ts, "UTC"))


def format_local(ts: Column, fmt: str = ALERT_FORMAT, zone: str = LOCAL_ZONE) -> Column:
    """Render an instant as wall-clock text in ``zone``."""
    return F.date_format(wall_clock(ts, zone), fmt)


def calendar_parts(ts: Column) -> dict:
    """UTC calendar parts of an instant, as a dict of column name -> Column."""
    w = wall_clock(ts, "UTC")
    return {
        "day": F.dayofmonth(w),
        "month": F.month(w),
        "year": F.year(w),
        "hour": F.hour(w),
        "minute": F.minute(w),
        "second": F.second(w),
    }
