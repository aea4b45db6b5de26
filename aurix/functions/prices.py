"""Price text parsing.

Feeds send prices as text with thousands separators (``41,250``,
``1,153.82``).  A price is accepted only when, after trimming white space
and deleting commas, it is a plain decimal number: digits, optionally a
point and more digits.  ``nan``, ``inf``, ``1_000``, ``12d``, the empty
string and null are all rejected (null result), which keeps the rule the
same in Spark, in Python and in SQL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a price once white space is trimmed and commas deleted.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_price_text(c: Column) -> Column:
    """Trimmed price text with commas deleted; null stays null."""
    return F.translate(strip_space(c), ",", "")


def parse_price(c: Column) -> Column:
    """Price text -> double, null when the text is not a plain decimal number."""
    t = clean_price_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def price_trunc_int(c: Column) -> Column:
    """Price text -> int truncated toward zero (legacy page scraper)."""
    return parse_price(c).try_cast("int")


def price_default_int(c: Column) -> Column:
    """Legacy feed rule: a missing price (null text) counts as 0; otherwise the
    parsed price rounded half away from zero to an int, null if unparsable."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.round(parse_price(c), 0).try_cast("int"))


def round_half_away_int(x: Column) -> Column:
    """Double -> int, rounding half away from zero."""
    return F.round(x, 0).try_cast("int")
