"""Prices embedded in stored price-board pages.

A board page carries the sell and buy prices as the text of elements with
fixed ids.  The first element with the id counts; inner tags are dropped and
white space trimmed.  Extraction is a JVM-side regular expression over the
``html`` column, so it runs in whole-stage code generation over any number
of pages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aurix.functions.prices import strip_space

# Element ids of the board's sell and buy prices.
SELL_ID = "board_sell_value"
BUY_ID = "board_buy_value"

def element_text(html: Column, element_id: str) -> Column:
    """Text content of the first element whose id is exactly ``element_id``: inner tags removed,
    white space trimmed; null if there is no such element, or it never ends.  Elements in
    comments don't count.

    An element may hold others of its own kind, at any depth.  So it ends where as many of its
    kind were closed as opened."""
    quoted = "|".join((f'"{element_id}"', f"'{element_id}'", rf"{element_id}(?=[\s>])"))
    opening = rf"(?s)<[a-zA-Z][a-zA-Z0-9]*\b[^>]*?\s[iI][dD]\s*=\s*(?:{quoted})[^>]*>"
    html = F.when(html.contains("<!--"), F.regexp_replace(html, r"(?s)<!--.*?-->", "")).otherwise(html)
    at = F.regexp_instr(html, F.lit(opening))
    rest = F.substr(html, at)
    tag = F.concat(F.lit("(?i)</?"), F.regexp_extract(rest, "^<([a-zA-Z][a-zA-Z0-9]*)", 1), F.lit(r"(?=[\s/>])[^>]*>"))
    # Elements open after each tag, until none is.
    start = F.struct(F.lit(0).alias("open"), F.lit(0).alias("n"))

    def count(seen: Column, found: Column) -> Column:
        after = F.struct((seen["open"] + F.when(found.startswith("</"), -1).otherwise(1)).alias("open"), (seen["n"] + 1).alias("n"))
        return F.when((seen["open"] == 0) & (seen["n"] > 0), seen).otherwise(after)

    end = F.aggregate(F.regexp_extract_all(rest, tag, F.lit(0)), start, count)
    inner = F.array_join(F.slice(F.split(rest, tag), 2, end["n"] - 1), "")
    # Most elements hold none of their own kind, and end at the first closing tag.
    plain = r"(?si)^<([a-z][a-z0-9]*)\b[^>]*>((?:[^<]++|<(?!/?\1[\s/>]))*+)</\1[\s/>]"
    inner = F.when(rest.rlike(plain), F.regexp_extract(rest, plain, 2)).when(end["open"] == 0, inner)
    return F.when(at > 0, strip_space(F.regexp_replace(inner, r"<[^>]*>", "")))
