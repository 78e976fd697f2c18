"""Line preparation and routing between the JSON and text parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

ROUTE_BLANK = "blank"
ROUTE_JSON = "json"
ROUTE_TEXT = "text"


def strip_line(value: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding Unicode white space."""
    no_bom = F.when(F.startswith(value, F.lit(BOM)), F.substr(value, F.lit(2))).otherwise(value)
    return F.trim(no_bom, F.lit(WHITE_SPACE))


def route(stripped: Column) -> Column:
    """Classify a stripped line: empty is blank, a first '{' is JSON, anything else text."""
    return (
        F.when(F.coalesce(stripped == "", F.lit(True)), F.lit(ROUTE_BLANK))
        .when(F.startswith(stripped, F.lit("{")), F.lit(ROUTE_JSON))
        .otherwise(F.lit(ROUTE_TEXT))
    )


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, turning invalid sequences into U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def split_file_lines(text: Column) -> Column:
    """Split file text into lines on LF only.

    Each line loses one trailing CR, and the text after the last LF forms a
    line only if it is non-empty. Returns an array of strings (possibly empty).
    """
    parts = F.split(text, "\n", -1)
    n = F.size(parts)
    kept = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)
    kept = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(kept)
    return F.transform(kept, lambda s: F.regexp_replace(s, "\r\\z", ""))
