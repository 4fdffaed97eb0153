"""Character-level text cleaning and repair of old row dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Han block kept by the cleaner: U+4E00 to U+9FA5, plus ASCII letters.
KEEP_CLASS = "[^一-龥A-Za-z]"
# A letter or decimal digit; everything else separates tokens.
WORD_CHARS = r"[\p{L}\p{Nd}]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_han_text(text) -> Column:
    """Each character outside common Han and ASCII letters becomes one space."""
    return F.regexp_replace(_c(text), KEEP_CLASS, " ")


def letter_digit_tokens(text) -> Column:
    """Maximal runs of letters or digits in text order, each lower-cased after it is found
    (lower-casing first could add combining marks that split a run)."""
    t = _c(text)
    runs = F.regexp_extract_all(t, F.lit(WORD_CHARS), 0)
    return F.when(t.isNull(), F.lit(None)).otherwise(F.transform(runs, lambda w: F.lower(w)))


def strip_leading(col, ch: str) -> Column:
    """Drops one leading ``ch``."""
    c = _c(col)
    return F.when(F.startswith(c, F.lit(ch)), F.substring(c, 2, 1 << 30)).otherwise(c)


def strip_trailing(col, ch: str) -> Column:
    """Drops one trailing ``ch``."""
    c = _c(col)
    return F.when(F.endswith(c, F.lit(ch)), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def row_dump_fields(line) -> Column:
    """Fields of a saved row dump such as '[a,b,c]' or '([id,x,y)': one leading '(' and
    one leading '[' dropped, one trailing ')' and one trailing ']' dropped, then split on
    commas (empty fields kept)."""
    t = strip_leading(strip_leading(line, "("), "[")
    t = strip_trailing(strip_trailing(t, ")"), "]")
    return F.split(t, ",", -1)
