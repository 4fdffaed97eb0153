"""App configuration records: a JSON object stored as text, often CSV-quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys pulled out of a configuration record.
CONF_KEYS = ("top_menu", "onlycare", "room_id")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unquote_json_text(text) -> Column:
    """Trimmed text; a value wrapped in double quotes loses them and its doubled quotes
    become single ones (the CSV quoting of a JSON field)."""
    t = F.regexp_replace(_c(text), r"^\s+|\s+$", "")
    quoted = (F.length(t) >= 2) & F.startswith(t, F.lit('"')) & F.endswith(t, F.lit('"'))
    return F.when(quoted, F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t)


def json_settings(text, keys=CONF_KEYS) -> Column:
    """Struct of the given keys as text. Strings lose their quotes, numbers stay as
    written, a repeated key keeps its last value, single-quoted JSON is accepted.
    Anything that is not one complete JSON object gives null for every key."""
    t = unquote_json_text(text)
    schema = ", ".join(f"`{k}`: STRING" for k in keys)
    # Numbers of the wanted keys are quoted first, as the reader would drop their last zeros.
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    t = F.regexp_replace(t, rf"""((["'])(?:{'|'.join(keys)})\2\s*:\s*)({number})(?=\s*[,}}])""", '$1"$3"')
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}
    # The reader ignores text after a complete value. Inside an array such text is an error or a
    # second element, unless it closes the array; inside an object that would be an error.
    listed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<struct<{schema}>>", options)
    nested = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), f"v struct<{schema}>", options)["v"]
    parsed = F.get(listed, 0)
    is_object = t.rlike(r"^\{[\s\S]*\}$") & (F.size(listed) == 1) & nested.isNotNull()
    nulls = F.struct(*[F.lit(None).cast("string").alias(k) for k in keys])
    return F.when(is_object & parsed.isNotNull(), parsed).otherwise(nulls)
