"""Stored, parameterised SQL scripts.

A script is plain Spark SQL in which ``${name}`` (optionally quoted, as ``'${name}'``)
marks a value. Markers are turned into bound ``:name`` parameters, so values are never
pasted into the text, and a missing value raises before Spark sees the statement."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"""(['"]?)\$\{(\w+)\}\1""")


def load_script(text_or_path: str) -> str:
    """Script text with blank lines and '--' or '#' comment lines removed."""
    if "\n" not in text_or_path and text_or_path.endswith(".sql"):
        with open(text_or_path, encoding="utf-8") as fh:
            text_or_path = fh.read()
    keep = [ln for ln in text_or_path.splitlines() if ln.strip() and not ln.lstrip().startswith(("--", "#"))]
    return "\n".join(keep)


def packaged_script(name: str) -> str:
    """Text of a script shipped inside this package (``courtside/sql/<name>``)."""
    return load_script(resources.files("courtside").joinpath("sql", name).read_text(encoding="utf-8"))


def bind_markers(script: str, params: dict) -> tuple[str, dict]:
    """Replaces ``${x}`` markers by ``:x`` and returns the values they need.

    Raises KeyError naming every marker that has no value."""
    names = [m.group(2) for m in _MARKER.finditer(script)]
    missing = sorted({n for n in names if n not in params})
    if missing:
        raise KeyError(f"script parameters without a value: {', '.join(missing)}")
    return _MARKER.sub(lambda m: f":{m.group(2)}", script), {n: params[n] for n in set(names)}


def run_sql_script(spark: SparkSession, script: str, params: dict, **views: DataFrame) -> DataFrame:
    """Runs one statement of ``script`` with bound parameters.

    ``views`` are DataFrames referenced in the script as ``{name}``."""
    text, args = bind_markers(load_script(script), params)
    return spark.sql(text, args=args, **views)
