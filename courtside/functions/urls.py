"""URL tagging: campaign ('sale/<name>') and topic ('zhuanti/<name>') names, pattern tags."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Section prefixes recognised in page urls: sale campaigns and topic pages.
CAMPAIGN_PREFIX = "sale"
TOPIC_PREFIX = "zhuanti"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def section_name(url, prefix: str) -> Column:
    """Lower-cased name after the first '<prefix>/' followed by ASCII letters or digits.

    Null for a null url or when the url has no such match (case-sensitive prefix)."""
    match = F.regexp_substr(_c(url), F.lit(f"{prefix}/[A-Za-z0-9]+"))
    return F.lower(F.substring(match, len(prefix) + 2, 1 << 30))


def first_match(url, pattern: str) -> Column:
    """Whole first match of ``pattern`` in url, lower-cased after matching.

    Null for a null, empty or blank url, and when nothing matches."""
    u = _c(url)
    return F.when(u.isNull() | (F.regexp_replace(u, r"\s", "") == ""), F.lit(None).cast("string")).otherwise(
        F.lower(F.regexp_substr(u, F.lit(pattern)))
    )


def register_url_functions(spark: SparkSession) -> None:
    """Makes ``sale_name(url)`` and ``topic_name(url)`` callable by name in SQL,
    GROUP BY included. They are SQL functions, so Catalyst inlines them into codegen."""
    for fname, prefix in (("sale_name", CAMPAIGN_PREFIX), ("topic_name", TOPIC_PREFIX)):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(url STRING) RETURNS STRING "
            f"RETURN lower(substring(regexp_substr(url, '{prefix}/[A-Za-z0-9]+'), {len(prefix) + 2}))"
        )
