"""Match videos and their genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.flags import decode_flags
from courtside.sources.tables import read_table


def decode_genre_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The genre names of each video, from its array of 0/1 flags."""
    genres = read_table(spark, folder, "genres").select(F.col("genre_index").alias("index"), F.col("genre").alias("name"))
    return decode_flags(read_table(spark, folder, "videos"), "video_id", "genre_flags", genres)


# Reference answers in DuckDB SQL over the same tables, used by the tests.
DECODE_GENRE_FLAGS_SQL = """
WITH f AS (SELECT video_id, unnest(genre_flags) AS flag, generate_subscripts(genre_flags, 1) - 1 AS genre_index FROM videos),
g AS (SELECT video_id, list(genre ORDER BY genre_index) AS names FROM f JOIN genres USING (genre_index) WHERE flag = 1 GROUP BY 1)
SELECT video_id, CASE WHEN genre_flags IS NOT NULL THEN coalesce(names, []) END AS names FROM videos LEFT JOIN g USING (video_id)
"""
