"""File sources and sinks: text lines, delimited fields by position, headerless CSV,
JSON lines, Parquet, LIBSVM, and single- or multi-file delimited exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.session import materialize


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) from a local, HDFS or object-store path."""
    return spark.read.text(path)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of text files. Large files are read in
    blocks by many tasks: lines are numbered within their block, and each block goes on from the
    number of lines before it."""
    block = ["file", "block"]
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy(*block).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*block, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return lines.join(starts, block).select(
        "file_name", (F.col("id") - F.col("first") + F.col("before") + 1).alias("line_no"), "line"
    )


def scan_delimited(lines: DataFrame, sep: str, fields: dict[int, tuple[str, str]], col: str = "value") -> DataFrame:
    """Picks typed fields by position from separated lines.

    ``fields`` maps a 0-based position to (name, Spark type). Trailing separators are
    kept as empty fields; a missing position or a failed cast gives null."""
    parts = F.split(F.col(col), _regex_literal(sep), -1)
    return lines.select(*[F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in fields.items()])


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def scan_csv(spark: SparkSession, path: str, ddl: str, **options) -> DataFrame:
    """Headerless CSV read with an explicit schema (no inference pass over the data)."""
    return spark.read.schema(ddl).options(header="false", **options).csv(path)


def scan_json(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """JSON lines; a missing key reads as null. Without ``ddl`` the schema is inferred."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """'label index:value ...' lines (1-based indices) as label and a dense double array."""
    from pyspark.ml.functions import vector_to_array

    df = spark.read.format("libsvm").option("numFeatures", str(n_features)).load(path)
    return df.select(F.col("label"), vector_to_array("features").alias("features"))


def to_libsvm_lines(df: DataFrame, label: str, values: str) -> DataFrame:
    """One 'label index:value ...' text line per row, 1-based indices of non-zero values.

    Values are written with Spark's shortest round-trip double text, so reading back
    gives the same doubles."""
    pairs = F.filter(
        F.transform(F.col(values), lambda v, i: F.struct((i + 1).alias("i"), v.cast("double").alias("v"))),
        lambda p: p["v"] != 0,
    )
    body = F.array_join(F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("string"))), " ")
    lab = F.col(label).cast("double").cast("string")
    return df.select(F.when(F.size(pairs) > 0, F.concat_ws(" ", lab, body)).otherwise(lab).alias("value"))


def export_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, header: bool = False) -> None:
    """Writes delimited text, replacing earlier output at ``path``.

    ``single_file`` gathers the rows into one file through one shuffle, keeping the
    upstream work parallel; use it only when a consumer needs one file."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("sep", sep).option("header", str(header).lower()).csv(path)


def export_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a one-string-column DataFrame as text lines in its current order."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)
