"""Session-level helpers: time zone, the shared work folder and settings for large inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All input times are UTC; read and write them in UTC whatever the host zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the folder every executor can reach).
    Only a local-mode session without one gets a fresh temporary folder, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="courtside-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a report table."""
    return "/".join([checkpoint_root(spark), "courtside", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the shared folder for one run's output, e.g.
    ``fresh_path(spark, "exports", "team_matrix")`` -> ``.../exports/team_matrix-<random>``."""
    *folders, name = parts or ("run",)
    return shared_path(spark, *folders, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns a DataFrame that
    reads it back. Used where one result feeds several passes (a join with its own
    aggregate, iterative model fits): the upstream work runs once, and the lineage is
    cut so a lost executor costs a re-read, not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def configure_for_scale(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Sets adaptive execution and a shuffle partition count sized to the input, and
    returns what it set. Adaptive execution then coalesces small partitions and splits
    skewed ones at run time; the initial count only has to be large enough that no
    partition of the largest shuffle outgrows executor memory."""
    partitions = max(200, int(input_bytes // target_partition_bytes))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
    }
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
