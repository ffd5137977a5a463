"""Session settings sized for the archive volume.

Spark's defaults (200 shuffle partitions, 128 MB input splits) suit neither a
laptop nor a 100 TB archive. ``sized_conf`` derives the settings the jobs rely
on from the input size: shuffle partitions so each holds about
``target_partition_bytes`` before adaptive execution coalesces small ones,
adaptive skew handling for joins against per-file tables, and input splits that
keep a task's share of one file bounded.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """SQL settings for jobs over ``input_bytes`` of archive data on ``cores`` task slots."""
    partitions = max(cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * MB)),
    }


def input_size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (any file system that Spark reads)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def apply_sized_conf(spark: SparkSession, path: str) -> dict[str, str]:
    """Size the session's SQL settings for the data under ``path``; settings already changed by the user stay."""
    cores = spark.sparkContext.defaultParallelism
    conf = sized_conf(input_size(spark, path), cores)
    applied = {}
    for key, value in conf.items():
        if spark.conf.get(key, None) in (None, _DEFAULTS.get(key)):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


# Spark's own defaults, which a sized value may replace.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.files.maxPartitionBytes": "128MB",
}
