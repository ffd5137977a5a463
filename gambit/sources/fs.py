"""Small file-system steps on any path that Spark reads (local, HDFS, S3A).

Spark reads and writes the data; these helpers only check for folders, list
them and write tiny marker files, through the session's own file-system client.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small UTF-8 marker file; fails if it already exists."""
    fs, p, _ = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their state under it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this job wrote itself earlier in the same run."""
    fs, p, _ = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df, label: str):
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, and the re-read table carries its real
    file size as statistics, so plans built on it in later rounds of an iterative
    job are estimated from data rather than from the compounded estimates of all
    earlier rounds. Returns (table, path).
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def write_once(df, target: str) -> bool:
    """Write ``df`` as Parquet to ``target`` exactly once, never deleting anything.

    The rows go to a fresh folder under the hidden ``_attempts`` folder beside
    ``target`` and are renamed into place only when complete, so ``target``
    either does not exist or holds one whole write. A second call finds it and
    writes nothing. Returns True when this call wrote it.
    """
    import uuid

    spark = df.sparkSession
    if exists(spark, target):
        return False
    parent, name = target.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    fs, src, jvm = _fs_and_path(spark, attempt)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(src, dst):
        if exists(spark, target):
            return False
        raise RuntimeError(f"could not move {attempt} to {target}")
    return True
