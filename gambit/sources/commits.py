"""A log of commits for tables that are made of whole folders.

A job first writes its data into new folders under a root. One small commit file then names them, so that readers see
all of them or none. A job that stops before its commit leaves folders that no reader looks at.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gambit.sources import fs

ENTRY = StructType([
    StructField("number", LongType()),
    StructField("folder", StringType()),
    StructField("inputs", StringType()),
    StructField("files", ArrayType(LongType())),
])


def new_folder() -> str:
    """Name, below the root, of a data folder that does not exist yet."""
    return f"data/{uuid.uuid4().hex}"


def log(spark: SparkSession, root: str) -> DataFrame:
    """All commits under ``root``, one row each; none before the first."""
    if not fs.list_names(spark, f"{root}/commits"):
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).json(f"{root}/commits")


def folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed data folders, oldest first."""
    return [f"{root}/{r.folder}" for r in log(spark, root).select("number", "folder").orderBy("number").collect()]


def parts(spark: SparkSession, folders: list[str], name: str, every: int) -> DataFrame | None:
    """What these commits have written under ``name``; None before the first.

    Each commit adds a part. Every so many commits, one also holds the sum so far, as ``name``_total, which stands for the parts before.
    """
    summed = len(folders) // every * every
    paths = [f"{f}/{name}" for f in folders[summed:]] + ([f"{folders[summed - 1]}/{name}_total"] if summed else [])
    return spark.read.parquet(*paths) if paths else None


def commit(spark: SparkSession, root: str, number: int, folder: str, inputs: str | None = None,
           files: list[int] | None = None) -> None:
    """Add commit ``number``. Fails if another job has written a commit of that number in the meantime."""
    entry = {"number": number, "folder": folder, "inputs": inputs, "files": files}
    fs.write_small_text(spark, f"{root}/commits/{number:012d}.json", json.dumps(entry))
