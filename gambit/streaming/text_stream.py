"""A word count over commentary documents that is kept current while they land in a folder.

Spark's file stream takes the landed files in their order of arrival, and the counts are a stateful streaming
aggregation: they live in the query's checkpoint, from which it resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gambit.plans.jobs import words
from gambit.sources import fs

LANDED_TEXT_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("line_no", LongType()), StructField("value", StringType()),
])

#: Files are read however old they are; by default, those a week older than the newest one are left out.
ANY_AGE = "36500d"


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Stream of landed lines, whole files at a time, oldest file first."""
    return (spark.readStream.schema(LANDED_TEXT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("maxFileAge", ANY_AGE)
            .parquet(landing_dir))


def running_word_count(lines: DataFrame) -> DataFrame:
    """(word, n) over a stream of text lines."""
    return words(lines, "value").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_running_result(result: DataFrame, result_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation in Parquet under ``result_dir``.

    Each trigger writes the whole current result into ``result_dir/epoch=N``
    (written once, renamed into place when complete) and the latest epoch is
    the current result.
    """

    def write_epoch(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch, f"{result_dir.rstrip('/')}/epoch={batch_id:012d}")

    writer = (result.writeStream.outputMode("complete").foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_result(spark: SparkSession, result_dir: str) -> DataFrame | None:
    """The latest complete epoch written by ``start_running_result``, or None before the first."""
    epochs = [n for n in fs.list_names(spark, result_dir) if n.startswith("epoch=")]
    if not epochs:
        return None
    return spark.read.parquet(f"{result_dir.rstrip('/')}/{max(epochs)}")


def stream_word_count(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 64) -> DataFrame:
    """(word, n) over all documents landed so far; called again, it goes on from its state."""
    counts = running_word_count(landed_lines(spark, landing_dir, files_per_batch))
    start_running_result(counts, f"{state_dir}/result", f"{state_dir}/checkpoint").awaitTermination()
    return current_result(spark, f"{state_dir}/result").select("word", F.col("n").cast("bigint"))
