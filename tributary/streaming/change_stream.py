"""Run a function once per micro-batch of a change feed landing as Parquet files.

The feed folder is read as a file stream, oldest files first; the checkpoint records which
files were applied, and the function itself must skip versions it has already applied, so
that a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changes import VERSION


def folder_version() -> Column:
    """The version that a file's folder name states; NULL in a feed without such folders."""
    number = F.regexp_extract("_metadata.file_path", f"/{VERSION}=([0-9]+)/", 1)
    return F.when(number != "", number.cast("bigint"))


def with_version(feed: DataFrame) -> DataFrame:
    """``feed`` with the version from the rows, or else from the folder; a row without one fails."""
    missing = F.raise_error(F.lit("a change row has no version")).cast("bigint")
    return feed.withColumn(VERSION, F.coalesce(VERSION, folder_version(), missing))


def run_change_stream(
    spark: SparkSession,
    feed_dir: str,
    schema: str,
    checkpoint_path: str,
    apply: Callable[[DataFrame], object],
    max_files_per_trigger: int = 100,
) -> None:
    """Process every feed file not yet seen, one ``apply`` per batch, then stop."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(feed_dir)
    )
    query = (
        with_version(stream).writeStream.foreachBatch(lambda batch, _batch_id: apply(batch))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
