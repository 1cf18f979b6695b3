"""Fixed-layout CSV files streamed straight into a Parquet table with Spark's own file sink.

When every landed file has the same columns in the same order, Spark's CSV stream source with
a declared schema is enough: the file sink appends each micro-batch exactly once (its commit log
lives beside the data), the checkpoint records the files already read, and ``availableNow``
processes the backlog and stops. Files whose header differs need ``landing.LandingIngest``,
because this reader binds columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_csv_to_table(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    table_path: str,
    checkpoint_path: str,
    table_name: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Append every not-yet-read CSV file of ``source_dir`` to the Parquet table at ``table_path``.

    Each row carries the file it came from. With ``table_name`` the stream writes through the
    catalog table of that name (created at the path on first use).
    """
    stream = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(source_dir)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", table_path)
        .trigger(availableNow=True)
    )
    query = writer.toTable(table_name) if table_name else writer.start()
    query.awaitTermination()
    return spark.read.parquet(table_path)
