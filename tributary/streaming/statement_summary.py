"""Monthly spend, credit and balance kept current as statement lines stream in.

A stateful streaming aggregation keyed by (year, month): its state holds one row per month,
so it stays small however many lines arrive, and late lines for an earlier month update that
month. The complete result is written as a new snapshot after each batch; the state store and
the file source's checkpoint make every line count exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tributary.plans.statements import monthly_summary
from tributary.sources.snapshots import SnapshotTable


def run_monthly_summary_stream(
    spark: SparkSession,
    lines_dir: str,
    schema: str,
    checkpoint_path: str,
    out: SnapshotTable,
    max_files_per_trigger: int = 100,
) -> None:
    """Fold every statement-line file not yet seen into the summary, then stop."""
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(lines_dir)
    )
    query = (
        monthly_summary(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: out.write(batch, applied_version=batch_id))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
