"""Locating input tables and the shared work area that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can reach it, so written tables and stream checkpoints survive the loss
    of any one machine. Jobs never fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # Set at run time with SparkContext.setCheckpointDir rather than in the conf.
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tributary/{job}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, job: str) -> str:
    """Create a new catalog database whose managed tables live under a fresh work folder.

    A new location per run means an earlier run's leftover files can never block a write.
    """
    location = work_dir(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/warehouse'")
    return name


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name the Parquet folder ``path`` in the catalog (an external table) and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def literal_path(path: str) -> str:
    """``path`` with glob characters escaped, for folders whose names are not patterns."""
    out = path.replace("\\", "\\\\")
    for ch in "*?[]{}":
        out = out.replace(ch, "\\" + ch)
    return out


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Later steps then see the same rows in the same blocks, and a lost executor costs a re-read.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
