"""File readers.

Spark's CSV reader binds columns by position and, when told to infer types, makes one extra
pass over the data. Header-only reads keep every value as text; parsing is then done with
explicit expressions (see ``tributary.functions``), which is the safe choice for exported files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.tables import literal_path


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """CSV with a header: columns named from it, every value kept as text.

    An empty field reads as NULL; outer spaces are kept. ``multiline`` allows quoted values
    holding line breaks, at the price of reading each file in a single task, so it is off
    unless the files need it.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header and column types inferred from the values (one extra pass).

    Integers that overflow 32 bits infer as bigint and ``yyyy-MM-dd`` text as date. The
    inference pass reads every value unless ``sampling_ratio`` is below 1.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("preferDate", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv_declared(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV under a declared schema, bound by position like any plain file read.

    The first line of each file is skipped as a header. Extra fields are dropped, missing
    ones and values that fail to convert are NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Delimited text through the generic loader: header on, no type inference."""
    return spark.read.format("csv").option("header", True).option("sep", sep).load(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema; a field absent from an object is NULL."""
    return spark.read.format("json").load(path)


def folder_inventory(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file in ``folder``: path, size in bytes and modification time.

    Uses the ``binaryFile`` source without its ``content`` column, so no file body is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", F.col("length").alias("size_bytes"), "modificationTime")
    )


def landing_inventory(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    pattern: str = "*.csv",
) -> DataFrame:
    """One row per file of a landing folder: arrival time, line count, size and header.

    Lines are counted, not interpreted; ``size_bytes`` is the stored file size. The arrival
    time comes from an arrival log ``(file_name, landed_at)`` when one is kept, else from the
    file's modification time. Zero-byte files are invisible to Spark's file sources and are
    not listed.
    """
    from tributary.streaming.landing import relative_name

    # Lines as the text source splits them: one large file is counted by many tasks. Within a
    # split rows keep their order, so the first line is the one with the smallest
    # (split start, row id); one aggregation pass fixes both.
    lines = (
        spark.read.format("text")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(literal_path(folder))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    out = lines.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("file_size").cast("bigint").alias("size_bytes"),
        F.min_by("value", F.struct("block_start", "_id")).alias("header"),
    ).select(
        relative_name(F.col("path"), folder).alias("file_name"),
        "modified_at",
        "n_lines",
        "size_bytes",
        F.regexp_replace("header", "\r$", "").alias("header"),
    )
    if arrivals is not None:
        out = out.join(arrivals.select("file_name", "landed_at").distinct(), "file_name", "left")
        landed = F.coalesce("landed_at", "modified_at")
    else:
        landed = F.col("modified_at")
    return out.select(
        "file_name",
        landed.alias("landed_at"),
        "n_lines",
        (F.col("n_lines") - 1).alias("n_data_lines"),
        "size_bytes",
        "header",
    )
