"""Where landed files break the schema they are loaded under, so that it can be corrected.

The report needs no second look at the files: an ingest in ``rescue`` mode keeps their headers in
its header log, and values without a place in the schema in the rescue column.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.streaming.landing import LandingIngest


def schema_drift(ingest: LandingIngest) -> DataFrame:
    """One row per problem and column: files, values, and the first file to arrive with it.

    ``unknown_column``: headers name a column that the schema lacks; ``missing_column``: they lack
    one of its columns; ``bad_value``: values don't convert to its type. Names compare regardless
    of case. Files with only a header count as well, empty files don't. All values of the rescue
    column are counted once.
    """
    if ingest.options.mode != "rescue" or not ingest.options.rescue_column:
        raise ValueError("schema drift is read from an ingest in rescue mode with a rescue column")
    stored = ingest.store.current()
    names = [name for name, _ in stored[1]] if stored else []
    declared = F.array(*(F.lit(name) for name in names)).cast("array<string>")
    lower = lambda column_names: F.transform(column_names, F.lower)
    known = F.array_contains(lower(declared), F.lower("column_name"))

    headers = ingest.headers()
    unknown = headers.select("file_name", "landed_at", F.explode("column_names").alias("column_name")).where(~known)
    absent = F.filter(declared, lambda name: ~F.array_contains(lower(F.col("column_names")), F.lower(name)))
    missing = headers.select("file_name", "landed_at", F.explode(absent).alias("column_name"))
    values = (
        ingest.table()
        .select("file_name", F.col("_landed_at").alias("landed_at"),
                F.explode(F.from_json(ingest.options.rescue_column, "map<string,string>")).alias("column_name", "value"))
        .groupBy("file_name", "landed_at", "column_name")
        .agg(F.count("*").alias("n_values"))
        .select(F.when(known, "bad_value").otherwise("unknown_column").alias("problem"), "*")
    )
    found = values
    for problem, columns in (("unknown_column", unknown), ("missing_column", missing)):
        found = found.unionByName(columns.select(F.lit(problem).alias("problem"), "*", F.lit(0).cast("bigint").alias("n_values")))

    spelling = F.create_map(*chain.from_iterable((F.lit(name.lower()), F.lit(name)) for name in names)).cast("map<string,string>")
    return (
        found.groupBy("problem", F.lower("column_name").alias("key"), "file_name")
        .agg(F.sum("n_values").alias("n_values"), F.min(F.struct("landed_at", "file_name", "column_name")).alias("first"))
        .groupBy("problem", "key")
        .agg(F.count("*").alias("n_files"), F.sum("n_values").alias("n_values"), F.min("first").alias("first"))
        .select("problem", F.coalesce(spelling[F.col("key")], "first.column_name").alias("column_name"),
                "n_files", "n_values", F.col("first.file_name").alias("first_file"))
    )
