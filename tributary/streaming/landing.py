"""Incremental ingestion of CSV files landing in a folder, with schema inference and drift.

Spark's CSV reader binds columns by position, so a file whose header reorders, drops or adds
columns would be misread without an error. This stream therefore reads new files as lines
(``text`` source, split like any file scan, so one huge file is spread over many tasks), numbers
each file's lines, takes line 1 as the file's header, parses the other lines with ``from_csv``
into positional text fields, and binds fields to columns **by header name, case-insensitively**.
The bindings are planned on the driver from the batch's distinct headers (one short line per
file), so the per-row work is a single projection of ``CASE`` expressions.

* The file source's checkpoint records which files were processed: a restart ingests no file
  twice and a run with no new file adds nothing. ``availableNow`` processes the backlog and stops.
* The schema is inferred from the first file once, stored (see ``schema_store``) and then only
  widened; a declared schema replaces inference and hints override inferred types.
* Each micro-batch is written to its own partition of the sink with dynamic overwrite, so a
  replayed batch replaces its earlier attempt instead of duplicating rows.

Drift modes for columns the schema lacks: ``addNewColumns`` adds them as strings, ``rescue``
keeps their values in the rescue column, ``failOnNewColumns`` stops with an error at the first
file bringing one (earlier files are written), ``none`` drops them. With a declared schema the
default is ``none``, without one ``addNewColumns``. A value that fails to
convert is NULL; its raw text goes to the rescue column when there is one.
"""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from tributary.functions.parsing import ISO_DATE_PATTERN, parse_integer_text
from tributary.streaming.schema_store import SchemaStore
from tributary.tables import literal_path

MODES = ("addNewColumns", "rescue", "failOnNewColumns", "none")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
HEADER_SCHEMA = "file_name string, landed_at timestamp_ntz, column_names array<string>"
SPLIT_SCHEMA = (
    "path string, block_start bigint, file_name string, landed_at timestamp_ntz, header string, shift bigint"
)
INT32 = (-(2**31), 2**31 - 1)
# By default Spark looks up a batch's files in one task per file, and counts opening a file as reading
# 4 MB, which makes a task of a few landed files. A task's start costs more than many lookups or files.
# A batch's shuffles are small, whatever number of partitions the session keeps for its large tables; a
# batch with large files still gets more tasks, as the rebalance before its write splits large partitions.
RUN_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.files.openCostInBytes": "64k",
}


class SchemaEvolutionError(RuntimeError):
    """A file brought columns outside the stored schema under ``failOnNewColumns``."""


@dataclass
class IngestOptions:
    mode: str | None = None
    declared_schema: str | None = None
    schema_hints: str | None = None
    rescue_column: str | None = "_rescued_data"
    max_files_per_trigger: int = 1000
    file_glob: str = "*.csv"

    def __post_init__(self):
        if self.mode is None:
            self.mode = "none" if self.declared_schema else "addNewColumns"
        if self.mode not in MODES:
            raise ValueError(f"unknown schema evolution mode {self.mode!r}; use one of {MODES}")
        for text in (self.declared_schema, self.schema_hints):
            if text is not None:
                StructType.fromDDL(text)  # fail early on a hint that is not DDL


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]


def parse_header(text: str) -> list[str]:
    """Column names of a header line (comma-separated, double quotes allowed)."""
    text = text.rstrip("\r").lstrip("﻿")
    return next(csv.reader(io.StringIO(text)), [])


def text_fields(line: str, n: int) -> Column:
    """The first ``n`` fields of a CSV line as text. A quote inside quotes is doubled, a backslash
    is an ordinary character, and a blank line has only NULL fields."""
    return F.from_csv(line, ", ".join(f"_c{i} string" for i in range(n)), {"escape": '"'})


def convert(raw: Column, dtype: str) -> Column:
    """Raw text to ``dtype``; text that does not convert is NULL."""
    if dtype == "string":
        return raw
    if dtype in INTEGER_TYPES:
        return parse_integer_text(raw, dtype)
    if dtype == "date":
        return F.when(raw.rlike(ISO_DATE_PATTERN), raw.try_cast("date"))
    return raw.try_cast(dtype)


def read_landing_stream(spark: SparkSession, source_dir: str, options: IngestOptions) -> DataFrame:
    """Lines of new files in the landing folder as a stream, with their file and split."""
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", options.file_glob)
        .option("maxFilesPerTrigger", options.max_files_per_trigger)
        .load(literal_path(source_dir))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
        )
    )


def relative_name(path: Column, source_dir: str) -> Column:
    """The file path below ``source_dir``, decoded (file metadata paths are URI-encoded)."""
    root = source_dir.rstrip("/")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    marker = root + "/"
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.substring(decoded, F.locate(marker, decoded) + F.lit(len(marker)), F.lit(1 << 30))


def with_line_ids(scan: DataFrame) -> DataFrame:
    """Tag each line of a plain file scan with ``monotonically_increasing_id``.

    A scan of a fixed file list has the same partitions and row order every time it is
    computed, so the ids are reproducible: callers cache the tagged lines for speed, and a
    cached partition lost with its executor is recomputed with the same ids.
    """
    return scan.withColumn("_id", F.monotonically_increasing_id())


def batch_files(tagged: DataFrame, source_dir: str, arrivals: DataFrame | None = None) -> list[dict]:
    """The files of a batch, each with its name, arrival, header (line 1) and splits.

    ``tagged`` holds lines as the text source reads them, with ``_id`` from ``with_line_ids``. One
    row per file split reaches the driver. A split lies inside one partition and keeps its order
    there, so ``splits`` needs only what to add to an id for the line's number in its file: pairs of
    the split's start and that number. With an arrival log only this batch's files are looked up.
    """
    splits = tagged.groupBy("path", "block_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_id").alias("first"),
        F.min("modified_at").alias("landed_at"),
        F.when(F.col("block_start") == 0, F.min_by("value", "_id")).alias("header"),
    )
    files, n_before = {}, 0
    rows = splits.withColumn("file_name", relative_name(F.col("path"), source_dir)).collect()
    for r in sorted(rows, key=lambda r: (r["path"], r["block_start"])):
        if r["path"] not in files:
            n_before = 0
            files[r["path"]] = {
                "path": r["path"], "file_name": r["file_name"], "landed_at": r["landed_at"],
                "header": (r["header"] or "").removesuffix("\r"), "splits": [],
            }
        files[r["path"]]["splits"].append((r["block_start"], n_before - r["first"] + 1))
        n_before += r["n"]
    if arrivals is None or not files:
        return list(files.values())
    names = pa.table({"file_name": [f["file_name"] for f in files.values()]})
    wanted = F.broadcast(tagged.sparkSession.createDataFrame(names))
    logged = {}
    for r in arrivals.select("file_name", "landed_at").join(wanted, "file_name", "left_semi").distinct().collect():
        logged.setdefault(r["file_name"], []).append(r["landed_at"])
    return [
        f | {"landed_at": at or f["landed_at"]} for f in files.values() for at in logged.get(f["file_name"], [None])
    ]


def number_lines(tagged: DataFrame, files: list[dict]) -> DataFrame:
    """The lines of the given files with file name, arrival, header and 1-based line number."""
    splits = [
        (f["path"], start, f["file_name"], f["landed_at"], f["header"], shift)
        for f in files for start, shift in f["splits"]
    ]
    names = [field.split()[0] for field in SPLIT_SCHEMA.split(", ")]
    columns = pa.Table.from_arrays([pa.array(c) for c in zip(*splits)], names)
    table = tagged.sparkSession.createDataFrame(columns, SPLIT_SCHEMA)
    return tagged.join(F.broadcast(table), ["path", "block_start"]).select(
        "file_name",
        "landed_at",
        "header",
        (F.col("_id") + F.col("shift")).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def infer_types(lines: DataFrame, header: str) -> list[tuple[str, str]]:
    """Types of one file's columns: all-integer text is int (bigint if any value exceeds 32
    bits), anything else string. One aggregate over that file's data lines."""
    names = parse_header(header)
    n = len(names)
    fields = text_fields("line", n)
    parsed = lines.select(fields.alias("f"))
    aggs = []
    for i in range(n):
        v = F.nullif(F.col(f"f._c{i}"), F.lit(""))
        as_long = parse_integer_text(v, "bigint")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & as_long.isNull()).alias(f"bad{i}"),
            F.min(as_long).alias(f"lo{i}"),
            F.max(as_long).alias(f"hi{i}"),
        ]
    stats = parsed.agg(*aggs).first()
    out = []
    for i, name in enumerate(names):
        if stats[f"n{i}"] == 0 or stats[f"bad{i}"] > 0:
            out.append((name, "string"))
        elif INT32[0] <= stats[f"lo{i}"] and stats[f"hi{i}"] <= INT32[1]:
            out.append((name, "int"))
        else:
            out.append((name, "bigint"))
    return out


def apply_hints(columns: list[tuple[str, str]], hints: str | None) -> list[tuple[str, str]]:
    if not hints:
        return columns
    hinted = {name.lower(): dtype for name, dtype in ddl_columns(hints)}
    return [(name, hinted.get(name.lower(), dtype)) for name, dtype in columns]


class LandingIngest:
    """One ingestion stream: landing folder -> parsed rows -> sink, with its own checkpoint,
    schema folder and table folder (never shared between streams)."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        table_path: str,
        checkpoint_path: str,
        schema_path: str,
        options: IngestOptions | None = None,
        arrivals: DataFrame | None = None,
        headers_path: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.table_path = table_path.rstrip("/")
        self.checkpoint_path = checkpoint_path
        self.store = SchemaStore(spark, schema_path)
        self.options = options or IngestOptions()
        # Optional arrival log (file_name, landed_at); without it a file's modification time
        # is its arrival time.
        self.arrivals = arrivals
        # Optional folder that records the columns of every file, also of those without rows.
        self.headers_path = headers_path
        self._projections = {}  # columns already built, by the headers and the schema they bind

    # --- schema ---------------------------------------------------------------------------
    def _resolve_schema(self, tagged: DataFrame, ordered: list) -> tuple[int, list[tuple[str, str]]]:
        stored = self.store.current()
        if stored is not None:
            return stored
        opts = self.options
        if opts.declared_schema:
            columns = ddl_columns(opts.declared_schema)
        else:
            first = ordered[0]
            first_lines = number_lines(tagged, [first]).where("line_no > 1")
            columns = apply_hints(infer_types(first_lines, first["header"]), opts.schema_hints)
        self.store.save(0, columns)
        return 0, columns

    # --- one micro-batch ------------------------------------------------------------------
    def parse_batch(self, batch: DataFrame):
        """Parsed rows of the batch's files in arrival order, the files in that order, under
        ``failOnNewColumns`` the error to raise once the earlier files are written, and the
        cached frames (to release after the rows are written)."""
        tagged = with_line_ids(batch).persist(StorageLevel.MEMORY_AND_DISK)
        files = batch_files(tagged, self.source_dir, self.arrivals)
        # An empty file has no header and no rows; it neither sets nor widens the schema.
        ordered = sorted(
            (f for f in files if parse_header(f["header"])), key=lambda f: (f["landed_at"], f["file_name"])
        )
        if not ordered:
            return None, [], None, [tagged]
        version, columns = self._resolve_schema(tagged, ordered)
        opts = self.options
        error = None
        keep = ordered
        known = {name.lower() for name, _ in columns}
        for pos, r in enumerate(ordered):
            seen, new = set(), []
            for name in parse_header(r["header"]):
                if name.lower() not in known and name.lower() not in seen:
                    seen.add(name.lower())
                    new.append(name)
            if not new:
                continue
            if opts.mode == "addNewColumns":
                hinted = dict(apply_hints([(n, "string") for n in new], opts.schema_hints))
                columns = columns + [(n, hinted[n]) for n in new]
                known |= {n.lower() for n in new}
                version += 1
                self.store.save(version, columns)
            elif opts.mode == "failOnNewColumns":
                error = SchemaEvolutionError(
                    f"file {r['file_name']} brings new column(s) {', '.join(new)} "
                    "outside the stored schema"
                )
                keep = ordered[:pos]
                break
        rows = self._bind(tagged, keep, columns) if keep else None
        return rows, ordered, error, [tagged]

    def _bind(self, tagged: DataFrame, files: list, columns: list[tuple[str, str]]) -> DataFrame:
        headers = sorted({r["header"] for r in files})
        layout = (tuple(headers), tuple(columns))
        if layout not in self._projections:
            self._projections = {layout: self._projection(headers, columns)}
        fields, out = self._projections[layout]
        data = number_lines(tagged, files).where("line_no > 1").withColumn("_f", fields)
        return data.select(*out, "file_name", "line_no", F.col("landed_at").alias("_landed_at"))

    def _projection(self, headers: list[str], columns: list[tuple[str, str]]) -> tuple[Column, list[Column]]:
        """A line's fields as text, and the table's columns taken from them by header."""
        opts = self.options
        rescue = opts.rescue_column if opts.mode != "none" else None
        width = max(len(parse_header(h)) for h in headers)
        fields = text_fields("line", max(width, 1))

        def field(i: int) -> Column:
            return F.nullif(F.col(f"_f._c{i}"), F.lit(""))

        bindings = {h: {} for h in headers}  # header -> lower name -> (position, spelling)
        for h in headers:
            for i, name in enumerate(parse_header(h)):
                bindings[h].setdefault(name.lower(), (i, name))
        raw, out = {}, []
        for name, dtype in columns:
            expr = None
            for h in headers:
                hit = bindings[h].get(name.lower())
                if hit is not None:
                    expr = (F.when(F.col("header") == F.lit(h), field(hit[0])) if expr is None
                            else expr.when(F.col("header") == F.lit(h), field(hit[0])))
            raw[name] = expr if expr is not None else F.lit(None).cast("string")
            out.append(convert(raw[name], dtype).cast(dtype).alias(name))
        if rescue:
            known = {name.lower() for name, _ in columns}
            typed = {name.lower(): dtype for name, dtype in columns}
            per_header = None
            for h in headers:
                pairs = []
                for low, (i, spelling) in bindings[h].items():
                    if low in known and typed[low] != "string":
                        v = field(i)
                        pairs += [F.lit(spelling), F.when(v.isNotNull() & convert(v, typed[low]).isNull(), v)]
                    elif low not in known and opts.mode == "rescue":
                        pairs += [F.lit(spelling), field(i)]
                m = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
                per_header = (F.when(F.col("header") == F.lit(h), m) if per_header is None
                              else per_header.when(F.col("header") == F.lit(h), m))
            kept = F.map_filter(per_header, lambda k, v: v.isNotNull())
            out.append(F.when(F.size(kept) > 0, F.to_json(kept)).alias(rescue))
        return fields, out

    def _append(self, rows: DataFrame, batch_id: int, path: str | None = None) -> None:
        # Spark puts a number into the code it generates, which every executor would then compile anew
        # for each batch; a text stays outside the code.
        (
            rows.withColumn("_batch_id", F.lit(str(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id")
            .parquet(path or self.table_path)
        )

    def _record_headers(self, files: list, batch_id: int) -> None:
        """Keep each file's column names; of names that differ only in case the first counts."""
        column_names = []
        for r in files:
            names = {}
            for name in parse_header(r["header"]):
                names.setdefault(name.lower(), name)
            column_names.append(list(names.values()))
        rows = pa.table({
            "file_name": [r["file_name"] for r in files],
            "landed_at": [r["landed_at"] for r in files],
            "column_names": column_names,
        })
        self._append(self.spark.createDataFrame(rows, HEADER_SCHEMA).coalesce(1), batch_id, self.headers_path)

    def headers(self) -> DataFrame:
        """File, arrival and column names of every file read so far that has a header."""
        if not self.headers_path:
            raise ValueError("this ingest keeps no headers; give it a headers_path")
        try:
            return self.spark.read.schema(HEADER_SCHEMA).parquet(self.headers_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], HEADER_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows, files, error, cached = self.parse_batch(batch)
        try:
            if self.headers_path and files:
                self._record_headers(files, batch_id)
            if rows is not None:
                self.sink(rows, batch_id)
        finally:
            for df in cached:
                df.unpersist()
        if error is not None:
            raise error

    def sink(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch's rows to the table folder (idempotent per batch id).

        Many small landed files are gathered into few larger ones.
        """
        self._append(rows.hint("rebalance"), batch_id)

    # --- running --------------------------------------------------------------------------
    def run(self) -> None:
        """Process every file not yet ingested, then stop (``availableNow`` trigger)."""
        before = {name: self.spark.conf.get(name) for name in RUN_SETTINGS}
        for name, value in RUN_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            query = (
                read_landing_stream(self.spark, self.source_dir, self.options)
                .writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint_path)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        except StreamingQueryException as err:
            found = re.search(r"SchemaEvolutionError: (.*outside the stored schema)", str(err))
            if found:
                raise SchemaEvolutionError(found.group(1)) from err
            raise
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)

    def table(self) -> DataFrame:
        """Everything ingested so far; older rows read NULL in later-added columns.

        Before any row lands the table is empty, with the stored columns (if a schema is
        stored yet) and the lineage columns.
        """
        current = self.store.current()
        columns = current[1] if current else []
        rescue = self.options.rescue_column
        if self.options.mode == "none":
            rescue = None
        try:
            rows = self.spark.read.option("mergeSchema", True).parquet(self.table_path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            ddl = ", ".join(
                [f"`{n}` {t}" for n, t in columns]
                + ([f"`{rescue}` string"] if rescue else [])
                + ["file_name string", "line_no int", "_landed_at timestamp_ntz", "_batch_id int"]
            )
            return self.spark.createDataFrame([], ddl)
        extra = [c for c in (rescue,) if c and c in rows.columns]
        cols = [
            (F.col(f"`{n}`") if n in rows.columns else F.lit(None).cast(t)).alias(n)
            for n, t in columns
        ]
        return rows.select(*cols, *extra, "file_name", "line_no", "_landed_at", "_batch_id")
