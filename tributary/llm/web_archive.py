"""Web pages as WARC archives: a writer whose files depend on the pages alone, and a reader.

Pages are cut into ranges of their ids, each range is sorted and written by one task, and a new
file begins once the current one has reached its compressed size. Headers and digests are made
anew from the content. A payload that several pages share is stored once; the other pages refer to
it. Tasks write under temporary names that no second attempt reuses; the files that count are
listed in a manifest, get their final names from it, and only then does the archive exist.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import MAX_BROADCAST_IDS, hashed_share, stored
from tributary.tables import load_table, work_dir

MIN_SHARED_BYTES = 1_000  # a shorter payload is stored with every page
SHARD_BYTES = 1 << 25  # of payload that a task writes, unless that makes too many shards
MAX_SHARDS = 20_000
SAMPLES_PER_SHARD = 50  # ids from which the ranges are taken
FILE_BYTES = 1 << 30  # compressed size from which a file ends
CAPTURED = "1970-01-01T00:00:00Z"  # for pages whose time of capture isn't known
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "shard int, part int, temporary string, name string, n_records long, n_bytes long, sha256 string"
RECORDS = "page_id long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


def with_originals(pages: DataFrame, min_shared: int) -> DataFrame:
    """(page_id, url, html, digest, original) of the pages; ``original`` is set where a larger id has the payload.

    Few originals are broadcast. Many are joined by digest, where adaptive execution splits a
    digest that very many pages have.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    copies = pages.where(F.octet_length("html") >= min_shared).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1 and original is not null").drop("n"), "shared-payloads")
    if copies.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS:
        copies = F.broadcast(copies)
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("original")), F.col("original"))
    return pages.join(copies, "digest", "left").withColumn("original", refers)


def shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Ascending ids at which a new shard begins, the same for the same pages however they are stored.

    They are quantiles of the ids that a hash picks, so only a bounded number reaches the driver.
    """
    total = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length("html")).alias("bytes")).first()
    shards = min(MAX_SHARDS, -(-(total["bytes"] or 0) // shard_bytes))
    if shards < 2:
        return np.zeros(0, np.int64)
    picked = pages.select(F.col("page_id").cast("long").alias("page_id")).where(hashed_share("page_id", shards * SAMPLES_PER_SHARD / total["n"]))
    ids = np.sort(picked.where("page_id is not null").toArrow().column("page_id").to_numpy())
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that a reader can start at any of them."""
    fields = [*fields, ("WARC-Block-Digest", digest_field(hashlib.sha1(block).digest())), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def digest_field(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, original: int | None, captured: str) -> bytes:
    """A response with the payload, or a revisit that has only its HTTP header and names the response."""
    own = f"urn:page:{'' if page_id is None else page_id}"
    target = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url) if url else own
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<{own}>"), ("WARC-Date", captured),
        ("WARC-Target-URI", target), ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", digest_field(digest)),
    ]
    if original is not None:
        return record([*fields, ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{original}>")], http)
    return record(fields, http + payload)


class ArchiveFile:
    """One file being written under a temporary name."""

    def __init__(self, folder: str, shard: int, part: int, captured: str) -> None:
        self.shard, self.part, self.name = shard, part, f"pages-{shard:05}-{part:05}.warc.gz"
        self.temporary = f"{self.name}.{uuid.uuid4().hex}"
        system, path = file_system(folder)
        system.create_dir(path)
        self.stream = system.open_output_stream(f"{path}/{self.temporary}", compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        info = b"software: tributary\r\nformat: WARC File Format 1.1\r\n"
        self.add(record([
            ("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{self.name}>"), ("WARC-Date", captured),
            ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields"),
        ], info))

    def add(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.records, self.bytes = self.records + 1, self.bytes + len(data)

    def close(self) -> dict:
        self.stream.close()
        return {
            "shard": self.shard, "part": self.part, "temporary": self.temporary, "name": self.name,
            "n_records": self.records, "n_bytes": self.bytes, "sha256": self.digest.hexdigest(),
        }


def write_archive(pages: DataFrame, path: str, min_shared: int = MIN_SHARED_BYTES, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``; returns the manifest.

    Of pages with equal payloads of at least ``min_shared`` bytes the one with the largest id is
    stored whole, the others as revisits. A null html is an empty payload, a null url is replaced
    by the page's own URN, and pages without an id are written too, first. Rows that repeat a page
    are repeated records. An empty table gives an archive without files. An archive that exists is
    never changed: writing to its folder again fails.
    """
    spark = pages.sparkSession
    system, root = file_system(path)
    if system.get_file_info(f"{root}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} already holds an archive")
    folder = f"{path}/unfinished-{uuid.uuid4().hex}"
    bounds = shard_bounds(pages, shard_bytes)
    shared = spark.sparkContext.broadcast(bounds)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right"), pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for shard, page_id, url, html, digest, original in zip(*batch.columns):
                shard = shard.as_py()
                if file and (file.shard != shard or file.bytes >= file_bytes):
                    done.append(file.close())
                    file = ArchiveFile(folder, shard, file.part + 1 if file.shard == shard else 0, captured)
                file = file or ArchiveFile(folder, shard, 0, captured)
                file.add(page_record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), original.as_py(), captured))
        if file:
            done.append(file.close())
            columns = {name: [d[name] for d in done] for name in done[0]}
            kinds = {"shard": pa.int32(), "part": pa.int32()}
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name)) for name, values in columns.items()})

    keyed = with_originals(pages, min_shared).select(shard_of("page_id").alias("shard"), "page_id", "url", "html", "digest", "original")
    dealt = keyed.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest", "url")
    files = stored(dealt.mapInArrow(write, FILES), "archive-files")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give the listed files their final names; a second attempt finds them renamed."""
        system, root = file_system(path)
        _, unfinished = file_system(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if system.get_file_info(f"{unfinished}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{unfinished}/{temporary}", f"{root}/{name}")
                elif system.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                    raise FileNotFoundError(f"{temporary} is gone and {name} does not exist")
            yield batch

    files.mapInArrow(finish, FILES).drop("temporary").write.parquet(f"{path}/manifest")
    if system.get_file_info(file_system(folder)[1]).type != fs.FileType.NotFound:
        system.delete_dir(file_system(folder)[1])  # what failed attempts of this run left behind
    return spark.read.parquet(f"{path}/manifest")


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise ValueError("the last record is cut off")


def header_fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_record(data: bytes) -> tuple | None:
    """The values of ``RECORDS`` for a page's record; raises if content and digests differ."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    block = rest[: int(fields["Content-Length"])]
    if len(rest) != len(block) + 4 or digest_field(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] == "warcinfo":
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")), int(header_fields(http)["Content-Length"])
    whole = fields["WARC-Type"] == "response"
    if whole and (hashlib.sha1(payload).digest() != digest or len(payload) != size):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return (
        page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], page_number(fields.get("WARC-Refers-To")),
        size, digest.hex(), payload if whole else None,
    )


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All page records of an archive written by ``write_archive``, checked against their digests.

    ``payload`` is null for revisits, and for all records without ``payloads``; size and digest are
    those of the whole payload.
    """
    names = [name.split()[0] for name in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in members(stream):
                        if row := read_record(data):
                            rows.append(row if payloads else (*row[:-1], None))
                            size += len(data)
                        if size >= 1 << 23:
                            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    files = spark.read.parquet(f"{path}/manifest").select("name")
    return files.repartition(max(1, min(MAX_SHARDS, files.count()))).mapInArrow(read, RECORDS)


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report, from the archive itself, how each one is stored."""
    path = work_dir(spark, "web-archive")
    write_archive(load_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
