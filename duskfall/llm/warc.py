"""Web archives in which every record can be read on its own.

An archive written as one gzip stream must be inflated from its start to reach any record. The
normaliser inflates each such file once, writes every record as a gzip member of its own and
lists where the members are in an index beside the archive. Files are processed as streams:
a task holds one record at a time.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LEAST_SHARED_BYTES = 100
CHUNK = 1 << 16
INDEX_SUFFIX = ".index.csv"
INDEX = "file string, offset bigint, length bigint, record_id string, record_type string"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def _record(kind: Column, headers: list[Column], body: Column) -> Column:
    size = F.octet_length(body).cast("string")
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, *headers,
                    F.lit("\r\nContent-Type: application/http; msgtype=response"
                          "\r\nContent-Length: "), size, F.lit("\r\n\r\n"), body)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write a record per page to gzip files below ``folder``, each one stream.

    Of pages with the same payload of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    smallest id is stored and the others refer to it. A null payload is empty; rows that repeat
    the stored page are stored too; pages without an id are never referred to.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20")
                        .alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256),
                             "n_bytes": F.octet_length("payload")})
    shared = (rows.where(F.col("n_bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.count("*").alias("n"), F.min("order").cast("string").alias("stored_id"))
              .where("n > 1").select(F.col("digest").alias("shared"), "stored_id"))
    key = F.when(F.col("n_bytes") >= LEAST_SHARED_BYTES, F.col("digest")).otherwise(
        F.concat(F.lit("-"), F.coalesce("id", F.lit(""))))  # spreads small payloads
    found = rows.withColumn("key", key).join(shared, F.col("key") == F.col("shared"), "left")
    again = F.col("stored_id").isNotNull() & ~F.col("stored_id").eqNullSafe(F.col("id"))
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    common = [header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")),
                                                F.lit(">"))),
              header("WARC-Target-URI", F.col("url")),
              header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
              header("Payload-Length", F.col("n_bytes").cast("string"))]
    refers = header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("stored_id"), F.lit(">")))
    profile = header("WARC-Profile", F.lit(
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    found.select(
        F.when(again, _record(F.lit("revisit"), [*common, refers, profile], F.lit(HTTP_HEAD)))
        .otherwise(_record(F.lit("response"), common,
                           F.concat(F.lit(HTTP_HEAD), F.col("payload")))).alias("value")
    ).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a path as Spark writes it, which escapes nothing."""
    if re.match(r"\w+:/", path):
        path = quote(re.sub(r"^file:/*", "file:///", path), safe="/:@")
    return fs.FileSystem.from_uri(path)


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, all of which must be complete."""
    inflater = None
    while data := stream.read(CHUNK):
        while data:
            inflater = inflater or zlib.decompressobj(31)
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = None
    if inflater:
        raise ValueError("the archive is cut off")


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an archive's content."""
    held = bytearray()
    size = None
    for chunk in chunks:
        held += chunk
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\nContent-Length:\s*(\d+)", held[:end], re.IGNORECASE)
                if not length:
                    raise ValueError("a record has no Content-Length")
                size = end + 4 + int(length[1]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held.strip():
        raise ValueError("the archive ends within a record")


def parse_headers(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip()
              for name, _, value in (line.partition(":") for line in lines)}
    return fields, rest[:int(fields["content-length"])]


def _normalise_file(source: str, target_folder: str) -> None:
    """Write the archive and its index under a temporary name first, so that a task that is
    run again replaces whole files by equal ones. The name ends in a digest of the source's path,
    as archives in different folders may be named alike."""
    stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", os.path.basename(source))
    digest = hashlib.sha256(source.encode()).hexdigest()[:16]
    name = f"{re.sub(r'[^0-9A-Za-z.-]', '_', stem).lstrip('._')}-{digest}.warc.gz"
    system, folder = _open(target_folder)
    system.create_dir(folder, recursive=True)
    own = f"{folder}/.{uuid.uuid4().hex}"
    rows, offset = [], 0
    from_system, path = _open(source)
    with (from_system.open_input_stream(path, compression=None) as stream,
          system.open_output_stream(own, compression=None) as out):
        for record in split_records(_inflated(stream)):
            fields, _ = parse_headers(record)
            deflater = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = deflater.compress(record) + deflater.flush()
            out.write(member)
            rows.append(f"{name},{offset},{len(member)},{fields.get('warc-record-id', '')},"
                        f"{fields.get('warc-type', '')}\n")
            offset += len(member)
    with system.open_output_stream(own + "i") as index:
        index.write("".join(rows).encode())
    system.move(own, f"{folder}/{name}")
    system.move(own + "i", f"{folder}/{name}{INDEX_SUFFIX}")


def normalise(spark: SparkSession, source_folder: str, target_folder: str) -> DataFrame:
    """Rewrite all gzip archives below a folder record by record, one file per task, and return
    the index: ``file``, ``offset``, ``length``, ``record_id`` and ``record_type``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.gz").load(source_folder).select("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                _normalise_file(path, target_folder)
            yield batch

    n_files = files.count()
    if not n_files:
        return spark.createDataFrame([], INDEX)
    files.repartitionByRange(n_files, "path").mapInArrow(run, "path string").count()
    return read_index(spark, target_folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).option("pathGlobFilter", f"*{INDEX_SUFFIX}").csv(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index lists, each read from its place. ``payload`` is what follows the
    HTTP headers; digest and length are those of the payload, or for a revisit those stated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, source = None, None
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(low, 256).to_pylist():
                    if row["file"] != name:
                        name, source = row["file"], system.open_input_file(f"{root}/{row['file']}")
                    source.seek(row["offset"])
                    rows.append(_read_record(source.read(row["length"])))
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("record_id", pa.string()), ("record_type", pa.string()),
                    ("target_uri", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())]))

    return index.select("file", "offset", "length").mapInArrow(run, RECORDS)


def _read_record(member: bytes) -> dict:
    fields, body = parse_headers(zlib.decompress(member, 31))
    payload = body.partition(b"\r\n\r\n")[2]
    kind = fields["warc-type"]
    if kind == "revisit":
        payload = None
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        n_bytes = int(fields["payload-length"])
    else:
        digest, n_bytes = hashlib.sha256(payload).hexdigest(), len(payload)
    return {"record_id": fields["warc-record-id"], "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": n_bytes, "payload": payload}
