"""WARC archives: writing pages, making whole-file gzip archives seekable, and reading them back.

Many archives are a single gzip stream, in which no record can be reached
without inflating all before it. ``normalise_archives`` inflates such a stream
once, writes each record as a gzip member of its own, as the format asks for,
and puts an index with the place of every record next to the archive. Readers
then start anywhere, so Spark can split one archive over many tasks.

Files are written by the tasks themselves, under a temporary name first, so
a task that runs again replaces its own files and nothing else. Any file system that pyarrow
can open by URI will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tripscope.session import checkpoint_root

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 23
RECORD_URN = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string"


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri("s3:" + uri.partition(":")[2] if uri.startswith(("s3a:", "s3n:")) else uri)


@contextmanager
def _new_file(uri: str):
    """A file that appears under its name only when it is complete."""
    system, path = _file_system(uri)
    attempt = f"{path}.attempt-{TaskContext.get().taskAttemptId()}"
    with system.open_output_stream(attempt, compression=None) as file:
        yield file
    system.move(attempt, path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_URN}{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page, as whole-file gzip streams of up to about a gigabyte.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    smallest id is stored in full as a response and the others as revisits
    of it. A null payload is empty; a null URL leaves out its header; rows with a null id are
    not written. Returns the archives written: (archive string, records long).
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload")).where("id IS NOT NULL").withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("id").alias("first"))
    stored = pages.join(first, "digest").withColumn("refers_to", F.when(
        (F.col("id") != F.col("first")) & (F.octet_length("payload") >= least_revisit_bytes), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "refers_to")), strict=True))
        row, number = next(rows, None), 0
        while row:
            name, records = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz", 0
            with _new_file(name) as file, gzip.GzipFile(fileobj=file, mode="wb", compresslevel=6, mtime=0) as stream:
                while row and (records == 0 or file.tell() < ARCHIVE_BYTES):
                    stream.write(_record(row[0], row[1], row[2].encode(), row[3], date))
                    row, records = next(rows, None), records + 1
            number += 1
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    return stored.select("id", "url", "payload", "refers_to").mapInArrow(write, "archive string, records long").checkpoint()


def _read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Header fields by lower-case name, the header as it stands, and the block; None at the end or at a cut-off record."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    head, fields = [line], {}
    while line.strip():
        line = stream.readline()
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    if not line:
        return None
    size = int(fields["content-length"])
    block = stream.read(size)
    return (fields, b"".join(head), block) if len(block) == size else None


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzipped archives with a member for each record, and an index file beside each.

    ``archives`` names the files in column ``archive``; each is read once, from start to end,
    with one record in memory at a time. Of an archive that breaks off, the complete records are kept. Returns the index:
    (archive, offset, length, record_type, record_id), one row for each record.
    """
    checkpoint_root(archives.sparkSession)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (name for batch in batches for name in batch["archive"].to_pylist()):
            target, index, offset = f"{folder}/{source.rpartition('/')[2]}", [], 0
            system, path = _file_system(source)
            with _new_file(target) as file, system.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                while True:
                    try:
                        record = _read_record(stream)
                    except EOFError:
                        record = None
                    if record is None:
                        break
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = pack.compress(record[1] + record[2] + b"\r\n\r\n") + pack.flush()
                    file.write(member)
                    index.append((target, offset, len(member), record[0].get("warc-type", ""), record[0].get("warc-record-id", "")))
                    offset += len(member)
            with _new_file(f"{target}.index") as file:
                file.write("".join("\t".join(map(str, row)) + "\n" for row in index).encode())
            yield pa.RecordBatch.from_pydict({"archive": [target], "records": [len(index)]})

    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    spark = archives.sparkSession
    names = archives.select("archive").distinct()
    n = names.count()
    if not n:
        return spark.createDataFrame([], INDEX_SCHEMA)
    names.repartition(min(n, 100_000)).mapInArrow(rewrite, "archive string, records long").checkpoint()
    return spark.read.csv(f"{folder}/*.index", sep="\t", schema=INDEX_SCHEMA, quote="")


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point at.

    Returns (record_id long, record_type, url, payload_bytes long, payload_digest, refers_to long, payload binary). A
    revisit has no payload of its own: its size and digest are those in its headers. For
    a response both are taken from the payload as read.
    """
    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").removeprefix(RECORD_URN)) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, data, start = None, None, b"", 0
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = []
                for archive, offset, length in zip(*(part[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                    if archive != name:
                        system, path = _file_system(archive)
                        name, file, data = archive, system.open_input_file(path), b""
                    if not start <= offset <= offset + length <= start + len(data):
                        file.seek(offset)
                        data, start = file.read(max(length, READ_BYTES)), offset
                    member = zlib.decompress(data[offset - start:offset - start + length], 31)
                    head, _, rest = member.partition(b"\r\n\r\n")
                    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
                    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
                    size, digest, kind = len(payload), _digest(payload), fields["warc-type"]
                    if kind == "revisit":
                        size = int(http.lower().partition(b"content-length:")[2].split()[0])
                        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
                    rows.append((number(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), size, digest,
                                 number(fields.get("warc-refers-to")), payload))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"])

    return index.mapInArrow(read, "record_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary")
