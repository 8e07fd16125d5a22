"""Write pages as WARC records into ZIP packages, and read single records back.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.cdxj`` with their offsets.  Both are stored in the ZIP
file as they are, so a reader finds them through the ZIP directory and fetches
byte ranges without unpacking anything.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import new_run_dir, read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payload bytes in a package, about.
PACKAGE_BYTES = 64 << 20
#: Bytes of records fetched as one range, about.
RANGE_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def warc_record(page: object, url: str | None, payload: bytes, refers_to: object) -> bytes:
    """One record.  A revisit keeps the HTTP header, with the payload's length, and names the response it repeats."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if page is not None:
        fields.append(("Page-ID", str(page)))
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", record_id(refers_to)),
            ("Refers-To-Page-ID", str(refers_to)),
        ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; the payload of a response is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length:")).split()[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": fields.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("Refers-To-Page-ID"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class _Package:
    """A package being written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.index, self.offset, self.taken = io.StringIO(), 0, 0

    def add(self, page: object, url: str | None, payload: bytes, refers_to: object) -> None:
        packer = zlib.compressobj(1, wbits=31)
        packed = packer.compress(warc_record(page, url, payload, refers_to)) + packer.flush()
        self.data.write(packed)
        self.index.write(json.dumps({"page": page, "offset": self.offset, "length": len(packed)}) + "\n")
        self.offset += len(packed)
        self.taken += len(payload)

    def close(self) -> str:
        self.data.close()
        self.zip.writestr(INDEX, self.index.getvalue())
        self.zip.close()
        self.out.close()
        return self.path


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the ``path`` of each package.

    ``folder`` must be on storage that all executors share.  Among pages with
    equal payloads of at least ``least_bytes`` bytes, that with the largest id
    is the response and the others revisit it; rows that repeat this id and
    payload are all responses, as are pages whose group has no id.  NULL pages
    have an empty payload.  A package left by a failed attempt is never listed.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    groups = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("page").alias("latest"), F.count("*").alias("n"))
    latest = stored(groups.where("n > 1 and latest is not null").select("digest", "latest"), "payloads")
    marked = rows.join(latest, "digest", "left")
    refers = F.when(F.col("page").eqNullSafe(F.col("latest")), None).otherwise(F.col("latest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for i in range(batch.num_rows):
                package = package or _Package(folder)
                package.add(*(batch.column(k)[i].as_py() for k in range(4)))
                if package.taken >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([package.close()])], ["path"])
                    package = None
        if package:
            yield pa.RecordBatch.from_arrays([pa.array([package.close()])], ["path"])

    return stored(marked.select("page", "url", "payload", refers.alias("refers")).mapInArrow(write, "path string"), "packages")


def zip_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the ZIP or ZIP64 directory at the end of the file."""
    size = source.size()
    tail = source.read_at(min(size, 65_557 + 20), size - min(size, 65_557 + 20))
    end = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", source.read_at(56, at), 32)
    directory, at, members = source.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name, extra, comment, offset = (
            struct.unpack_from("<H", directory, at + 10)[0],
            *struct.unpack_from("<IIHHH", directory, at + 20),
            struct.unpack_from("<I", directory, at + 42)[0],
        )
        more, wide = directory[at + 46 + name : at + 46 + name + extra], []
        while len(more) >= 4:
            kind, n = struct.unpack_from("<HH", more)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{n // 8}Q", more, 4))
            more = more[4 + n :]
        plain, packed, offset = (wide.pop(0) if x == 0xFFFFFFFF and wide else x for x in (plain, packed, offset))
        label = directory[at + 46 : at + 46 + name].decode()
        if method:
            raise ValueError(f"{label} is compressed; its ranges cannot be read")
        skip = struct.unpack("<HH", source.read_at(4, offset + 26))
        members[label] = (offset + 30 + sum(skip), packed)
        at += 46 + name + extra + comment
    return members


def _opened(path: str) -> pa.NativeFile:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def read_archives(packages: DataFrame) -> DataFrame:
    """Read all records of the packages whose ``path`` is given.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; ids are text, and a revisit has no payload.  The
    indexes are read first and cut into ranges, which are then dealt out evenly.
    A damaged record raises an error; no packages give no rows.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _opened(path) as source:
                    members = zip_members(source)
                    base, _ = members[DATA]
                    at, length = members[INDEX]
                    starts, sizes = [], []
                    for entry in map(json.loads, source.read_at(length, at).splitlines()):
                        if not sizes or base + entry["offset"] - starts[-1] >= RANGE_BYTES:
                            starts.append(base + entry["offset"])
                            sizes.append([])
                        sizes[-1].append(entry["length"])
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.list_(pa.int64()))], ["path", "start", "sizes"])

    fields = [(name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string()) for name in RECORD]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted in batch.to_pylist():
                with _opened(wanted["path"]) as source:
                    part = source.read_at(sum(wanted["sizes"]), wanted["start"])
                at, rows = 0, []
                for size in wanted["sizes"]:
                    rows.append(parse_record(zlib.decompress(part[at : at + size], wbits=31)))
                    at += size
                    if len(rows) == 200 or at == len(part):
                        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
                        rows = []

    schema = ", ".join(f"{name} {kind}" for name, kind in RECORD.items())
    found = packages.select("path").mapInArrow(ranges, "path string, start long, sizes array<long>")
    # With a number, adaptive execution does not put these few but heavy rows back into one task.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks, F.col("path"), F.col("start")).mapInArrow(records, schema)


#: Columns of the records read back.
RECORD = {"page_id": "string", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "string", "payload": "binary"}


def archive_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` on shared storage and list the records read back."""
    pages = read_table(spark, folder, "pages")
    read = read_archives(write_archives(pages, new_run_dir(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return read.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
