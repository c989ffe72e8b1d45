"""Writing web pages as WARC archives and reading archives back, damaged ones too.

Each record is a gzip member of its own. Pages with the same payload are stored
once; the others become revisit records that refer to it. The reader checks
every record. Where a check fails, it searches for the next member or version
line that holds a valid record, goes on from there, and reports the bytes it
had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.batches import bounded_slices
from trendlens.session import materialize

RECORDS_PER_FILE = 2_000
VERSION = b"WARC/1.1"
#: An empty gzip member. Spark's text writer puts a separator after each record, and this one is valid there.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff") + bytes.fromhex("03000000000000000000")
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r?\n")
VERSION_LINE = re.compile(rb"WARC/1\.\d\r?\n")
HEAD_END = re.compile(rb"\r?\n\r?\n")
DIGESTS = ("md5", "sha1", "sha256", "sha512")
STEP_BYTES = 1 << 14
DATE = "1970-01-01T00:00:00Z"

RECORD = (
    "path string, start long, end long, problem string, record_id long, record_type string, refers_to long,"
    " url string, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(record_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without it. Both state the payload's size and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.splitlines()[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}


def digest_fits(stated: str, block: bytes) -> bool | None:
    """Whether ``block`` has the stated digest, in base 32 or 16; None without one of a known kind."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in DIGESTS:
        return None
    digest = hashlib.new(kind.lower(), block).digest()
    return value.upper().rstrip("=") in (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())


def parse_record(data: bytes, start: int, digest_needed: bool = False) -> tuple[dict, int]:
    """The record at ``start`` and where it ends; ValueError names the check that failed."""
    end = HEAD_END.search(data, start)
    if not data.startswith(b"WARC/1.", start) or not end:
        raise ValueError("no record head")
    fields = _fields(data[start : end.start()])
    length, record_id = fields.get("content-length", ""), re.search(r"\d+", fields.get("warc-record-id", ""))
    if not length.isdigit() or not record_id:
        raise ValueError("incomplete head")
    stop = end.end() + int(length)
    block = data[end.end() : stop]
    if len(block) < int(length) or data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    fits = digest_fits(fields.get("warc-block-digest", ""), block)
    if fits is False:
        raise ValueError("wrong block digest")
    if fits is None and digest_needed:
        raise ValueError("no block digest in a damaged member")
    http = HEAD_END.search(block)
    payload = block[http.end() :] if http else block
    revisit = fields.get("warc-type") == "revisit"
    size = _fields(block[: http.start()]).get("content-length", "") if http else ""
    refers_to = re.search(r"\d+", fields.get("warc-refers-to", ""))
    return {
        "record_id": int(record_id[0]), "record_type": fields.get("warc-type"), "refers_to": int(refers_to[0]) if refers_to else None,
        "url": fields.get("warc-target-uri"), "payload_bytes": int(size) if revisit and size.isdigit() else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or sha1_base32(payload),
        "payload": None if revisit else payload,
    }, stop + 4


def inflate(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` holds, as far as it can be read, where reading ended, and the problem there."""
    rest = memoryview(data)[start:]
    unpacker = zlib.decompressobj(31)
    pieces, end = [], start
    try:
        while not unpacker.eof and end < len(data):  # in steps, as what follows the member is copied each time
            pieces.append(unpacker.decompress(rest[end - start : end - start + STEP_BYTES]))
            end = min(end + STEP_BYTES, len(data))
        return b"".join(pieces), end - len(unpacker.unused_data), None if unpacker.eof else "member cut short"
    except zlib.error:
        unpacker, content = zlib.decompressobj(31), bytearray()
    for at in range(0, len(rest), STEP_BYTES):
        before = unpacker.copy()
        try:
            content += unpacker.decompress(rest[at : at + STEP_BYTES])
        except zlib.error:
            break
    try:  # the step that failed, byte by byte
        while True:
            content += before.decompress(rest[at : at + 1])
            at += 1
    except zlib.error:
        return bytes(content), start + at, "damaged member"


def read_member(data: bytes, start: int) -> tuple[list[dict], int, str | None]:
    """All valid records of the gzip member at ``start``, where reading it ended, and the first problem.

    Where a member is damaged, only records with a fitting block digest are valid.
    """
    content, end, broken = inflate(data, start)
    records, at, problem = [], 0, None
    while at < len(content):
        try:
            record, at = parse_record(content, at, broken == "damaged member")
            records.append(record)
        except ValueError as error:
            problem = problem or str(error)
            following = VERSION_LINE.search(content, at + 1)
            at = following.start() if following else len(content)
    return records, end, broken or problem


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive with their places, and the gaps between them with the first problem.

    Records in a gzip member have the member's place. A member that lost some
    of its records is a gap too.
    """
    at, gap, problem, saved = 0, None, None, []
    while at < len(data):
        records, end, error = [], at, None
        if data.startswith(b"\x1f\x8b", at):
            records, end, error = read_member(data, at)
        else:
            try:
                record, end = parse_record(data, at)
                records = [record] if record not in saved else []  # a damaged member can hold plain bytes
            except ValueError as failed:
                error = str(failed)
        if error is None and gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from ({"start": at, "end": end, **record} for record in records)
        if error is None:
            at = end
            continue
        gap, problem = (at, error) if gap is None else (gap, problem)
        saved = records or saved
        following = BEGINNING.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, html) whose payload another page has too: page_id and refers_to, the largest such page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    seen = materialize(pages.select("page_id", F.sha2(payload, 256).alias("payload")), "page-payloads")
    groups = seen.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    shared = materialize(groups.drop("least"), "shared-payloads")
    return seen.join(shared, "payload").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new ``.warc.gz`` parts of ``folder``.

    A null html is an empty payload, a null url is left out. Of pages with equal
    payloads that with the largest page_id holds it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "html"):
            members = [
                gzip_member(make_record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8", "replace"), r["refers_to"])) for r in rows.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    rows = pages.select("page_id", "url", "html").where("page_id is not null").join(revisits(pages), "page_id", "left")
    members = rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    writer = members.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
    writer.option("maxRecordsPerFile", records_per_file).text(folder)
    path = pages.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(pages.sparkSession._jsc.hadoopConfiguration())
    for file in files.listStatus(path):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            files.rename(file.getPath(), file.getPath().suffix(".warc.gz"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, and a row for each gap of bytes without a valid record.

    Gaps have a ``problem`` and no record_id. Revisits have no payload but its
    size and digest. One file is read by one task, so files should fit memory.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD.split(","))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "content", 1):
            found = [{"path": rows.column("path")[0].as_py(), **record} for record in salvage(rows.column("content")[0].as_py())]
            for i in range(0, len(found), 500):
                yield pa.RecordBatch.from_pylist(found[i : i + 500], columns)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, RECORD)
