"""Web archives: writing pages as WARC records and reading damaged archives back.

Every record is a gzip member of its own. The reader checks each record; where
a check fails it looks for the next member or version line that starts a valid
record, goes on from there and reports the bytes it passed over. Members are read
as a stream and searched in the same way, so one damaged record does not take the
others of its member with it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import read_table
from roadcast.session import ship_package
from roadcast.sources.workspace import fresh_dir, written

LEAST_REVISIT = 1000
ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 20
PART = 1 << 14  # bytes uncompressed at a time
LARGEST = 1 << 28
MOST_TASKS = 20_000
VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("path string, offset long, bytes long, inside long, problem string, record_type string, record_id string, url string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode("utf-8", "replace")
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = row["refers_to"] is not None
    block = answer.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{row['payload_digest']}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, size, done = None, "", 0, []
        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 256) for r in batch.slice(i, 256).to_pylist()):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = squeeze.compress(_record(row, date)) + squeeze.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append(f"{folder}/{name}")
                    out = None
        if out is not None:
            out.close()
            done.append(f"{folder}/{name}")
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(done)], ["path"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (page_id, url, html) below ``folder``; returns the paths of the archives.

    A null html is an empty payload. Of equal payloads of at least 1000 bytes
    the page with the largest page_id is the response and the others revisit it.
    ``folder`` must be storage that every worker reaches. Archives that a lost
    or repeated task left behind are not among the paths returned.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("payload_digest"),
                         F.when(F.octet_length(html) >= LEAST_REVISIT, F.sha2(html, 256)).alias("same"))
    repeated = (pages.where("same is not null").groupBy("same").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("same", "first"))
    records = pages.join(repeated, "same", "left").select(
        "page_id", "url", "html", "payload_digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    return written(records.mapInArrow(_writer(folder, date), "path string"), "archive-paths")


class _Stored:
    """The bytes of a file from any place on, in small parts but read in large blocks."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.first, self.block = file, 0, b""

    def parts(self, at: int) -> Iterator[bytes]:
        while True:
            if not self.first <= at < self.first + len(self.block):
                self.file.seek(at)
                self.first, self.block = at, self.file.read(CHUNK)
            part = self.block[at - self.first:at - self.first + PART]
            if not part:
                return
            at += len(part)
            yield part


class _Window:
    """The part of a stream that is being looked at; ``at`` is its place in the stream."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.data, self.at = parts, bytearray(), 0

    def reach(self, size: int) -> bool:
        """Whether the stream goes on for so many bytes; they are then in ``data``."""
        while len(self.data) < size:
            part = next(self.parts, None)
            if part is None:
                return False
            self.data += part
        return True

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.at += size


def _measured(stored: Iterator[bytes]) -> tuple[int, str | None, bool]:
    """How many bytes of a gzip member can be read, what ends it early, and whether its content is in doubt."""
    inflate, length = zlib.decompressobj(31), 0
    for part in stored:
        before = inflate.copy()
        try:
            inflate.decompress(part)
        except zlib.error as error:
            for i in range(len(part)):
                try:
                    before.decompress(part[i:i + 1])
                except zlib.error:
                    break
                length += 1
            return length, str(error), True
        length += len(part) - len(inflate.unused_data)
        if inflate.eof:
            return length, None, False
    return length, "member cut short", False


def _inflated(stored: Iterator[bytes], length: int) -> Iterator[bytes]:
    inflate = zlib.decompressobj(31)
    for part in stored:
        yield inflate.decompress(part[:length])
        length -= len(part)
        if length <= 0:
            return


def _parse(window: _Window, largest: int) -> tuple[dict, int]:
    """The record at the start of the window and its length; ValueError if a check fails."""
    if not window.reach(len(VERSION)) or not window.data.startswith(VERSION):
        raise ValueError("no record header")
    stop, searched = -1, 0
    while stop < 0:
        stop = window.data.find(b"\r\n\r\n", max(searched - 3, 0))
        searched = len(window.data)
        if stop < 0 and (searched > CHUNK or not window.reach(searched + 1)):
            raise ValueError("no end of the record header")
    head = {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in window.data[:stop].decode("utf-8", "replace").split("\r\n")[1:])}
    declared = head.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", declared):
        raise ValueError("no content length")
    end = stop + 4 + int(declared)
    if int(declared) > largest:
        raise ValueError("record longer than the largest that is read")
    if not window.reach(end + 4) or window.data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record cut short or of another length")
    block, size = bytes(window.data[stop + 4:end]), None
    if head.get("content-type", "").startswith("application/http"):
        answer, _, block = block.partition(b"\r\n\r\n")
        found = re.search(rb"(?im)^content-length:\s*(\d+)", answer)
        size = int(found[1]) if found else None
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest:
        actual = hashlib.sha1(block)
        if digest.lower() != actual.hexdigest() and digest != base64.b32encode(actual.digest()).decode():
            raise ValueError("payload digest differs")
    bare = lambda name: head[name].strip("<>") if name in head else None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "url": head.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest or None,
            "payload_bytes": len(block) if size is None else size, "payload": block}, end + 4


def _member_rows(window: _Window, largest: int) -> Iterator[dict]:
    """The valid records of a member's content and the gaps between them, each with its place ``inside``."""
    gap, problem = None, ""
    while window.reach(1):
        try:
            record, length = _parse(window, largest)
        except ValueError as error:
            if gap is None:
                gap, problem = window.at, str(error)
            window.drop(1)
            while (found := window.data.find(VERSION)) < 0:
                window.drop(max(len(window.data) - len(VERSION) + 1, 0))  # a version line may lie across two parts
                if not window.reach(len(window.data) + 1):
                    window.drop(len(window.data))
                    break
            window.drop(max(found, 0))
            continue
        if gap is not None:
            yield {"inside": gap, "bytes": window.at - gap, "problem": problem}
            gap = None
        yield {"inside": window.at} | record
        window.drop(length)
    if gap is not None:
        yield {"inside": gap, "bytes": window.at - gap, "problem": problem}


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The next offset at which a member or a record may start; the file's size if there is none."""
    while at < size:
        file.seek(at)
        data = file.read(CHUNK)
        found = START.search(data)
        if found:
            return at + found.start()
        at += len(data) if at + len(data) >= size else len(data) - 7  # a start may lie across two reads
    return size


def salvage(file: pa.NativeFile, size: int, largest: int = LARGEST) -> Iterator[dict]:
    """Every valid record of an archive, and a row with a ``problem`` for every gap of unreadable bytes.

    A compressed member that fails gzip's own check counts only if at least two
    valid records are found in it: with one, its header may be what is damaged.
    """
    stored = _Stored(file)
    at, gap, problem = 0, None, ""
    while at < size:
        window = _Window(stored.parts(at))
        fault, least = None, 1
        if window.reach(len(MEMBER)) and window.data.startswith(MEMBER):
            length, fault, doubtful = _measured(stored.parts(at))
            least += doubtful
            rows = _member_rows(_Window(_inflated(stored.parts(at), length)), largest)
        else:
            try:
                record, length = _parse(window, largest)
                rows = iter([record])
            except ValueError as error:
                length, fault, rows = 0, str(error), iter(())
        held, valid = [], 0
        for row in rows:
            held.append({"offset": at, "bytes": length} | row)
            valid += "problem" not in row
            if valid >= least:
                if gap is not None:
                    yield {"offset": gap, "bytes": at - gap, "problem": problem}
                    gap = None
                yield from held
                held.clear()
        if valid >= least:
            yield from held
            at += length
            if fault is None or at >= size:
                continue
            at -= 8  # where a member's last bytes are missing, the next one's first were read in their place
        if gap is None:
            gap, problem = at, fault or next((row["problem"] for row in held if "problem" in row), "empty member")
        at = _next_start(file, at + 1, size)
    if gap is not None:
        yield {"offset": gap, "bytes": size - gap, "problem": problem}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string()))
                       for n, k in (c.split() for c in RECORDS.split(", "))])
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        store, name = open_store(path)
        rows, held = [], 0
        with store.open_input_file(name) as file:
            for row in salvage(file, file.size()):
                rows.append(row | {"path": path})
                held += len(row.get("payload") or b"") + 500
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


def read_archives(paths: DataFrame) -> DataFrame:
    """Records and quarantined gaps of the archives in column ``path``.

    Rows with a ``problem`` are gaps: path, offset and bytes tell where they
    lie; a gap in the content of a compressed member has the member's offset, its
    place ``inside`` the content and its uncompressed length. All others are
    records that passed every check. Archives may be compressed by record, as a
    whole, or not at all. A record of more than 256 MB is reported as a gap. Each
    archive is a task of its own; beyond 20,000 archives a task reads several.
    """
    ship_package(paths.sparkSession)
    tasks = min(max(paths.count(), 1), MOST_TASKS)  # a stated number, or Spark would merge the few short rows into one task
    return paths.select("path").repartition(tasks).mapInArrow(_read, RECORDS)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: payload size, digest, and which page holds a repeated payload."""
    paths = write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "archives"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(.*)$", 1).try_cast("long")
    return read_archives(paths).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
