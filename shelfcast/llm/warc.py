"""WARC archives: writing pages with revisit records, and a salvaging reader.

Each record is a gzip member of its own. The reader checks each member's
checksum, and each record's version line, headers, length, closing lines and
payload digest. After a failed check it searches for the next place where a
valid member or version line begins, goes on from there, and reports the
bytes between as a quarantined gap. So damage costs the records it touches
and no others.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import new_file, one_task_each, open_file
from shelfcast.llm.tokens import _rows
from shelfcast.session import stored, work_dir

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 100
#: Bytes of an archive before the next one is begun.
FILE_BYTES = 1 << 28
STEP = 1 << 20
GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")

FILES = "path string, n_records long"
RECORDS = (
    "path string, offset long, length long, kind string, record_type string, page_id long, target_uri string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary, reason string"
)


def _record(page_id, url, html: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + html
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:  # control and non-ASCII characters would break the header line
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a smaller page_id also has."""
    own = pages.select("page_id", _digest().alias("digest"), F.octet_length("html").alias("bytes")).filter(F.col("bytes") >= least)
    # Counted before the join, so that a payload on very many pages is one row of the small side.
    first = own.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return own.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _digest():
    return F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into .warc.gz files below `folder`; returns the files.

    pages: rows with page_id (integer), url and html; other columns are
    ignored. Of pages with equal payloads of at least REVISIT_BYTES, the one
    with the smallest page_id is a response and the others revisit it. A null
    html is an empty payload, a null url leaves out the header. Pages with a
    null page_id are responses. Rows that repeat a page_id with the same
    payload have records of the same kind. An empty table gives no files.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _digest().alias("digest"))
    rows = rows.join(revisits(pages), ["page_id", "digest"], "left")

    def write(batches):
        out, path, n, size = None, "", 0, 0
        for batch in batches:
            for values in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, refers_to = (v.as_py() for v in values)
                if out is None:
                    (path, out), n, size = new_file(folder, ".warc.gz"), 0, 0
                member = zlib.compressobj(6, wbits=31)
                data = member.compress(_record(page_id, url, html.encode(), digest, refers_to, date)) + member.flush()
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield _rows(FILES, [(path, n)])
        if out:
            out.close()
            yield _rows(FILES, [(path, n)])

    return stored(rows.mapInArrow(write, FILES), "warc-files")


class _Source:
    """Bytes of a large file by position, read a step at a time."""

    def __init__(self, file):
        self.file, self.size, self.at, self.held = file, file.size(), 0, b""

    def get(self, at: int, n: int = STEP) -> bytes:
        """At most `n` bytes from `at`; fewer only at the end of the file."""
        if not self.at <= at <= at + n <= self.at + len(self.held):
            self.file.seek(at)
            self.at, self.held = at, self.file.read(max(n, STEP))
        return self.held[at - self.at : at - self.at + n]

    def find(self, pattern: re.Pattern, at: int) -> int:
        """Where `pattern` (16 bytes at most) next matches from `at`, or the end of the file."""
        while at < self.size:
            if hit := pattern.search(self.get(at, STEP)):
                return at + hit.start()
            at += max(1, STEP - 16)
        return self.size


def _member(source: _Source, at: int) -> tuple[bytes, int, str | None]:
    """(content, length, what is wrong) of the gzip member at `at`; a damaged one gives its content up to the damage."""
    tool, parts, used = zlib.decompressobj(wbits=31), [], 0
    while not tool.eof:
        data = source.get(at + used, 1 << 16)
        if not data:
            return b"".join(parts), used, "cut short"
        try:
            parts.append(tool.decompress(data))
        except zlib.error as e:
            return b"".join(parts), used, str(e)
        used += len(data) - len(tool.unused_data)
    return b"".join(parts), used, None


def _parse(source, at: int) -> tuple[dict, bytes, int]:
    """(headers, block, length) of the record at `at`; fails unless every check holds."""
    data, n = source.get(at, 1 << 13), 1 << 13
    while (end := data.find(b"\r\n\r\n")) < 0 and len(data) == n and n < STEP and VERSION.match(data):
        n *= 2
        data = source.get(at, n)
    if end < 0 or not VERSION.match(data):
        raise ValueError("no version line" if not VERSION.match(data) else "headers do not end")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in data[:end].decode("utf-8", "replace").split("\r\n")[1:])}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no length")
    length = end + 4 + int(headers["content-length"])
    if at + length + 4 > source.size or source.get(at + length, 4) != b"\r\n\r\n":
        raise ValueError("length is wrong")
    return headers, source.get(at + end + 4, length - end - 4), length + 4


class _Held:
    """The same reading as _Source, for bytes in memory."""

    def __init__(self, data: bytes):
        self.data, self.size = data, len(data)

    def get(self, at: int, n: int) -> bytes:
        return self.data[at : at + n]


def _describe(headers: dict, block: bytes) -> tuple:
    """(record_type, page_id, target_uri, refers_to, payload_bytes, payload_digest, payload)."""
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    kind, said = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha256:")
    payload, http = block, ""
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http = http.decode("utf-8", "replace")
    if kind == "revisit":
        full = re.search(r"(?im)^content-length:\s*(\d+)", http)
        size, digest = int(full[1]) if full else None, said or None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if re.fullmatch("[0-9a-f]{64}", said) and said != digest:
            raise ValueError("payload differs from its digest")
    return kind, page("warc-record-id"), headers.get("warc-target-uri"), page("warc-refers-to"), size, digest, payload


def _inside(content: bytes, sound: bool) -> Iterator[tuple | str]:
    """Records of a member's content, and what is wrong where some can't be read.

    Without a valid checksum (`sound`), a record counts only if its payload has the digest it states.
    """
    held, at, wrong = _Held(content), 0, None
    while at < held.size:
        try:
            headers, block, n = _parse(held, at)
            record = _describe(headers, block)
            if not sound and (record[0] == "revisit" or not headers.get("warc-payload-digest", "").endswith(record[5])):
                raise ValueError("no digest to prove it")
        except ValueError as e:
            wrong = wrong or str(e)
            ahead = VERSION.search(content, at + 1)
            at = ahead.start() if ahead else held.size
            continue
        if wrong:
            yield wrong
            wrong = None
        yield record
        at += n
    if wrong:
        yield wrong


def salvage(file) -> Iterator[tuple]:
    """(offset, length, description or None, reason) of each record and each gap of an archive, in order.

    A gap has no description. Offsets and lengths count bytes of the file as
    stored; records and gaps that share a gzip member share its place. Records
    before the damage in a member that can't be unpacked to its end come before
    the gap that begins with it.
    """
    source, at, gap, reason = _Source(file), 0, None, None
    begins = re.compile(re.escape(GZIP) + b"|" + VERSION.pattern)
    while at < source.size:
        if source.get(at, 3) == GZIP:
            content, length, wrong = _member(source, at)
            found = list(_inside(content, wrong is None))
        else:
            try:
                headers, block, length = _parse(source, at)
                found, wrong = [_describe(headers, block)], None
            except ValueError as e:
                found, wrong = [], str(e)
        if wrong:
            yield from ((at, length, x, None) for x in found if isinstance(x, tuple))
            gap, reason = (at, wrong) if gap is None else (gap, reason)
            at = source.find(begins, at + 1)
            continue
        if gap is not None:
            yield gap, at - gap, None, reason
            gap = None
        yield from ((at, length, x, None) if isinstance(x, tuple) else (at, length, None, x) for x in found)
        at += length
    if gap is not None:
        yield gap, source.size - gap, None, reason


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records and gaps of the archives that the column `path` lists.

    kind is record or gap; a gap has offset, length and the reason of the
    first failed check. payloads=False leaves the payload column null.
    """

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for offset, length, x, reason in salvage(open_file(path)):
                    *about, payload = x or (None,) * 7
                    rows.append((path, offset, length, "record" if x else "gap", *about, payload if payloads else None, reason))
                    held += len(payload or b"") if payloads else 1000
                    if held > 1 << 24:
                        yield _rows(RECORDS, rows)
                        rows, held = [], 0
                yield _rows(RECORDS, rows)

    return one_task_each(files.select("path")).mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages`, read the archives back, and describe the record of each page."""
    files = write_warc(pages, work_dir(pages.sparkSession, "warc"))
    records = read_warc(files, payloads=False).filter("kind = 'record'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
