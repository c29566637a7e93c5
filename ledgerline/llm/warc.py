"""Web archives (WARC 1.1) with one gzip member per record.

Pages with equal payloads are stored once: the page with the smallest id
gets a ``response`` record, the others ``revisit`` records that name it.
The reader goes through an archive from front to back, inflates it piece by
piece and holds one record at a time; it takes each record's length from
its header and checks both digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.keyfilter import key_filter, split_rows
from ledgerline.llm.store import open_folder
from ledgerline.llm.texts import in_small_batches, utf8
from ledgerline.session import new_output_dir

#: Bytes read from an archive at once.
PIECE = 1 << 16

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BrokenRecord(ValueError):
    """A record that is cut off, misframed or fails its digest."""


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """What follows the HTTP header."""
        return self.block.partition(b"\r\n\r\n")[2]

    def http_headers(self) -> dict[str, str]:
        return _headers(self.block.partition(b"\r\n\r\n")[0])


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The gzip member of one page; ``refers_to`` makes it a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": "<urn:page:null>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "WARC-Block-Digest": sha1_label(block),
        "WARC-Payload-Digest": sha1_label(payload),
    }
    if url is not None:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _members(archive: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn."""
    rest = archive.read(PIECE)
    while rest:
        inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflate.eof:
                if not rest and not (rest := archive.read(PIECE)):
                    raise BrokenRecord("the archive ends within a record")
                piece = inflate.decompress(rest)
                rest = inflate.unused_data
                yield piece

        yield pieces()
        rest = rest or archive.read(PIECE)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """The records of a gzipped archive in order, each checked."""
    for pieces in _members(archive):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            piece = next(pieces, None)
            if piece is None:
                raise BrokenRecord("a record without the end of its header")
            data += piece
        headers = _headers(bytes(data[:end]))
        length = int(headers["content-length"])
        for piece in pieces:
            data += piece
        block, tail = bytes(data[end + 4:end + 4 + length]), bytes(data[end + 4 + length:])
        if tail != b"\r\n\r\n":
            raise BrokenRecord(f"{headers.get('warc-record-id')} does not have the length it states")
        record = Record(headers, block)
        if headers.get("warc-block-digest", sha1_label(block)) != sha1_label(block):
            raise BrokenRecord(f"{headers.get('warc-record-id')} fails its block digest")
        if headers["warc-type"] == "response" and \
                headers.get("warc-payload-digest", "") not in ("", sha1_label(record.payload())):
            raise BrokenRecord(f"{headers.get('warc-record-id')} fails its payload digest")
        yield record


def _with_first_page(pages: DataFrame, id_col: str, url_col: str, html_col: str, revisit_bytes: int) -> DataFrame:
    """``id, url, html, refers_to``: the smallest id with the same payload, null for that page itself."""
    html = F.coalesce(pages[html_col], F.lit(""))
    # Two digests, as pages with equal SHA-1 can be made on purpose.
    rows = in_small_batches(pages).select(pages[id_col].alias("id"), pages[url_col].alias("url"), html.alias("html"),
                        F.concat(F.sha1(html), F.sha2(html, 256)).alias("digest"))
    shared = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    maybe, others = split_rows(rows, "digest", key_filter(shared, "digest"))
    refers = F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first"))
    return others.select("id", "url", "html", F.lit(None).cast("long").alias("refers_to")).union(
        maybe.join(shared, "digest", "left").select("id", "url", "html", refers.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to gzipped archives in ``folder``; returns ``archive, records``.

    The returned list is stored, so it names exactly the archives that
    finished tasks wrote, also if others were given up halfway. Payloads of
    under ``revisit_bytes`` bytes are stored each time.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, out, name, records = open_folder(folder), None, "", 0
        for batch in batches:
            ids, urls, refers = (batch.column(n).to_pylist() for n in ("id", "url", "refers_to"))
            for page_id, url, payload, refers_to in zip(ids, urls, utf8(batch.column("html")), refers):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                out.write(page_record(page_id, url, payload, refers_to, date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    spark = pages.sparkSession
    listing = new_output_dir(spark, "archives")
    _with_first_page(pages, id_col, url_col, html_col, revisit_bytes).mapInArrow(
        write, "archive string, records long").write.parquet(listing)
    return spark.read.parquet(listing)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per page record of the ``archives`` in ``folder``.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload``; the payload of a revisit is null.
    """
    def number(uri: str | None) -> int | None:
        found = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return None if found in ("", "null") else int(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows: list[tuple] = []
            held = 0
            with store.open_input_stream(name, compression=None) as archive:
                for record in read_records(archive):
                    head = record.headers
                    payload = record.payload() if head["warc-type"] == "response" else None
                    rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"),
                                 int(record.http_headers()["content-length"]),
                                 head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"],
                                 number(head.get("warc-refers-to")), payload))
                    held += len(record.block)
                    if held > 64 * PIECE:
                        yield batch_of(rows)
                        rows, held = [], 0
            yield batch_of(rows)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    files = max(1, archives.count())
    return archives.select("archive").repartition(files).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back.

    A null html counts as an empty payload and a null url is left out. Page
    ids name the records: of equal payloads a null id never is the response
    unless all ids are null, in which case each page is stored in full;
    repeated ids are kept as separate records. An empty table gives no rows.
    """
    folder = new_output_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, **options), folder)
