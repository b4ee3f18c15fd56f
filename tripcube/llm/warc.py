"""Web archives (WARC 1.1): one gzip member per record.

The reader goes through an archive in order and never holds more than one
record: it inflates a member piece by piece, frames the block by its
Content-Length and checks the payload against its digest.  The writer stores a
payload with one page id; pages with an equal one become revisit records that
refer to it.  A page that was crawled again has several records under its id,
so a revisit's payload is the one with its page id and its digest.

Archives lie on any storage that pyarrow can open and all executors reach.  On S3
(``s3a://`` as well) pyarrow takes keys and region from the usual AWS variables.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.session import shared_dir, stored

#: Payloads under this many bytes are always stored again.
LEAST_REVISIT = 1000
PIECE = 1 << 16
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
                 "payload_digest string, valid boolean, payload binary")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record, compressed: a response, or a revisit without its payload.
    A page without an id gets a random record id."""
    name = uuid.uuid4().urn if page_id is None else f"{PAGE_ID}{page_id}"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or name, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": UNCHANGED}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as its inflated pieces; a member has to
    be used up before the next."""
    rest = file.read(PIECE)

    def inflated() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            if not rest:
                raise EOFError("the archive ends inside a record")
            piece = unpacker.decompress(rest, PIECE)
            rest = unpacker.unconsumed_tail or unpacker.unused_data or (b"" if unpacker.eof else file.read(PIECE))
            yield piece
        rest = rest or file.read(PIECE)

    while rest:
        yield inflated()


def _header_end(pieces: Iterator[bytes], held: bytes) -> tuple[dict[str, str], bytes]:
    """Read named fields up to an empty line; what follows it comes back."""
    while b"\r\n\r\n" not in held:
        held += next(pieces)
    head, _, rest = held.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def read_records(file: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """Every record of an archive in order, as a row of RECORD_SCHEMA.

    ``valid`` says that the block has the length and the payload the digest
    that the record states; of a revisit, whose payload lies elsewhere, length
    and digest are the stated ones.  A file that ends inside a record, or is no
    gzip file, raises an error."""
    for pieces in members(file):
        fields, held = _header_end(pieces, b"")
        left = length = int(fields["content-length"])
        revisit, http = fields["warc-type"] == "revisit", {}
        if fields.get("content-type", "").startswith("application/http"):
            before = len(held)
            counted = 0

            def counting(pieces=pieces):
                nonlocal counted
                for piece in pieces:
                    counted += len(piece)
                    yield piece

            http, rest = _header_end(counting(), held)
            left -= before + counted - len(rest)
            held = rest
        digest, size, kept = hashlib.sha1(), 0, []
        trailer = b""
        while True:
            payload, trailer = held[:left], trailer + held[left:]
            left -= len(payload)
            digest.update(payload)
            size += len(payload)
            if keep_payload:
                kept.append(payload)
            if (held := next(pieces, None)) is None:
                break
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(stated).hex() if stated else None
        framed = left == 0 and trailer == b"\r\n\r\n" and length >= 0
        name = lambda field: fields[field].strip("<>") if field in fields else None
        yield {"record_id": name("warc-record-id"), "record_type": fields["warc-type"],
               "target_uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"),
               "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
               "payload_digest": stated if revisit else digest.hexdigest(),
               "valid": framed and (revisit or stated in (None, digest.hexdigest())),
               "payload": b"".join(kept) if keep_payload and not revisit else None}


def arrow_uri(uri: str) -> str:
    """An address as pyarrow knows it: Hadoop has other names for S3."""
    scheme, sign, path = uri.partition("://")
    return f"s3://{path}" if sign and scheme in ("s3a", "s3n") else uri


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(arrow_uri(uri))


def with_holders(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` once, as (page_id, url, html, refers_to): the
    largest id among pages with an equal payload of at least LEAST_REVISIT
    bytes, or null where the row has that id itself."""
    # Small payloads get keys of another length, which are in no list of digests.
    alone = F.unhex(F.hex(F.xxhash64("page_id", "url")))
    digest = F.when(F.octet_length("html") >= LEAST_REVISIT, F.unhex(F.sha1("html"))).otherwise(alone)
    keyed = pages.select("page_id", "url", "html", digest.alias("digest"))
    holders = (keyed.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return (keyed.join(holders.select("digest", "holder"), "digest", "left")
            .select("page_id", "url", "html", other.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in
    ``folder`` and return their paths as a stored table (path, records).

    Null pages have an empty payload, null addresses stand as the page's id.
    A file that a lost task left behind is in no table, so nothing reads it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _opened(folder)
        storage.create_dir(base, recursive=True)
        file, path, count, size = None, "", 0, 0
        told = lambda: pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])
        for batch in batches:
            for i in range(len(batch)):
                page, url, html, refers_to = (column[i].as_py() for column in batch.columns)
                if file is None:
                    path, count, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = storage.open_output_stream(path, compression=None)
                record = record_bytes(page, url, (html or "").encode(), refers_to)
                file.write(record)
                count, size = count + 1, size + len(record)
                if size >= file_bytes:
                    file.close()
                    file = None
                    yield told()
        if file is not None:
            file.close()
            yield told()

    return stored(with_holders(pages).mapInArrow(write, "path string, records bigint"), "warc-files")


def read_archives(spark: SparkSession, folder: str, files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the archives at ``files.path`` in ``folder``'s storage,
    one task reading a file from its beginning to its end."""
    kind = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                      ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("valid", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = _opened(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with storage.open_input_stream(path, compression=None) as file:
                    for record in read_records(file, keep_payload):
                        rows.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the session's shared folder and say how each was
    kept, as read back from the archives: page_id, payload_bytes,
    payload_digest, record_type, refers_to (a page_id) and valid."""
    spark = pages.sparkSession
    folder = shared_dir(spark, "warc")
    found = read_archives(spark, folder, write_archives(pages, folder), keep_payload=False)
    page = lambda name: F.when(F.startswith(name, F.lit(PAGE_ID)), F.substring(name, len(PAGE_ID) + 1, 20).try_cast("long")).alias(name)
    return (found.select(page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "valid")
            .withColumnRenamed("record_id", "page_id"))
