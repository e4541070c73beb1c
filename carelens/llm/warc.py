"""WARC archives of web pages, and a normaliser for monolithic gzip files.

A record can only be read on its own if it is a gzip member of its own.  Some
archives are compressed as one stream instead.  The normaliser inflates such a
file once, from start to end, writes every record as its own member, and puts
a sidecar index beside the new file: one line per record with its offset,
length, id and type.

Pages with the same payload are stored once.  The others become revisit
records that name the stored one and carry only the HTTP header.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import open_file, scratch_folder, stored, write_file

#: Payload bytes after which a new archive is begun, and from which copies are stored once.
ARCHIVE_BYTES, LEAST_SHARED = 64_000_000, 1000
GZIP = 31  # zlib's window bits for the gzip format
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the HTTP response that delivered a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{ID}{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{ID}{refers_to}>"}
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def header(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Fields of the header at a position, lower-cased names, and where it ends."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def split_records(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC data into its records."""
    held = bytearray()
    need = 0  # bytes before which it's no use to look again
    for block in blocks:
        held += block
        while len(held) > need and (end := held.find(b"\r\n\r\n")) >= 0:
            fields, start = header(bytes(held[:end + 4]))
            need = start + int(fields["content-length"]) + 4
            if len(held) < need:
                need -= 1
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends within a record ({len(held)} bytes left)")


def inflated(uri: str) -> Iterator[bytes]:
    """A gzip file's content in blocks, whether it has one member or many."""
    with open_file(uri) as file:
        stream = zlib.decompressobj(GZIP)
        while data := file.read(1 << 20):
            while data:
                yield stream.decompress(data, 1 << 22)
                data = stream.unconsumed_tail
                if stream.eof:
                    data, stream = stream.unused_data, zlib.decompressobj(GZIP)


def normalise(uri: str, target: str) -> int:
    """Rewrite an archive with a gzip member per record, and its index."""
    index: list[str] = []

    def members() -> Iterator[bytes]:
        at = 0
        for one in split_records(inflated(uri)):
            packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            member = packer.compress(one) + packer.flush()
            fields, _ = header(one)
            index.append(json.dumps({"offset": at, "length": len(member), "id": fields["warc-record-id"], "type": fields["warc-type"]}) + "\n")
            at += len(member)
            yield member

    write_file(target, members())
    write_file(f"{target}.index", [line.encode() for line in index])
    return len(index)


def read_record(archive, entry: dict) -> dict:
    """Read one record by its index entry, and check its payload's digest."""
    data = zlib.decompress(archive.read_at(entry["length"], entry["offset"]), GZIP)
    fields, start = header(data)
    http, body = header(data, start)
    payload = data[body:start + int(fields["content-length"])]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {entry['id']} is damaged")
    number = lambda name: None if (i := fields.get(name, "").strip("<>").removeprefix(ID)) in ("", "None") else int(i)
    return {"page_id": number("warc-record-id"), "payload_bytes": int(http["content-length"]), "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"), "payload": payload}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)`` in monolithic gzip files; returns their uris.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, that of the largest
    page_id is stored.  A null html is an empty payload; a page without an id
    is always stored whole, and so is each of several rows with the largest id.
    """
    html = F.coalesce("html", F.lit(""))
    page = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = stored(
        page.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select(F.col("digest").alias("same"), "first"), "warc-copies")
    planned = page.join(shared, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, uris = TaskContext.get().partitionId(), []
        packer, packed, size = zlib.compressobj(6, zlib.DEFLATED, GZIP), [], 0

        def close() -> None:
            nonlocal packer, packed, size
            uris.append(f"{folder}/whole-{part:06d}-{len(uris):05d}.warc.gz")
            write_file(uris[-1], [*packed, packer.flush()])
            packer, packed, size = zlib.compressobj(6, zlib.DEFLATED, GZIP), [], 0

        for batch in batches:
            for page_id, url, text, digest, refers_to in zip(*(c for c in batch.columns), strict=True):
                payload = text.as_py().encode()
                packed.append(packer.compress(record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date)))
                size += len(payload) + 1
                if size >= ARCHIVE_BYTES:
                    close()
        if size:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(uris, pa.string())], ["uri"])

    return stored(planned.mapInArrow(write, "uri string"), "warc-files")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives of ``archives(uri)`` into ``folder``; returns the new uris."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = []
            for uri in batch.column(0).to_pylist():
                targets.append(f"{folder}/{uri.rpartition('/')[2]}")
                normalise(uri, targets[-1])
            yield pa.RecordBatch.from_arrays([pa.array(targets, pa.string())], ["uri"])

    return stored(spread(archives).mapInArrow(rewrite, "uri string"), "warc-files")


def spread(archives: DataFrame) -> DataFrame:
    """Deal file names out to tasks; few names would otherwise share one."""
    return archives.select("uri").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "uri")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their indexes."""
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with open_file(f"{uri}.index") as lines, open_file(uri) as archive:
                    entries = [json.loads(line) for line in lines.read().splitlines()]
                    rows = [{k: v for k, v in read_record(archive, entry).items() if k in kinds} for entry in entries]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    return spread(archives).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive all pages, normalise the archives and describe what they hold."""
    folder = scratch_folder(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/whole"), f"{folder}/members"))
