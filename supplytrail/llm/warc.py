"""WARC archives of web pages with an index, and reading selected records back.

Every task writes archives of its own and returns an index row for each record: archive, offset,
length, URL and digest. Readers start from the index: they sort the wanted records by place, read
neighbouring ones with one request, and never scan an archive. Each record is a gzip member of its
own, as is usual for ``.warc.gz``.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.llm.text import join_same

INDEX = (
    "page_id long, url string, digest string, record_type string, refers_to long, "
    "archive string, offset long, length long"
)
EPOCH = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member holding a response record, or a revisit record if ``refers_to`` is given.

    A revisit repeats the payload's length and digest, not the payload.
    """
    revisit = refers_to is not None
    # Line breaks in an address would end the header.
    address = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {address}')}>",
        f"WARC-Date: {EPOCH}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {'' if page_id is None else page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [f"WARC-Profile: {PROFILE}", f"X-Refers-To-Page-ID: {refers_to}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict[str, str | int | bytes]:
    """The headers of a record in lower case, with the payload it carries under ``payload``."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length: "))
    return fields | {"payload": payload, "payload_length": int(stated.split(b": ")[1])}


def choose_responses(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of every different pair of id and payload.

    Of equal payloads of at least ``min_payload`` bytes, the page with the largest id is stored and
    the others refer to it; for stored pages ``refers_to`` is null.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("bytes"))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("stored"))
    other = (F.col("bytes") >= min_payload) & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return (
        rows.distinct()
        .join(stored, "digest")
        .select("page_id", "digest", F.when(other, F.col("stored")).alias("refers_to"))
    )


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, max_bytes: int = 1 << 30) -> DataFrame:
    """Write every page as a record into ``folder`` and return the index, stored beside them.

    ``folder`` is a new folder that all executors reach. A task that is repeated writes new archives;
    the index names only those of the attempt that counted, so a lost executor loses nothing. Null
    pages have an empty payload; rows that repeat an id and a payload are records of their own.
    """
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    chosen = choose_responses(pages, min_payload)
    placed = join_same(rows, chosen, ["page_id", "digest"]).select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.col("refers_to").cast("long").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None or offset >= max_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (html or "").encode()
                sha1 = payload_digest(payload)
                member = record(page_id, url, payload, sha1, refers_to)
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                index.append((page_id, url, sha1, kind, refers_to, name, offset, len(member)))
                offset += len(member)
            columns = zip(*index, strict=True) if index else [[]] * 8
            types = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        if out is not None:
            out.close()

    placed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(
    index: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 16 << 20
) -> DataFrame:
    """Read the records of the given index rows.

    Records are sorted by place; those with at most ``max_gap`` bytes between them are fetched with
    one read of up to ``max_read`` bytes. Returns ``page_id, url, record_type, digest,
    payload_bytes, refers_to, payload``; length and digest are those of the full payload, also for
    a revisit, which carries no payload of its own.
    """
    types = {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "digest": pa.string(),
        "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary(),
    }

    def rows_of(data: bytes, base: int, wanted: list[tuple[int, int]]) -> pa.RecordBatch:
        found = []
        for offset, length in wanted:
            fields = parse_record(data[offset - base : offset - base + length])
            revisit = fields["warc-type"] == "revisit"
            found.append({
                "page_id": int(fields["x-page-id"]) if fields["x-page-id"] else None,
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(fields["payload"]),
                "payload_bytes": fields["payload_length"] if revisit else len(fields["payload"]),
                "refers_to": int(fields["x-refers-to-page-id"]) if revisit else None,
                "payload": None if revisit else fields["payload"],
            })
        return pa.RecordBatch.from_pylist(found, schema=pa.schema(list(types.items())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        open_name, source, wanted = None, None, []

        def fetched() -> pa.RecordBatch:
            base = wanted[0][0]
            return rows_of(source.read_at(wanted[-1][0] + wanted[-1][1] - base, base), base, wanted)

        for batch in batches:
            for name, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if wanted and (
                    name != open_name
                    or offset > sum(wanted[-1]) + max_gap
                    or offset + length > wanted[0][0] + max_read
                ):
                    yield fetched()
                    wanted = []
                if name != open_name:
                    open_name, source = name, store.open_input_file(f"{path}/{name}")
                wanted.append((offset, length))
        if wanted:
            yield fetched()

    places = index.select("archive", "offset", "length")
    # Ranges of places instead of whole archives, so that a large archive is read by many tasks.
    ordered = places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(
        read,
        "page_id long, url string, record_type string, digest string, payload_bytes long, refers_to long, payload binary",
    )
