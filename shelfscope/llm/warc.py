"""Web archives (WARC 1.1): writing crawled pages, and reading chosen records back through an index.

Each task writes archives of its own, one compressed member per record, and returns an index row for
each: file, offset, length, URL and digest. Reading sorts the wanted index rows and fetches neighbours
in one byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import open_folder, stored

#: Smaller payloads are stored again; a revisit record would save nothing.
REVISIT_BYTES = 1000
CRAWLED = "1970-01-01T00:00:00Z"
INDEX = "page_id bigint, url string, digest string, file string, offset long, length long"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, and with it the payload's size, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = " ".join((url or "").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    block = http + (payload if refers_to is None else b"")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", date: str = CRAWLED
) -> DataFrame:
    """Write a record for every page and return the index.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest id is stored whole
    and the others refer to it. A null payload counts as empty, a null URL as an empty one. A page with
    a null id is always stored whole, as are rows that repeat the largest id. No pages, no archives.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.when((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull(), F.sha1("payload")))
    kept = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    repeats = rows.join(kept, "digest", "left")  # an outer join on the large side, so hot payloads can be split
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                content = row["payload"].encode()
                record = gzip.compress(_record(row["page_id"], row["url"], content, row["refers_to"], date), 1, mtime=0)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                digest = hashlib.sha1(content).hexdigest()
                index.append((row["page_id"], row["url"], digest, name, offset, len(record)))
                offset += len(record)
            columns = list(zip(*index)) or [()] * 6
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = ["page_id", "url", "digest", "file", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        if out:
            out.close()

    written = repeats.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, INDEX)
    return stored(written, folder, "index")


RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes long, payload_digest string, payload binary"
)


def read_records(index: DataFrame, folder: str, largest_gap: int = 64_000, largest_read: int = 8_000_000) -> DataFrame:
    """The records of the given index rows, with size and digest of the full payload.

    Sorted rows of one file that lie at most `largest_gap` bytes apart share a read of about
    `largest_read` bytes. `payload` is null for a revisit. An empty index gives no records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            ranges: list[list[tuple[str, int, int]]] = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                last = ranges[-1][-1] if ranges else None
                near = last and last[0] == row[0] and 0 <= row[1] - last[1] - last[2] <= largest_gap
                if near and row[1] + row[2] - ranges[-1][0][1] <= largest_read:
                    ranges[-1].append(row)
                else:
                    ranges.append([row])
            for together in ranges:
                file, start, _ = together[0]
                with store.open_input_file(f"{path}/{file}") as source:
                    data = source.read_at(together[-1][1] + together[-1][2] - start, start)
                found = [parse_record(gzip.decompress(data[o - start : o - start + n])) for _, o, n in together]
                yield pa.RecordBatch.from_pylist(found, schema=_RECORD_SCHEMA)

    wanted = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, RECORDS)


_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises ValueError if its payload doesn't match its digest."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(next(line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))[15:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": None if revisit else payload,
    }
