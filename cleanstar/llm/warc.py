"""Web archives: write pages as WARC records, index them, and read selected ones back.

Each task writes one archive and returns an index row per record, with the record's
offset and length. Only the committed index says which archives count, so an attempt
that is lost or repeated leaves a file that nothing points to. Reading starts from the
index: selected records are sorted by place, neighbouring ones are fetched in one range
read, and nothing else of an archive is read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches

#: Payloads under this size are always stored, even if they are repeated.
REVISIT_BYTES = 100
#: A gap up to this size is read along; a range ends after this many bytes.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: Bytes of an archive that are read by one task.
SHARE_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"


def _record(page_id: int | None, url: str, kind: str, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    body = b"" if kind == "revisit" else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Line ends would start a new header.
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if kind == "revisit":
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record and its payload (empty for a revisit)."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    body = rest[: int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of records with equal payloads of at least ``REVISIT_BYTES``, that with the smallest
    ``page_id`` has the payload and the others refer to it; rows that share that smallest
    id all have it. A null payload or address is empty; a null id is never referred to.
    Returns the index, stored under ``folder``: ``page_id``, ``url``, ``payload_digest``
    (hex SHA-256), ``record_type``, ``refers_to``, ``archive``, ``offset`` and ``length``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = first.where("n > 1 and first is not null").select("digest", "first")
    placed = rows.join(again, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = pafs.FileSystem.from_uri(folder)
        archive, offset, out = f"archives/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in small_batches(batches, 500):
                index = []
                for row in batch.to_pylist():
                    if out is None:
                        where.create_dir(f"{path}/archives", recursive=True)
                        out = where.open_output_stream(f"{path}/{archive}", compression=None)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    record = _record(row["page_id"], row["url"], kind, row["digest"], len(row["payload"]), row["refers_to"], row["payload"])
                    out.write(record)
                    index.append((row["page_id"], row["url"], row["digest"], kind, row["refers_to"], archive, offset, len(record)))
                    offset += len(record)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), types, strict=True)], names=names)
        finally:
            if out is not None:
                out.close()

    names = ["page_id", "url", "payload_digest", "record_type", "refers_to", "archive", "offset", "length"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    placed.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists; select rows of it first to read less.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, if kept, ``payload`` (null for a revisit). Digest and size of a stored
    payload are computed anew, those of a revisit are the ones its record names. A payload
    that doesn't match its record's digest is an error.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema([*fields, ("payload", pa.binary())] if keep_payload else fields)

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        together: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if together:
                    last = together[-1]
                    near = 0 <= row["offset"] - last["offset"] - last["length"] <= GAP_BYTES
                    if row["archive"] != last["archive"] or not near or row["offset"] + row["length"] - together[0]["offset"] > RANGE_BYTES:
                        yield together
                        together = []
                together.append(row)
        if together:
            yield together

    def identifier(value: str) -> int | None:
        number = value.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = pafs.FileSystem.from_uri(folder)
        for together in ranges(batches):
            begin, end = together[0]["offset"], together[-1]["offset"] + together[-1]["length"]
            with where.open_input_file(f"{path}/{together[0]['archive']}") as archive:
                archive.seek(begin)
                data = archive.read(end - begin)
            rows = []
            for place in together:
                at = place["offset"] - begin
                head, payload = parse_record(data[at : at + place["length"]])
                digest, size, stored = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["WARC-Payload-Length"]), None
                if head["WARC-Type"] == "response":
                    stored, size = payload, len(payload)
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {place['offset']} of {place['archive']}")
                refers_to = identifier(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
                rows.append((identifier(head["WARC-Record-ID"]), head["WARC-Target-URI"], size, digest, head["WARC-Type"], refers_to, stored)[: len(schema)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    # Index rows are tiny, so the number of tasks follows from the bytes that they stand for.
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // SHARE_BYTES) + index.sparkSession.sparkContext.defaultParallelism
    share = F.floor(F.col("offset") / SHARE_BYTES)
    dealt = index.select("archive", "offset", "length").repartition(tasks, "archive", share).sortWithinPartitions("archive", "offset")
    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return dealt.mapInArrow(read, ddl + (", payload binary" if keep_payload else ""))
