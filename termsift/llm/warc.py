"""WARC archives in seekable Zstandard bundles."""

from __future__ import annotations

import base64
import hashlib
import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.seekable import FrameReader, FrameWriter
from termsift.session import reliable_checkpoint, scratch_path

FRAME_BYTES = 1 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_urn(page_id: int | None, digest: str) -> str:
    """Record identifier of a page; it names the page and its payload."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _page_of(urn: str) -> int | None:
    page = urn.strip("<>").split(":")[2]
    return int(page) if page else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, captured_at: str) -> bytes:
    """One WARC/1.1 record; a revisit of page ``original`` if that is given, without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = "".join((url or "urn:unknown").split())
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", _record_urn(page_id, digest)),
        ("WARC-Target-URI", target), ("WARC-Date", captured_at), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if original is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_urn(original, digest))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def parse_record(record: bytes) -> dict:
    """Page, payload size and digest, type and original of a record, with its payload if it has one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("WARC-Refers-To")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
        "refers_to": _page_of(refers_to) if refers_to else None, "payload": None if refers_to else payload}


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, frame_bytes: int = FRAME_BYTES,
                   captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write a record for each row ``(page_id, url, html)`` and return the index of all records.

    Of pages with equal payloads that with the largest id is stored in full and the
    others become revisits of it; payloads under ``least_revisit_bytes`` are always
    stored. Null html is an empty payload; a page without id can't be an original
    while another page has one. Rows that repeat the largest id are each stored.

    The index ``(page_id, file, frame, offset, length)`` maps each record to its place
    in a frame, so a reader unpacks that frame alone. It is stored before it is
    returned, and archives that it doesn't name, left by lost tasks, are never read.
    """

    def write(batches):
        name = f"{path}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        writer, frame, size, index = None, [], 0, []
        for batch in batches:
            writer = writer or FrameWriter(name)
            for row in batch.to_pylist():
                record = warc_record(row["page_id"], row["url"], row["payload"], row["original"], captured_at)
                index.append((row["page_id"], len(writer.entries), size, len(record)))
                frame.append(record)
                size += len(record)
                if size >= frame_bytes:
                    writer.add(b"".join(frame))
                    frame, size = [], 0
        if writer:
            if frame:
                writer.add(b"".join(frame))
            writer.close()
            pages, frames, offsets, lengths = zip(*index)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pages, pa.int64()), pa.array([name] * len(index)), pa.array(frames, pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["page_id", "file", "frame", "offset", "length"])

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = reliable_checkpoint(
        rows.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "largest"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", original.alias("original"))
    return reliable_checkpoint(
        records.mapInArrow(write, "page_id long, file string, frame long, offset long, length long"))


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name, with payloads; each frame is unpacked once if the rows are in file order."""
    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches):
        reader = content = at = None
        for batch in batches:
            found = []
            for file, frame, offset, length in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if at is None or at[0] != file:
                    reader = FrameReader(file)
                if at != (file, frame):
                    at, content = (file, frame), reader.frame(frame)
                found.append(parse_record(content[offset:offset + length]))
                if len(found) == 200:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
            yield pa.RecordBatch.from_pylist(found, schema)

    return index.select("file", "frame", "offset", "length").mapInArrow(read, columns)


def archive_round_trip(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write the pages to archives and describe every record as it is read back."""
    index = write_archives(pages, path or scratch_path(pages.sparkSession, "warc"))
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
