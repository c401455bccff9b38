"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of all later header lines;
each record is such a line, whose last field declares the length of what follows. The
converter reads both, and derives what WARC asks for and ARC lacks: record identifiers,
record types and payload digests. Archives are written and read by Spark's text source
with the blank line that ends every WARC record as the line separator, so any store that
Spark reaches will do and no file is ever held in memory whole.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.frames import staged

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_RECORD = (
    "record_id string, target_uri string, ip_address string, date string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_RECORD = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_bytes long, payload_digest string, head binary, payload binary"
)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields by lower-case name, and body of every record of an ARC file.

    Lines that are no header are skipped, as are the version block and files without one. A
    record cut short by the end of the file is returned as far as it goes.
    """
    fields: list[str] = []
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, start = content[at:end].decode("utf-8", "replace").rstrip("\r"), at
        at = end + 1
        values = line.rsplit(" ", len(fields) - 1 if fields else 4)
        if not values[-1].isdecimal() or (fields and len(values) != len(fields)):
            continue
        body = content[at : at + int(values[-1])]
        if line.startswith("filedesc://"):
            fields = body.decode("utf-8", "replace").splitlines()[1].lower().split(" ")
        elif fields:
            yield start, dict(zip(fields, values, strict=True)), body
        else:
            continue
        at += int(values[-1])


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP status line and headers with their blank line (empty if there are none),
    and the payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    ends = [at + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := body.find(mark)) >= 0]
    end = min(ends, default=len(body))
    return body[:end], body[end:]


def _iso_date(digits: str) -> str:
    """ARC's YYYYMMDDhhmmss, or a shorter form, as a WARC date."""
    full = (digits if digits.isdecimal() else "").ljust(4, "0") + "0101000000"[max(0, len(digits) - 4) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _batches(rows: Iterable[tuple], schema: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names=list(names)
        )

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if size > most_bytes or len(held) >= 10_000:
            yield batch()
            held.clear()
            size = 0
    yield batch()


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows of path and content (as Spark's binaryFile
    source returns them), with the identifier, date and digest that WARC needs.

    An identifier depends only on the archive's path and the record's offset. Null contents
    hold no records.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(batch["path"], batch["content"], strict=True):
                    for offset, header, body in arc_records(content.as_py() or b""):
                        head, payload = split_http(body)
                        yield (
                            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.as_py()}#{offset}')}>",
                            header.get("url", ""),
                            header.get("ip-address", ""),
                            _iso_date(header.get("archive-date", "")),
                            header.get("content-type", ""),
                            head,
                            payload,
                            len(payload),
                            hashlib.sha1(payload).hexdigest(),
                        )

        yield from _batches(rows(), ARC_RECORD)

    return archives.select("path", "content").mapInArrow(convert, ARC_RECORD)


def header_field(head: Column, name: str) -> Column:
    """The value of a header field in an HTTP head; null if it has none."""
    found = F.regexp_extract(head.cast("string"), rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def find_revisits(records: DataFrame, preference: Column, least_bytes: int) -> DataFrame:
    """record_id and refers_to of each record whose payload, of at least `least_bytes`, is
    also that of a record with a greater `preference` (ties go to the greater identifier)."""
    payloads = records.where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_digest", F.struct(preference.alias("preference"), "record_id").alias("rank")
    )
    first = payloads.groupBy("payload_digest").agg(F.max("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    return (
        payloads.join(first.where("n > 1"), "payload_digest")
        .where("record_id != first.record_id")
        .select("record_id", F.col("first.record_id").alias("refers_to"))
    )


def write_warc(records: DataFrame, path: str, preference: Column, least_bytes: int = 1000) -> None:
    """Write `records` (from `read_arc`) as gzipped WARC files in the new folder `path`.

    Of records with equal payloads of at least `least_bytes`, the one with the greatest
    `preference` becomes the response; the others become revisits of it, without payload.
    """
    # written first, so that Spark knows its size and broadcasts it only if it is small
    revisits = staged(find_revisits(records, preference, least_bytes), "revisits")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((_warc_record(row),) for batch in batches for row in batch.to_pylist())
        yield from _batches(rows, "value binary")

    (
        records.join(revisits, "record_id", "left")
        .mapInArrow(convert, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", RECORD_END.decode())
        .option("compression", "gzip")
        .text(path)
    )


def _warc_record(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip_address"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Payload-Length": row["payload_bytes"],  # an extension: revisits keep no payload to measure
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response" if row["head"] else row["content_type"],
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value not in (None, "")]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block


def warc_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name, and block, of the records in a stream of WARC files
    that was split at every blank line."""
    held = bytearray()
    fields: dict[str, str] | None = None
    for chunk in chunks:
        held += chunk + RECORD_END
        while True:
            if fields is None:
                start = held.find(b"WARC/")
                end = held.find(RECORD_END, max(0, start))
                if start < 0 or end < 0:
                    break
                lines = held[start:end].decode("utf-8", "replace").split("\r\n")[1:]
                fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
                del held[: end + len(RECORD_END)]
            length = int(fields.get("content-length", 0))
            if len(held) < length + len(RECORD_END):
                break
            yield fields, bytes(held[:length])
            del held[: length + len(RECORD_END)]
            fields = None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzipped WARC files in the folder `path`, one row each."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for fields, block in warc_records(chunk.as_py() for batch in batches for chunk in batch["value"]):
                head, payload = split_http(block)
                yield (
                    fields.get("warc-record-id"),
                    fields.get("warc-type"),
                    fields.get("warc-target-uri"),
                    fields.get("warc-date"),
                    fields.get("warc-refers-to"),
                    int(fields.get("warc-payload-length", len(payload))),
                    fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                    head,
                    payload,
                )

        yield from _batches(rows(), WARC_RECORD)

    lines = spark.read.option("lineSep", RECORD_END.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, WARC_RECORD)


def with_referred(records: DataFrame, name: str) -> DataFrame:
    """`records` (from `read_warc`) with `referred`: for revisits, the value that the response
    they refer to has in column `name`; null for responses, and where that one is missing."""
    revisits = records.where("record_type = 'revisit'")
    responses = records.where("record_type != 'revisit'")
    payloads = responses.select(F.col("record_id").alias("refers_to"), F.col(name).alias("referred"))
    found = revisits.join(payloads, "refers_to", "left").select(*records.columns, "referred")
    return found.unionByName(responses.withColumn("referred", F.lit(None).cast(records.schema[name].dataType)))


def convert_archives(archives: DataFrame, path: str, preference: Column) -> DataFrame:
    """Convert ARC files (path, content) to WARC files in the new folder `path`, and read those.

    Other columns are ignored; null contents and files that are no archives hold no records,
    and an empty table gives an empty folder. Records with equal payloads of 1,000 bytes or
    more are stored once (see `write_warc`). Repeated files give repeated records, which then
    revisit each other's payloads.
    """
    write_warc(read_arc(archives), path, preference)
    return read_warc(archives.sparkSession, path)
