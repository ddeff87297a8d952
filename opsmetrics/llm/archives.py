"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC archive starts with a version block that names the fields of its header lines: five in version 1,
ten in version 2. Each record is such a line, then as many bytes as it declares. The WARC record gets an
identifier, a date, a type and digests made from these. Of captures with the same payload one is stored
whole as a response; the others refer to it as revisits and keep only their HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Records of one archive written: an archive is read whole by one task.
RECORDS_PER_FILE = 2000


def unpacked(content: bytes) -> bytes:
    """An archive's bytes; gzip archives may have many members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of each record. A line that is no header ends the archive."""
    content, at, names = unpacked(content), 0, FIELDS["1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        version_block = line.startswith("filedesc:")
        # A version block's own line may have the fields of either version. URLs may hold spaces.
        count = (10 if line.count(" ") >= 9 else 5) if version_block else len(names)
        values = line.rsplit(" ", count - 1)
        if end < 0 or len(values) != count or not re.fullmatch(r"[0-9]+", values[-1]):
            return
        block = content[end + 1 : end + 1 + int(values[-1])]
        if version_block:
            names = FIELDS.get(block[:1].decode("latin-1"), FIELDS["1"])
        yield at, dict(zip(FIELDS["2"] if count == 10 else FIELDS["1"], values)), block
        at = end + 1 + int(values[-1])


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """(header with its blank line, payload) of an HTTP response; a block without a header is all payload."""
    end = block.find(END) if block[:5] == b"HTTP/" else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def header_value(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", header)
    return found[1].decode("utf-8", "replace") if found else None


def iso_date(digits: str) -> str:
    """14 digits as a WARC date; missing ones are those of the start of the period."""
    d = digits + "00000101000000"[len(digits) :] if digits.isdigit() else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


RECORD = "record_id string, url string, date string, ip string, kind string, digest string, size long, rank long"


def converted_records(archives: DataFrame, rank_header: str) -> DataFrame:
    """Each ARC record with its WARC fields and block; version blocks become ``warcinfo``."""

    def parse(batches):
        schema = pa.schema([(n, pa.int64() if n in ("size", "rank") else pa.string()) for n in [x.split()[0] for x in RECORD.split(",")]] + [("block", pa.binary())])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for at, fields, block in arc_records(content.as_py() or b""):
                    header, payload = http_parts(block)
                    url, rank = fields["URL"], header_value(header, rank_header) or ""
                    kind = "warcinfo" if url.startswith("filedesc:") else "response" if header else "resource"
                    rows.append({
                        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {at} {url}')}", "url": url, "date": iso_date(fields["Archive-date"]),
                        "ip": fields["IP-address"], "kind": kind, "digest": base32_sha1(payload), "size": len(payload),
                        "rank": int(rank) if re.fullmatch(r"-?[0-9]{1,18}", rank) else None, "block": block})
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(parse, f"{RECORD}, block binary")


def warc_record(row: dict) -> bytes:
    """Header and block of a record, without the two line ends that close it."""
    header, _ = http_parts(row["block"])
    revisit = row["refers_to"] is not None
    block = header if revisit else row["block"]
    fields = [
        ("WARC-Type", "revisit" if revisit else row["kind"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]),
        ("WARC-Target-URI", None if row["kind"] == "warcinfo" else row["url"]), ("WARC-IP-Address", row["ip"]),
        ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None), ("WARC-Profile", PROFILE if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{row['digest']}"), ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response" if header else "application/octet-stream"), ("Content-Length", str(len(block))),
    ]
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v), "\r\n"]).encode() + block


def arc_to_warc(archives: DataFrame, target: str, rank_header: str = "X-Capture-Id", least_bytes: int = 0) -> None:
    """Write the records of ARC archives as gzip WARC archives into the new folder ``target``.

    ``archives`` has ``path`` and ``content``, as Spark's binaryFile reader gives them. Of responses with equal
    payloads of at least ``least_bytes``, the one whose HTTP header ``rank_header`` has the largest number is
    stored whole, and of those without one the largest identifier. Null and empty archives have no records; a
    broken header line ends its archive.
    """
    records = converted_records(archives, rank_header)
    ranked = records.filter((F.col("kind") == "response") & (F.col("size") >= least_bytes)).select("digest", "rank", "record_id")
    top = ranked.groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("_top")).select("digest", F.col("_top.record_id").alias("_first"))
    refers = F.when((F.col("kind") == "response") & (F.col("size") >= least_bytes) & (F.col("_first") != F.col("record_id")), F.col("_first"))
    chosen = records.join(top, "digest", "left").withColumn("refers_to", refers).drop("_first")

    def write(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.to_pylist()], pa.binary())], ["record"])

    texts = chosen.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    # A record ends with two line ends, so Spark's line writer writes archives as they should be.
    texts.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(target)


def read_warc(archives: DataFrame, rank_header: str = "X-Capture-Id") -> DataFrame:
    """Records of WARC archives: identifier, type, URL, date, payload digest and size, rank, ``refers_to`` and payload.

    A revisit has no payload here; its size is the one that its HTTP header declares.
    """
    names = ["record_id", "record_type", "url", "date", "payload_digest", "refers_to", "payload_bytes", "rank"]
    schema = pa.schema([(n, pa.int64() if n in ("payload_bytes", "rank") else pa.string()) for n in names] + [("payload", pa.binary())])

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                data, at, rows = unpacked(content.as_py() or b""), 0, []
                while (end := data.find(END, at)) >= 0:
                    head = data[at : end + 2]
                    size = int(header_value(head, "Content-Length") or 0)
                    header, payload = http_parts(data[end + 4 : end + 4 + size])
                    revisit = header_value(head, "WARC-Type") == "revisit"
                    rank, refers = header_value(header, rank_header), header_value(head, "WARC-Refers-To")
                    rows.append({
                        "record_id": header_value(head, "WARC-Record-ID").strip("<>"), "record_type": header_value(head, "WARC-Type"),
                        "url": header_value(head, "WARC-Target-URI"), "date": header_value(head, "WARC-Date"),
                        "payload_digest": (header_value(head, "WARC-Payload-Digest") or "").removeprefix("sha1:"),
                        "refers_to": refers.strip("<>") if refers else None, "rank": int(rank) if rank else None,
                        "payload_bytes": int(header_value(header, "Content-Length") or 0) if revisit else len(payload), "payload": None if revisit else payload})
                    at = end + 4 + size + len(END)
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(parse, ", ".join(f"{n} {'long' if n in ('payload_bytes', 'rank') else 'string'}" for n in names) + ", payload binary")
