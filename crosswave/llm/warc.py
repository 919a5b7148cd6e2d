"""WARC archives compressed with Zstandard and a shared dictionary (``.warc.zst``).

An archive starts with a skippable frame that holds the dictionary. Each record follows as a
frame of its own. Spark's text writer writes the frames, so archives can go to any file system
that Spark reaches, and a lost executor leaves no half-written file behind. The writer ends each
row with a separator; here that is an empty skippable frame, which every Zstandard reader passes
over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.llm.common import col, join_groups, text_of

SKIPPABLE = 0x184D2A50
DICTIONARY = 0x184D2A5D
FRAME = 0xFD2FB528
BETWEEN = struct.pack("<II", SKIPPABLE, 0).decode("ascii")
SMALLEST_REVISIT = 100
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


class ArchiveError(ValueError):
    """An archive that breaks the format: a bad frame, header, length or digest."""


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, payload, digest, refers_to): equal payloads of 100 bytes or more refer to the smallest id's.

    Null html is an empty payload. Smaller payloads never refer to another page. Copies are
    reduced to one smallest id for each digest before the shuffle. Null ids come after all
    others, so such a page is only referred to if no page with its payload has an id.
    """
    payload = text_of(html_col).cast("binary")
    rows = pages.select(col(id_col).cast("string").alias("id"), col(id_col).alias("order"), col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.filter(F.octet_length("payload") >= SMALLEST_REVISIT)
    first = large.groupBy("digest").agg(F.min("order").cast("string").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    return join_groups(rows, first, "digest", "n", pages.count(), "left").select("id", "url", "payload", "digest", refers)


def train_dictionary(pages: DataFrame, html_col: str = "html", sample: int = 400, size: int = 1 << 16) -> bytes:
    """A compression dictionary from the first 16 KB of ``sample`` pages; empty if they are too few to train on."""
    start = F.substring(text_of(html_col), 1, 1 << 14).alias("start")
    rows = [r["start"].encode() for r in pages.select(start).limit(sample).collect() if r["start"]]
    if len(rows) < 50 or sum(map(len, rows)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, rows).as_bytes()


def _record(page: dict, date: str) -> bytes:
    """One WARC record: a stored response, or a revisit that has only the response's headers."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    url = (page["url"] or "urn:unknown").replace("\r", "%0D").replace("\n", "%0A")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page["id"])),
              ("WARC-Date", date), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        fields += [("WARC-Refers-To", _urn(page["refers_to"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, 'unnumbered')}>"


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"", archives: int | None = None,
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write the pages of ``with_revisits`` to the new folder ``path``, one archive for each partition.

    ``archives`` deals the pages out anew, to so many archives.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        held = [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary]
        for batch in batches:
            for row in range(batch.num_rows):
                held.append(writer.compress(_record(batch.slice(row, 1).to_pylist()[0], date)))
                if len(held) > 1000 or len(held[-1]) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                    held = []
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    dealt = pages.repartition(archives, F.xxhash64("id", "url", "digest")) if archives else pages
    (dealt.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", BETWEEN).mode("errorifexists").text(path))


def _frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """(magic number, content) of each frame; a skippable frame's content leaves out its header."""
    at = 0
    while at < len(data):
        if len(data) - at < 8:
            raise ArchiveError(f"{len(data) - at} bytes after the last frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE:
            if at + 8 + size > len(data):
                raise ArchiveError("a skippable frame is cut off")
            yield magic, data[at + 8:at + 8 + size]
            at += 8 + size
        elif magic == FRAME:
            end = _frame_end(data, at)
            yield magic, data[at:end]
            at = end
        else:
            raise ArchiveError(f"no frame at byte {at}")


def _frame_end(data: memoryview, at: int) -> int:
    """The end of a compressed frame, found from its block headers without decoding it."""
    p = at + zstandard.frame_header_size(data[at:at + 18])
    last = 0
    while not last:
        if p + 3 > len(data):
            raise ArchiveError("a frame is cut off")
        block = int.from_bytes(data[p:p + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        p += 3 + (1 if kind == 1 else size)  # a repeated byte is stored once
    p += 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    if p > len(data):
        raise ArchiveError("a frame is cut off")
    return p


def read_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, each decoded from its own frame and validated."""
    frames = _frames(memoryview(data))
    decoder = None
    for number, (magic, content) in enumerate(frames):
        if magic == DICTIONARY:
            if number:
                raise ArchiveError("the dictionary is not in the leading frame")
            held = bytes(content)
            if held[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
                held = zstandard.ZstdDecompressor().decompress(held)
            if held:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        elif magic == FRAME:
            decoder = decoder or zstandard.ZstdDecompressor()
            try:
                yield parse_record(decoder.decompressobj().decompress(content))
            except zstandard.ZstdError as e:
                raise ArchiveError(f"frame {number} can't be decoded: {e}") from e


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD`` from one record, after checks of its headers, length and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("a record lacks its version line or the end of its headers")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"]) if fields["content-length"].isdigit() else -1
    if len(rest) != size + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"a record of {len(rest) - 4} bytes states {fields['content-length']}")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not found or len(stated) != 1 or not stated[0].isdigit():
        raise ArchiveError("a record's response has no readable length")
    digest = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha256:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != int(stated[0]) or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"the payload of {fields['warc-record-id']} doesn't match its length or digest")
    return {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": int(stated[0]),
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, with the columns of ``RECORD``; a broken archive stops the job.

    A task holds one archive and one decoded record at a time.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held, size = [], 0
                for record in read_records(archive.as_py()):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 1 << 22 or len(held) > 5000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)


def page_id(urn: str) -> Column:
    """The page id in a record's URN column; null if the page had none."""
    return F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit(""))
