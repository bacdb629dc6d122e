"""Web pages as compressed WARC archives.

An archive is a row of Zstandard frames, one for each record, so that a reader can
take out a single record.  Pages share most of their mark-up, so the frames are
compressed with a dictionary, which stands in a skippable frame at the start of the
archive.  A page whose payload equals that of another is a ``revisit`` record: it
refers to the other record and stores no payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import saved

#: First bytes of a dictionary's frame, of any frame that holds no data, and of a frame of data.
DICTIONARY_FRAME, SKIPPABLE, DATA_FRAME = 0x184D2A5D, range(0x184D2A50, 0x184D2A60), b"\x28\xb5\x2f\xfd"
#: A frame without content.  All its bytes are ASCII, so Spark's text writer can end a file with it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
#: Each archive's dictionary is learned from its task's first pages, so many bytes of them.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
RECORDS = "record_id string, record_type string, refers_to string, url string, payload string, payload_bytes long, payload_digest string, problem string"


def _record(page: dict, date: str) -> bytes:
    """The bytes of one WARC record: its headers, then an HTTP response, without its payload for a revisit."""
    again = page["refers_to"] is not None
    payload = b"" if again else page["payload"].encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode() + payload
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    url = "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in page["url"] or "")
    headers = {
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<{RECORD_ID}{page['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": url or None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{RECORD_ID}{page['refers_to']}>" if again else None, "WARC-Profile": SAME_PAYLOAD if again else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None), "\r\n"]).encode() + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary learned from some records; none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return None


def _packed(date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for batch in batches for i in range(len(batch)) for page in batch.slice(i, 1).to_pylist())
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        learned = _dictionary(sample)
        packer = zstandard.ZstdCompressor(dict_data=learned) if learned else zstandard.ZstdCompressor()
        start = b""
        if learned:
            stored = zstandard.compress(learned.as_bytes())
            start = DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored
        archive, size = [start], len(start)
        for part in (sample, records):
            for record in part:
                archive.append(packer.compress(record))
                size += len(archive[-1])
                if size >= archive_bytes:
                    yield pa.record_batch({"archive": [b"".join(archive)]})
                    archive, size = [start], len(start)
        if len(archive) > 1:
            yield pa.record_batch({"archive": [b"".join(archive)]})

    return run


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 1 << 23, least_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record to archives in the new folder ``path``.

    Of records with equal payloads of ``least_revisit_bytes`` or more, the one with the
    largest ``page_id`` holds the payload and the others refer to it.  A null ``html`` is an
    empty payload, and a null ``url`` is left out.  Rows with a null ``page_id`` hold their
    payload themselves, and so does each repeated row of a record that others refer to.
    Control characters in a ``url`` are escaped.  Other columns are ignored.

    An archive is closed once it has ``archive_bytes``, so a reader holds little more.
    Spark's text writer stores them, one row a file: it reaches every store that Spark
    does, and publishes only the files of tasks that succeeded.
    """
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    digests = pages.where(F.col("payload_bytes") >= least_revisit_bytes).select("page_id", "digest")
    # Written, so that a join with a very frequent payload can be split.
    kept = saved(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "kept-payloads")
    again = digests.join(kept, "digest").where("page_id <> refers_to").distinct()
    records = pages.join(again, ["page_id", "digest"], "left").withColumn("payload", F.expr("if(refers_to is null, payload, null)"))
    records.mapInArrow(_packed(date, archive_bytes), "archive binary").select(F.col("archive").cast("string")) \
        .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def _frames(data: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    """The content of each frame, or what is wrong with it; reading goes on at the next frame that can be found."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        kind = int.from_bytes(data[at:at + 4], "little")
        if kind in SKIPPABLE:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if kind == DICTIONARY_FRAME and not at:
                stored = data[at + 8:end]
                learned = zstandard.ZstdDecompressor().decompressobj().decompress(stored) if stored[:4] == DATA_FRAME else stored
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned))
            at = end
            continue
        frame, parts, end, step = reader.decompressobj(), [], at, 1 << 12
        try:
            while not frame.eof and end < len(data):
                parts.append(frame.decompress(data[end:end + step]))
                end, step = min(len(data), end + step), min(2 * step, 1 << 20)
            broken = None if frame.eof else "frame is cut off"
        except zstandard.ZstdError:
            broken = "frame cannot be decoded"
        if broken:
            yield None, broken
            at = data.find(DATA_FRAME, at + 4)
            if at < 0:
                return
        else:
            yield b"".join(parts), None
            at = end - len(frame.unused_data)


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parsed(record: bytes) -> dict:
    """The fields of one record, with the first ``problem`` found in it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    row = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "url": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not head.startswith((b"WARC/1.1\r\n", b"WARC/1.0\r\n")):
        return row | {"problem": "not a WARC record"}
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        return row | {"problem": f"no {missing[0]}"}
    length = int(fields["content-length"]) if fields["content-length"].isdecimal() else -1
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "content-length is wrong"}
    head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(head).get("content-length", "")
    row["payload_bytes"] = int(size) if size.isdecimal() else None
    if row["record_type"] == "revisit":
        return row | {"problem": None if row["refers_to"] else "no warc-refers-to"}
    row["payload"] = payload.decode("utf-8", "replace")
    if row["payload_bytes"] != len(payload):
        return row | {"problem": "payload length is wrong"}
    same = row["payload_digest"] in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return row | {"problem": None if same else "payload digest is wrong"}


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split(" ")[0] for field in RECORDS.split(", ")]
    types = {"payload_bytes": pa.int64()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])
    for batch in batches:
        for i in range(len(batch)):
            rows, size = [], 0
            for record, broken in _frames(batch["content"][i].as_py()):
                rows.append({"problem": broken} if broken else _parsed(record))
                size += len(record or b"")
                if size >= 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in the folder ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, also for a revisit,
    whose ``payload`` is null and whose ``refers_to`` names the record that has it.
    ``problem`` is null if the frame can be decoded, all required headers are there and
    lengths and digest are right; else it says what is wrong, and reading goes on.
    Archives without a dictionary are read too.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_unpacked, RECORDS)
