import base64
import glob
import hashlib

import zstandard

from tidewater.llm.warc import DICTIONARY_FRAME, RECORD_ID, _frames, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record_id string"
ID = RECORD_ID


def _written(spark, tmp_path, rows, **options):
    write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "archives"), **options)
    return str(tmp_path / "archives")


def test_pages_come_back_with_their_payload_stored_once(spark, tmp_path):
    long = "<p>ça va 日本</p>\r\n\r\n" * 50_000
    rows = [(i, f"http://a.example/{i}", f"<html><body class='page'>text {i}</body></html>", "x") for i in range(400)]
    rows += [(1000, None, long, None), (1001, "http://a.example/\nb", long, None), (1002, "", None, None), (1003, "u", "", None), (None, "v", long, None), (1001, "http://a.example/\nb", long, None)]
    got = read_archives(spark, _written(spark, tmp_path, rows, archive_bytes=4000)).collect()
    assert len(got) == len(rows) and not any(r.problem for r in got)
    assert len(glob.glob(str(tmp_path / "archives/part-*"))) > 4
    by_id = {r.record_id: r for r in got}
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        record = by_id[f"{ID}{page}"]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert record.payload is None if record.record_type == "revisit" else record.payload == (html or "")
    assert {r.record_id: r.refers_to for r in got if r.record_type == "revisit"} == {f"{ID}1000": f"{ID}1001", f"{ID}1002": f"{ID}1003"}
    assert by_id[f"{ID}1001"].url == "http://a.example/%0Ab"


def test_short_payloads_are_stored_each_time(spark, tmp_path):
    path = _written(spark, tmp_path, [(1, "u", "ab", None), (2, "u", "ab", None), (3, "u", "abc", None), (4, "u", "abc", None)], least_revisit_bytes=3)
    assert {r.record_id: r.record_type for r in read_archives(spark, path).collect()} == {
        f"{ID}1": "response", f"{ID}2": "response", f"{ID}3": "revisit", f"{ID}4": "response"}


def test_no_pages(spark, tmp_path):
    assert read_archives(spark, _written(spark, tmp_path, [])).count() == 0


def _record(headers: str, body: bytes) -> bytes:
    return f"WARC/1.1\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n{headers}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_damaged_records_are_named(spark, tmp_path):
    # Archives made up for this test, with one thing wrong in each record.
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    wrong = base64.b32encode(hashlib.sha1(b"ho").digest()).decode()
    records = [
        _record(f"WARC-Type: response\r\nContent-Length: {len(http)}", http), _record("WARC-Type: response\r\nContent-Length: 5", http), _record(f"Content-Length: {len(http)}", http),
        _record(f"WARC-Type: response\r\nContent-Length: {len(http)}\r\nWARC-Payload-Digest: sha1:{wrong}", http), _record(f"WARC-Type: response\r\nContent-Length: {len(http) - 1}", http[:-1]), b"other"]
    frames = [zstandard.compress(r) for r in records]
    broken = frames[0][:8] + b"\xff\xff\xff" + frames[0][11:]
    (tmp_path / "a.warc.zst").write_bytes(b"".join([*frames, broken, frames[0], frames[0][:-5]]))
    problems = [r.problem for r in read_archives(spark, str(tmp_path)).collect()]
    assert problems == [None, "content-length is wrong", "no warc-type", "payload digest is wrong", "payload length is wrong", "not a WARC record", "frame cannot be decoded", None, "frame is cut off"]


def test_dictionary_of_the_leading_frame_is_needed():
    learned = zstandard.train_dictionary(2000, [f"<html><body>some text number {i}</body></html>".encode() * 3 for i in range(300)])
    frame = zstandard.ZstdCompressor(dict_data=learned).compress(b"<html><body>some text number 7</body></html>")
    for stored in (learned.as_bytes(), zstandard.compress(learned.as_bytes())):
        start = DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored
        assert list(_frames(start + frame)) == [(b"<html><body>some text number 7</body></html>", None)]
    assert list(_frames(frame)) == [(None, "frame cannot be decoded")]
