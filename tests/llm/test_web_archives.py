"""Web archives: what is written comes back, with equal payloads stored once. The pages are made up for the test."""

import base64
import gzip
import hashlib

import pytest

from tickerlake.llm.web_archives import read_archives, resolved_records, source_id, write_archives

TEXTS = ["<p>one</p>", "<p>one</p>", None, "", "<p>zwei ü</p>\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.", "long " * 400_000,
         "long " * 400_000, *["hot"] * 60, "\r\n\r\n", "WARC/1.1"]


def digest(text) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, tmp_path, least_bytes):
    rows = [(i * 7 + 3, None if i % 5 == 0 else f"http://host/{i} \n", text, "x") for i, text in enumerate(TEXTS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/archives", least_bytes=least_bytes)
    records = read_archives(spark, f"{tmp_path}/archives")
    payloads = {r["record_id"]: r["payload"].decode() for r in records.where("record_type = 'response'").collect()}

    firsts = {}
    for number, _, text, _ in rows:
        firsts.setdefault(text or "", number)
    got = {int(r["id"]): r for r in resolved_records(records).withColumn("id", source_id("record_id")).collect()}
    assert set(got) == {r[0] for r in rows}
    for number, url, text, _ in rows:
        row, first = got[number], firsts[text or ""]
        revisit = first != number and len((text or "").encode()) >= least_bytes
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert (row["payload_bytes"], row["payload_digest"]) == (len((text or "").encode()), digest(text))
        assert row["refers_to"] == (f"urn:record:{first}" if revisit else None)
        assert payloads[row["refers_to"] or row["record_id"]] == (text or "")
        assert row["url"] == (url and url.replace(" ", "%20").replace("\n", "%20"))


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archives")
    assert resolved_records(read_archives(spark, f"{tmp_path}/archives")).count() == 0


def test_records_compressed_one_by_one(spark, tmp_path):
    """Archives of other tools compress each record and may refer to responses that aren't there."""
    kinds = [("response", "text/plain", b"abc"), ("metadata", "text/plain", b""), ("revisit", "text/plain", b"")]
    members = [gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nWARC-Refers-To: <urn:gone>\r\n"
                             f"Content-Type: {form}\r\nContent-Length: {len(data)}\r\n\r\n".encode() + data + b"\r\n\r\n") for kind, form, data in kinds]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    got = {r["record_type"]: r for r in resolved_records(read_archives(spark, str(tmp_path))).collect()}
    assert {kind: got[kind]["payload_bytes"] for kind in got} == {"response": 3, "metadata": 0, "revisit": None}
