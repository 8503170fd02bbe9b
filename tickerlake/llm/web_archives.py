"""Web archives (WARC 1.1) in which each payload is stored once.

Headers alone are shuffled by payload digest: the first record of each digest is written as a
response, later ones as revisits that refer to it. On reading, revisits are joined to
their responses again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

END = "\r\n\r\n"
VERSION = "WARC/1."
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's bytes in base 32, as archives state it: five hexadecimal digits are four of base 32."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(source: Column) -> Column:
    return F.concat(F.lit("urn:record:"), F.url_encode(source.cast("string")))


def source_id(record: str) -> Column:
    """The id, as text, of the row that a record was written from."""
    return F.url_decode(F.regexp_replace(record, "^urn:record:", ""))


def payload_headers(pages: DataFrame, id_col: str, text_col: str, least_bytes: int = 0) -> DataFrame:
    """``id, digest, n_bytes`` of every row, and ``original``: the smallest id with an equal payload, null for that row itself.

    Payloads under ``least_bytes`` never refer to others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    headers = stored(pages.select(F.col(id_col).alias("id"), base32_sha1(text).alias("digest"),
                                  F.octet_length(text).cast("long").alias("n_bytes")), "payload-headers")
    firsts = (headers.where(F.col("n_bytes") >= least_bytes).groupBy("digest", "n_bytes")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return headers.join(firsts, ["digest", "n_bytes"], "left").select(
        "id", "digest", "n_bytes", F.when(F.col("first") != F.col("id"), F.col("first")).alias("original"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one record for each row to compressed archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the smallest id
    becomes a response with the payload and the others become revisits without it. A null
    text is an empty payload, a null address is left out, and white space in an address is
    escaped. Ids must be unique and not null. No row gives an empty folder.
    """
    headers = payload_headers(pages, id_col, text_col, least_bytes)
    rows = pages.select(F.col(id_col).alias("_page"), F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    revisit = F.col("original").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("text")))
    fields = [
        F.lit(f"{VERSION}1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), record_uri(F.col("id")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), record_uri(F.col("original")), F.lit(">"))),
                                 line("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n")]
    # Every record ends with two line breaks, which the text writer puts after each row.
    (rows.join(headers, F.col("_page") == F.col("id")).select(F.concat(*fields, block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def parsed_record(data: bytes) -> dict:
    """One record from its bytes, whose headers come first."""
    head, _, block = data.partition(END.encode())
    named = {name.strip().lower(): value.strip() for name, _, value in (h.partition(":") for h in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(named.get("content-length", 0))]
    if named.get("content-type", "").startswith("application/http"):
        block = block.partition(END.encode())[2]
    kind = named.get("warc-type")
    digest = named.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else base64.b32encode(hashlib.sha1(block).digest()).decode()
    return {"record_id": named.get("warc-record-id", "").strip("<>"), "record_type": kind, "url": named.get("warc-target-uri"), "payload_digest": digest,
            "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
            "payload_bytes": None if kind == "revisit" else len(block), "payload": None if kind == "revisit" else block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: ids, type, address, digest and payload.

    Archives may be compressed as a whole or record by record. They are read as a stream of
    pieces that each begin like a record; a piece that is shorter than its record says
    goes on in the next one, because a payload may hold such a beginning too. Digests of
    payloads are computed anew. An empty folder gives no records.
    """
    start = f"{END}{VERSION}".encode()

    def missing(data: bytes) -> int:
        head, end, block = data.partition(END.encode())
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        return int(length[1]) - len(block) if end and length else 0

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = b""
        for batch in batches:
            found = []
            for piece in batch.column("value").to_pylist():
                held = held + start + piece if held else piece
                if missing(held) <= 0:
                    found.append(parsed_record(held))
                    held = b""
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (field.split() for field in RECORD.split(", "))])
    pieces = spark.read.option("lineSep", start.decode()).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(parsed, RECORD)


def resolved_records(records: DataFrame) -> DataFrame:
    """Every record without its payload; a revisit has the size and digest of the payload it refers to.

    A revisit whose response isn't there keeps its own digest and has no size.
    """
    headers = stored(records.drop("payload"), "archived-headers")
    originals = headers.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    revisits = headers.where("record_type = 'revisit'").join(originals, F.col("refers_to") == F.col("_id"), "left")
    return headers.where("record_type != 'revisit'").unionByName(revisits.select(
        "record_id", "record_type", "url", F.coalesce("_digest", "payload_digest").alias("payload_digest"), "refers_to",
        F.col("_bytes").alias("payload_bytes")))
