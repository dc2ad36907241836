"""WARC archives compressed with Zstandard and a dictionary made from their own records.

Each archive begins with a skippable frame that holds the dictionary; then each record is a frame of its own, so that a
reader can start at any record.  Spark's text writer stores the frames: a column of bytes cast to text is written as
it is, and the separator between its rows is an empty skippable frame, which readers pass over.  Archives so come with
Spark's own commit and retry, on any file system that it can write to.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import stored

SKIPPED_FRAME = b"P*M\x18\x00\x00\x00\x00"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: Bytes of records on which an archive's dictionary is built, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
#: Bytes of a record that count for the dictionary, so that a few long records can't stand for all.
SLICE = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: object) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else quote(str(page_id), safe='')}>"


def build_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    revisit = not pd.isna(refers_to)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
             + (b"" if revisit else payload))
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"),
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in fields.items())}\r\n".encode() + block + b"\r\n\r\n"


def compress_archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, made from the first records, then a frame for each record.

    Too few or too small records for a dictionary are compressed without one.  Until there are enough, long records wait in
    compressed form.
    """
    pack, loose = (zstandard.ZstdCompressor(level=level, write_checksum=True) for level in (3, 1))
    first, slices, held = [], [], 0
    for record in records:
        first.append(loose.compress(record) if len(record) > SLICE else record)
        slices.append(record[:SLICE])
        held += len(slices[-1])
        if held > SAMPLE_BYTES:
            break
    if len(slices) > 10:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, slices, k=512, d=8)
            yield DICTIONARY_FRAME + struct.pack("<I", len(trained.as_bytes())) + trained.as_bytes()
            pack = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=trained)
        except zstandard.ZstdError:
            pass
    unpack = zstandard.ZstdDecompressor()
    for record, piece in zip(first, slices, strict=True):
        yield pack.compress(record if len(piece) < SLICE or record == piece else unpack.decompress(record))
    yield from map(pack.compress, records)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 32 << 20, revisit_bytes: int = 1000,
                   date: dt.datetime | None = None) -> None:
    """Archive ``pages`` (``page_id, url, html``) in new files of about ``archive_bytes`` of payload under ``path``.

    Of equal payloads of at least ``revisit_bytes``, the page with the largest ``page_id`` is stored as a response and
    the others revisit it.  Rows that repeat that id are responses too.  A null html is an empty payload.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    own = pages.select("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "url", "html",
                       F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    narrow = stored(own.select("page_id", "page", "digest", "size"), "payloads")
    shared = (narrow.where(F.col("size") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = narrow.where(F.col("size") >= revisit_bytes).join(shared, "digest").where(
        ~F.col("page_id").eqNullSafe(F.col("response"))).select("page", "digest", F.col("response").cast("string").alias("refers_to"))
    archives = (narrow.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1
    # Both sides lie by page and digest already, so the join moves no html again.
    spread = (own.repartition(archives, "page", "digest").join(
        revisits.distinct().repartition(archives, "page", "digest"), ["page", "digest"], "left")
        .select("refers_to", F.col("page_id").cast("string"), "url", "html", "digest"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        records = (build_record(r.page_id, r.url, (r.html or "").encode("utf-8", "surrogatepass"), r.digest, r.refers_to,
                                stamp) for r in rows)
        for frame in compress_archive(records):
            yield pd.DataFrame({"frame": [frame]})

    (spread.mapInPandas(archive, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SKIPPED_FRAME.decode("latin-1")).text(path))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one archive."""
    dictionary = None
    if archive[:4] == DICTIONARY_FRAME:
        size, = struct.unpack("<I", archive[4:8])
        dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(archive), read_across_frames=True)
    with io.BufferedReader(source, 1 << 16) as lines:
        while lines.readline():
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def _page_id(record_id: str | None) -> str | None:
    return unquote(record_id.removeprefix("<urn:page:").removesuffix(">")) or None if record_id else None


def _describe_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for fields, block in read_records(archive):
                head, _, payload = block.partition(b"\r\n\r\n")
                stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                response = fields["WARC-Type"] == "response"
                if response and hashlib.sha1(payload).hexdigest() != stated:
                    raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                rows.append((_page_id(fields["WARC-Record-ID"]), int(head.rpartition(b": ")[2]), stated,
                             fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record under ``path``, ids as text.

    Size and digest are those of the full payload, for revisits too.  A response's payload is checked against its digest.
    """
    return (spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        _describe_records, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"))
