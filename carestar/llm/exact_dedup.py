"""Exact deduplication with an extendible-hash index on shared files.

1. Each task reads its share of the texts, folds white space, and chains equal texts locally: only the first of each
   is a head whose bytes go on.  A text that makes up a third of the corpus so sends one head per task, not one per row.
2. A directory over the leading bits of the hash keys is grown from a histogram of the heads' bytes: a bucket that
   would exceed its limit is split on its next bit, and the directory doubles when a bucket needs more bits than it has.
3. Owner tasks each take whole buckets, that is ranges of keys, in key order.  Heads with equal keys are compared byte
   by byte; different texts under one key form separate chains.  The resulting index is written as Parquet.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import numbered, stored, stored_alone

#: Bytes of distinct texts that a task remembers before it starts a new local table.
LOCAL_BYTES = 16 << 20
BUCKET_BYTES = 16 << 20
MAX_DEPTH = 24
_TO_SPACE = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_RUN = re.compile(rb"  +")


def fold_space(text: str | None) -> bytes:
    """UTF-8 text with each run of ASCII white space made one space; null counts as empty."""
    folded = (text or "").encode("utf-8", "surrogatepass").translate(_TO_SPACE)
    return _RUN.sub(b" ", folded) if b"  " in folded else folded


def _chain_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each row the first row of its text in this task; ``body`` holds the packed text of such first rows."""
    heads: dict[int, list[tuple[int, bytes]]] = {}
    held, pack = 0, zstandard.ZstdCompressor(level=1)
    for batch in batches:
        keys, firsts, digests, bodies = [], [], [], []
        for row, text in zip(batch["row"], batch["text"], strict=True):
            folded = fold_space(text)
            digest = hashlib.sha256(folded)
            key = xxhash.xxh3_64_intdigest(folded)
            packed = pack.compress(folded)
            chain = heads.setdefault(key, [])
            first = next((head for head, body in chain if body == packed), None)
            keys.append(key - (1 << 63))
            digests.append(digest.hexdigest())
            firsts.append(row if first is None else first)
            bodies.append(packed if first is None else None)
            if first is None:
                chain.append((row, packed))
                held += len(packed)
            if held > LOCAL_BYTES:
                heads, held = {}, 0
        yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "key": keys, "head": firsts,
                            "text_sha256": digests, "body": pd.Series(bodies, dtype=object)})


def grow_directory(sizes: dict[int, int], depth: int, limit: int) -> list[int]:
    """Directory of an extendible-hash index: the bucket of each prefix of its final depth.

    ``sizes`` has the bytes under each prefix of ``depth`` bits.  Buckets over ``limit`` split on their next bit until
    they fit or run out of bits.
    """
    level = [sizes.get(prefix, 0) for prefix in range(1 << depth)]
    totals = [level]
    while len(level) > 1:
        level = [a + b for a, b in zip(level[::2], level[1::2], strict=True)]
        totals.insert(0, level)
    over = lambda bucket: bucket[0] < depth and totals[bucket[0]][bucket[1]] > limit
    directory, bits = [(0, 0)], 0  # for each entry, its bucket's depth and prefix
    while any(map(over, directory)):
        if any(over(bucket) and bucket[0] == bits for bucket in directory):
            directory, bits = [bucket for bucket in directory for _ in range(2)], bits + 1
        directory = [(bucket[0] + 1, entry >> (bits - bucket[0] - 1)) if over(bucket) else bucket
                     for entry, bucket in enumerate(directory)]
    numbers = {bucket: k for k, bucket in enumerate(dict.fromkeys(directory))}
    return [numbers[bucket] for bucket in directory]


def _own_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chain the heads of each key, which arrive together; only the different texts of one key are held."""
    unpack = zstandard.ZstdDecompressor()
    current, chain = None, []
    for batch in batches:
        places = []
        for key, row, body in zip(batch["key"], batch["row"], batch["body"], strict=True):
            if key != current:
                current, chain = key, []
            text = unpack.decompress(body)
            place = next((first for first, known in chain if known == text), None)
            if place is None:
                place = row
                chain.append((row, text))
            places.append(place)
        yield pd.DataFrame({"bucket": batch["bucket"], "key": batch["key"], "head": batch["row"], "chain": places})


def build_index(heads: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``bucket, key, head, chain``: for each head the first head with the same text.  Stored in the shared folder."""
    size = F.octet_length("body") + 64
    total = heads.agg(F.sum(size)).first()[0] or 0
    depth = min(MAX_DEPTH, (total // bucket_bytes).bit_length() + 4)
    prefix = lambda bits: F.shiftright(F.col("key"), 64 - bits) + (1 << (bits - 1)) if bits else F.lit(0).cast("long")
    sizes = dict(heads.groupBy(prefix(depth).alias("prefix")).agg(F.sum(size)).toLocalIterator())
    directory = grow_directory(sizes, depth, bucket_bytes)
    # Once stored, the directory has a known size, so Spark looks buckets up without moving the texts while it is small.
    entries = stored(heads.sparkSession.createDataFrame(
        pd.DataFrame({"entry": range(len(directory)), "bucket": directory}), "entry long, bucket int"), "exact-directory")
    placed = heads.withColumn("entry", prefix(len(directory).bit_length() - 1)).join(entries, "entry")
    owned = (placed.select("bucket", "key", "row", "body").repartition(max(directory) + 1, "bucket")
             .sortWithinPartitions("bucket", "key", "row"))
    return stored(owned.mapInPandas(_own_buckets, "bucket int, key long, head long, chain long"), "exact-index")


def _chained(docs: DataFrame, number: Column) -> DataFrame:
    """``row, doc_id, keep, group_size, text_sha256``: ``keep`` is the ``doc_id`` and row number of the row that stays."""
    rows = stored(docs.select(number.alias("row"), F.col("doc_id").cast("string"), "text").mapInPandas(
        _chain_locally, "row long, doc_id string, key long, head long, text_sha256 string, body binary")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "exact-texts")
    index = build_index(rows.where(F.col("body").isNotNull()).select("key", "row", "body"))
    chained = rows.select("row", "doc_id", "head", "text_sha256").join(index.select("head", "chain"), "head")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = chained.groupBy("chain").agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return chained.join(groups, "chain")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are the same after folding white space; a null text counts as empty.  Of equal texts the
    row with the smallest ``doc_id`` stays, a null id only when there is no other.  Of repeated rows one stays.
    """
    return _chained(docs, F.monotonically_increasing_id()).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the rows that ``exact_duplicates`` doesn't keep."""
    docs, row = numbered(docs, "exact-docs")
    extra = stored_alone(docs.sparkSession, lambda: _chained(docs, F.col(row)).where(F.col("row") != F.col("keep.row")).select(
        F.col("row").alias(row)), "exact-extra")
    return docs.join(extra, row, "left_anti").drop(row)
