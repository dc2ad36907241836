"""Pack documents into training sequences of a fixed length: first-fit decreasing in random groups.

Documents are tokenised and closed with an end token.  What fills whole sequences is cut off first; the rests go to
random groups of bounded size.  Within a group, rests are placed by falling length, each into the first sequence with
room for it.  A tournament tree over the sequences' free room finds that one in logarithmic time.  As the groups are
random samples, each holds long and short rests alike and packs about as well as the whole table would.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored
from carestar.llm.word_bpe import WordEncoder
from carestar.llm.words import portions

#: Rests in a group on average.  A group leaves its last sequence partly empty, so larger groups waste less.
GROUP = 4096
_PORTION = 1 << 20


class RoomTree:
    """Free room of up to ``bins`` sequences, all empty at first.  Each inner node holds the larger of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the first bin with room for it; the bin and the room that it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        before = room[node]
        room[node] = before - length
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; no item is longer than ``capacity``.  Equal lengths keep their order."""
    tree = RoomTree(len(lengths), capacity)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        bins[item], before = tree.place(int(lengths[item]))
        offsets[item] = capacity - before
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: the token ids of each row's whole text in pieces of ``capacity``.

    ``ids`` holds four little-endian bytes for each id.  Every row ends with ``end_id``, a null or empty text too.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            done = 0
            for part in portions(batch["text"], _PORTION):
                ids, offsets = encoder.encode(part)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(part)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                at = offsets[doc] + start
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done:done + len(part)].iloc[doc].to_numpy(), "start": start,
                                    "length": length, "ids": [ids[a:b].tobytes() for a, b in zip(at, at + length, strict=True)],
                                    "doc_tokens": sizes[doc]})
                done += len(part)

    key = docs.schema["doc_id"].dataType
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, start long, length long, ids binary, doc_tokens long").withColumn("doc_id", F.col("doc_id").cast(key))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """All tokens of ``docs`` (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.  ``start`` is its
    place in the document and ``offset`` that in the sequence, which pieces fill without gaps.  A document is cut only
    where it fills a sequence.  Rows with a repeated or null id are documents of their own; other columns are ignored.
    """
    pieces = stored(cut_documents(docs, vocabulary_file, capacity, end_id)
                    .withColumn("sequence_id", F.monotonically_increasing_id()), "packing-pieces")
    whole, rests = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    groups = rests.count() // GROUP + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("sequence_id")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        # A sequence is named after the first piece in it, as no other sequence holds that piece.
        first = group["sequence_id"].groupby(bins).transform("min")
        return group.drop(columns="group").assign(sequence_id=first, offset=offsets)

    packed = rests.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).groupBy("group").applyInPandas(
        pack, rests.withColumn("offset", F.lit(0).cast("long")).schema)
    return whole.withColumn("offset", F.lit(0).cast("long")).unionByName(packed)
