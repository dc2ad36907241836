"""Benchmark decontamination: find short test items inside long documents by size-partitioned MinHash containment.

An item counts as leaked when at least ``threshold`` of its five-word shingles occur in a document.  MinHash compares
sets of like size well and a short item with a long document badly, so items are partitioned by size and each size
class is compared with document windows of a matching size: a window is twice as long as the class's largest item and
starts at every such length, so that it holds any passage of that size.  An item and a window that share one of
``SLOTS`` minima are a candidate; at 80% containment, about one pair in a hundred thousand fails to share one.  Each
candidate is then verified against the whole document by exact containment of the word shingles.  Items of one or two
shingles would often share no minimum even with the smallest window, so their shingles are looked up directly.

Items travel to the tasks in blocks of a fixed size, so documents are never shuffled and a large benchmark costs
further passes instead of memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.words import portions, shingle_hashes

SLOTS = 48
SMALLEST = 8
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 22
_STRIDE = 1 << 12


def word_shingles(text: str, size: int = 5) -> set[tuple[str, ...]]:
    """The distinct runs of ``size`` lower-cased words."""
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[k:] for k in range(size)), strict=False))


def block_minima(shingles: np.ndarray, block: int) -> np.ndarray:
    """For each run of ``block`` shingles, the smallest value of each slot's hash."""
    parts = []
    whole = len(shingles) // block * block
    for start in range(0, whole, _STRIDE):
        values = shingles[start:min(start + _STRIDE, whole)].reshape(-1, block, 1) * _MULTIPLIERS
        parts.append(values.min(axis=1))
    if whole < len(shingles):
        parts.append((shingles[whole:, None] * _MULTIPLIERS).min(axis=0, keepdims=True))
    return np.concatenate(parts)


def _pair_minima(minima: np.ndarray) -> np.ndarray:
    """Minima of each block together with the next one; the last stands alone."""
    return np.minimum(minima, np.concatenate((minima[1:], minima[-1:])))


class ItemIndex:
    """Signatures of a bounded block of benchmark items, by size class."""

    def __init__(self, items: list[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.items = [(item_id, text) for item_id, text in items if text]

    @cached_property
    def shingles(self) -> list[set]:
        return [word_shingles(text) for _, text in self.items]

    @cached_property
    def hashes(self) -> list[np.ndarray]:
        return [np.unique(shingle_hashes([text])[0]) for _, text in self.items]

    @cached_property
    def short(self) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of all items that have one or two, in order, and the item of each."""
        pairs = sorted((value, k) for k, own in enumerate(self.hashes) if len(own) <= 2 for value in own)
        return np.array([value for value, _ in pairs], np.uint64), np.array([k for _, k in pairs], np.int64)

    @cached_property
    def classes(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each size class: a bit filter of the minima, the minima in order, and the item of each."""
        members: dict[int, list[tuple[np.ndarray, int]]] = {}
        for k, own in enumerate(self.hashes):
            if len(own) > 2:
                size = max(SMALLEST, 1 << (len(own) - 1).bit_length())
                members.setdefault(size, []).append(((own[:, None] * _MULTIPLIERS).min(axis=0), k))
        out = {}
        for size, rows in members.items():
            minima = np.concatenate([m for m, _ in rows])
            owner = np.repeat([k for _, k in rows], SLOTS)
            order = np.argsort(minima, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[minima >> np.uint64(64 - _FILTER_BITS)] = True
            out[size] = seen, minima[order], owner[order]
        return out

    def candidates(self, texts: Sequence[str]) -> list[set[int]]:
        """For each text, the items that share a minimum with one of its windows of their size class, or a short item's shingle.

        Windows run over all texts on end; one that spans several texts names a candidate for each of them.
        """
        found: list[set[int]] = [set() for _ in texts]
        shingles, offsets = shingle_hashes(texts)
        values, owner = self.short
        if len(values):
            first, last = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
            for k in np.flatnonzero(first < last):
                found[np.searchsorted(offsets, k, "right") - 1].update(owner[first[k]:last[k]].tolist())
        if not len(shingles) or not self.classes:
            return found
        block, minima = SMALLEST, block_minima(shingles, SMALLEST)
        while block <= max(self.classes):
            if block in self.classes:
                seen, values, owner = self.classes[block]
                window = _pair_minima(minima)
                hits = np.argwhere(seen[window >> np.uint64(64 - _FILTER_BITS)])
                value = window[hits[:, 0], hits[:, 1]]
                first, last = np.searchsorted(values, value), np.searchsorted(values, value, "right")
                for k in np.flatnonzero(first < last):
                    start = hits[k, 0] * block
                    a = np.searchsorted(offsets, start, "right") - 1
                    b = np.searchsorted(offsets, start + 2 * block, "left")
                    for text in range(a, min(b, len(texts))):
                        found[text].update(owner[first[k]:last[k]].tolist())
            minima, block = _pair_minima(minima)[::2], 2 * block
        return found

    def leaks(self, texts: Sequence[str | None]) -> Iterator[list[tuple[object, float]]]:
        """For each text, ``(item_id, containment)`` of each item that it holds, after exact verification."""
        for part in portions(texts):
            for text, hits in zip(part, self.candidates(part), strict=True):
                own = word_shingles(text) if hits else set()
                shares = ((k, len(self.shingles[k] & own) / max(1, len(self.shingles[k]))) for k in sorted(hits))
                yield [(self.items[k][0], share) for k, share in shares if share >= self.threshold]


def _item_blocks(benchmark: DataFrame, items_per_pass: int) -> list[DataFrame]:
    blocks = -(-benchmark.count() // items_per_pass)
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [benchmark.where(place == k) for k in range(blocks)]


def leaked_items(text: Column, items: DataFrame, threshold: float = 0.8) -> Column:
    """Array column of ``item_id, containment`` for a block of items small enough to send to every task."""
    index = ItemIndex([tuple(row) for row in items.select("item_id", "text").toLocalIterator()], threshold)
    kind = items.schema["item_id"].dataType.simpleString()

    @F.pandas_udf(f"array<struct<item_id: {kind}, containment: double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": c} for i, c in found] for found in index.leaks(texts)], dtype=object)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_per_pass: int = 50_000) -> DataFrame:
    """``doc_id, item_id, containment`` for every benchmark item that a document holds.

    Null texts and texts or items of fewer than five words have no shingle and never match.  Repeated rows of either
    table give repeated results.  An empty table gives an empty result.
    """
    parts = [docs.select("doc_id", F.explode(leaked_items(F.col("text"), block, threshold)).alias("leak"))
             .select("doc_id", "leak.item_id", "leak.containment")
             for block in _item_blocks(benchmark, items_per_pass)]
    empty = docs.select("doc_id").limit(0).join(benchmark.select("item_id").limit(0), F.lit(False)).withColumn(
        "containment", F.lit(0.0))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def drop_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_per_pass: int = 50_000) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    for block in _item_blocks(benchmark, items_per_pass):
        docs = docs.where(F.size(leaked_items(docs["text"], block, threshold)) == 0)
    return docs
