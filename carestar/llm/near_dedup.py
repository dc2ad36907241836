"""Near duplicates by improved consistent weighted sampling over TF-IDF word shingles.

A text is its five-word shingles, each weighted by how often it occurs there and a little by how rare it is in the
corpus.  Consistent weighted sampling draws ``BANDS * ROWS`` shingles per text such that two texts draw the same one
with a chance equal to their weighted Jaccard similarity.  Texts that agree on all draws of a band meet in a bucket.
Pairs from buckets are verified by their exact weighted Jaccard similarity.  Classes are the connected components of the
verified links.

A bucket may hold a third of the corpus, so its pairs are never listed.  Copies with the same words collapse to one
text first.  Then the smallest text of each bucket is compared with the others, which joins most groups of near copies.
After that, in rounds, some texts of each bucket that still holds several classes are compared with all its texts, in
blocks, and leave the bucket.  A bucket is finished when one class is left in it.  Every pair of a bucket is thus either
compared or already joined through others, and a group of n near copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import numbered, stored, stored_alone
from carestar.llm.words import join_words, mix, portions, shingle_hashes, word_hashes
from carestar.operators.graph import connected_components

BANDS, ROWS = 12, 4
#: Document frequencies are counted in so many buckets of shingles: rare shingles share a low count, common ones stand out.
FREQUENCY_BITS = 18
#: The rarest shingle weighs so many times the most common one.  In a large group of near copies, the shared shingles are
#: common and each copy's edits are rare.  A wide range would part them: whether two texts are alike should depend on them
#: more than on how many others resemble them.
RARITY_RANGE = 1.05
#: So many texts of a bucket are compared with all others in the first round after its smallest; later rounds take more.
PROBES = 256
#: Bytes of shingles in a block of texts that are compared together.
BLOCK = 1 << 22
_CHUNK = 1 << 8
_SLOTS = np.random.default_rng(11).integers(1 << 31, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFT = np.random.default_rng(12).random(BANDS * ROWS, np.float32)
_GRID = np.concatenate((np.linspace(0, 0.1, 100_000, endpoint=False), np.linspace(0.1, 20, 200_000)))
#: Evenly spaced quantiles of the Gamma(2, 1) distribution.
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
    rows = 0
    for batch in batches:
        rows += len(batch)
        for vector in batch["vector"]:
            counts[np.unique(np.frombuffer(vector, "<u4") >> (32 - FREQUENCY_BITS))] += 1
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(counts[used], rows)})


def rarity(texts: DataFrame) -> np.ndarray:
    """Weight of each shingle bucket, from 1 to ``RARITY_RANGE``, by its inverse frequency over ``texts`` (``vector``).

    Its size does not depend on the corpus.
    """
    counted = (texts.select("vector").mapInPandas(_count_partition, "bucket int, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = counted[counted["bucket"] >= 0]
    frequency = np.ones(1 << FREQUENCY_BITS)
    frequency[seen["bucket"]] = seen["n"]
    texts = max(1, counted["n"][counted["bucket"] < 0].sum())
    return (1 + (RARITY_RANGE - 1) * np.log1p(texts / frequency) / np.log1p(texts)).astype(np.float32)


def consistent_samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The draws of one text: for each slot a code of the sampled shingle and its quantised weight.

    For each slot and shingle, ``rate`` and ``cost`` are Gamma draws and ``shift`` is uniform, all fixed by the
    shingle.  The weight's logarithm is rounded down on a grid of step ``rate``, and the smallest cost over the grid's
    next weight wins.
    """
    best = np.full(BANDS * ROWS, np.inf, np.float32)
    codes = np.zeros(BANDS * ROWS, np.uint64)
    slots = np.arange(BANDS * ROWS)
    seeds = shingles.astype(np.uint32)
    shifts = (mix(shingles) >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
    log_weights = np.log(weights)
    for start in range(0, len(shingles), _CHUNK):
        part = slice(start, start + _CHUNK)
        draw = np.multiply.outer(seeds[part], _SLOTS)
        draw ^= draw >> np.uint32(15)
        rate = _GAMMA[(draw >> np.uint32(16)).astype(np.intp)]
        shift = shifts[part, None] + _SHIFT
        level = log_weights[part, None] / rate
        level += shift
        np.floor(level, out=level)
        shift -= level
        shift -= 1
        shift *= rate
        shift += _LOG_GAMMA[(draw & np.uint32(0xFFFF)).astype(np.intp)]
        first = shift.argmin(axis=0)
        lowest = shift[first, slots]
        code = mix(shingles[part][first] + level[first, slots].astype(np.int64).view(np.uint64))
        codes = np.where(lowest < best, code, codes)
        best = np.minimum(lowest, best)
    return codes


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``content``, which is equal for texts with the same words, and ``vector``, the sorted shingles in four bytes each."""
    for batch in batches:
        done = 0
        for part in portions(batch["text"]):
            words, limits = word_hashes(part)
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(limits[:-1], np.diff(limits)).astype(np.uint64)
            sums = [np.append(np.uint64(0), np.cumsum(mix(words + place * np.uint64(odd))))
                    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
            content = [f"{a:016x}{b:016x}" if full else None for a, b, full in zip(
                *(s[limits[1:]] - s[limits[:-1]] for s in sums), np.diff(limits) > 0, strict=True)]
            shingles, offsets = join_words(words, limits)
            short = (shingles >> np.uint64(32)).astype("<u4")
            yield pd.DataFrame({"row": batch["row"].iloc[done:done + len(part)].to_numpy(),
                                "doc_id": batch["doc_id"].iloc[done:done + len(part)].to_numpy(), "content": content,
                                "vector": [np.sort(short[start:end]).tobytes()
                                           for start, end in zip(offsets[:-1], offsets[1:], strict=True)]})
            done += len(part)


def _draw(frequency: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The buckets of each text, one for each band of its draws."""
    band = np.arange(BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands = []
            for vector in batch["vector"]:
                own, count = np.unique(np.frombuffer(vector, "<u4"), return_counts=True)
                weight = count * frequency[own >> (32 - FREQUENCY_BITS)]
                codes = consistent_samples(mix(own.astype(np.uint64) + np.uint64(1)), weight.astype(np.float32)).reshape(BANDS, ROWS)
                bands.append(mix(mix(codes + band).sum(axis=1, dtype=np.uint64)).astype(np.int64))
            yield pd.DataFrame({"row": batch["row"], "bytes": batch["vector"].map(len), "bands": bands})

    return draw


def weighted_jaccard(a: bytes, b: bytes, frequency: np.ndarray) -> float:
    """Exact similarity of two sorted shingle lists under the given weights of shingle buckets."""
    (left, m), (right, n) = (np.unique(np.frombuffer(x, "<u4"), return_counts=True) for x in (a, b))
    weigh = lambda shingles, counts: float(frequency[shingles >> (32 - FREQUENCY_BITS)] @ counts)
    both, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    shared = weigh(both, np.minimum(m[i], n[j]))
    return shared / max(weigh(left, m) + weigh(right, n) - shared, 1e-9)


def _verified(pairs: DataFrame, vectors: DataFrame, frequency: np.ndarray, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``src``, ``dst``) whose texts are similar enough."""

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(x, y, frequency) for x, y in zip(a, b, strict=True)], dtype=float)

    return (pairs.join(vectors.select(F.col("row").alias("src"), F.col("vector").alias("a")), "src")
            .join(vectors.select(F.col("row").alias("dst"), F.col("vector").alias("b")), "dst")
            .where(similarity("a", "b") >= threshold).select("src", "dst"))


def _spread(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``row, label``: for each linked text the smallest label of its own and of those linked to it."""
    ends = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    seen = F.least(F.coalesce("label", "dst"), "dst")
    return (ends.join(labels.withColumnRenamed("row", "dst"), "dst", "left").groupBy("src").agg(F.min(seen).alias("label"))
            .select(F.col("src").alias("row"), F.least("src", "label").alias("label")))


def _overlaps(frequency: np.ndarray, threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Links between a block of texts and a block of probes, each a frame of ``row, label, vector``."""

    def occurrences(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Shingles numbered by their occurrence in the text, so that repeats count as different, and where texts begin."""
        lists = [np.frombuffer(v, "<u4") for v in vectors]
        starts = np.cumsum([0, *map(len, lists)])
        shingles = np.concatenate(lists).astype(np.uint64)
        fresh = np.append(True, shingles[1:] != shingles[:-1])
        fresh[starts[:-1]] = True
        first = np.flatnonzero(fresh)
        place = np.arange(len(shingles)) - np.repeat(first, np.diff(np.append(first, len(shingles))))
        return shingles | place.astype(np.uint64) << np.uint64(32), starts

    def compare(texts: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        if len(texts) and len(probes):
            (own, starts), (theirs, limits) = occurrences(texts["vector"]), occurrences(probes["vector"])
            known, theirs_at = np.unique(theirs, return_inverse=True)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at[known[at] != own] = len(known)
            weigh = lambda codes: frequency[(codes & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - FREQUENCY_BITS)].astype(float)
            weights, total = weigh(known), np.add.reduceat(weigh(own), starts[:-1])
            rows, labels, probe_labels = texts["row"].to_numpy(), texts["label"].to_numpy(copy=True), probes["label"].to_numpy(copy=True)
            for k, row in enumerate(probes["row"]):
                held = theirs_at[limits[k]:limits[k + 1]]
                shared = np.zeros(len(known) + 1)
                shared[held] = weights[held]
                both = np.add.reduceat(shared[at], starts[:-1])
                alike = np.flatnonzero((labels != probe_labels[k]) & (both >= threshold * (total + weights[held].sum() - both)))
                # Texts with one label are joined already: a link to one of them joins all.
                joined, first = np.unique(labels[alike], return_index=True)
                linked = rows[alike[first]]
                found.append(np.column_stack((np.minimum(linked, row), np.maximum(linked, row))))
                for own in (labels, probe_labels):
                    own[np.isin(own, joined)] = probe_labels[k]
        return pd.DataFrame(np.concatenate(found), columns=["src", "dst"])

    return compare


def _block_links(placed: DataFrame, probes: DataFrame, vectors: DataFrame, compare: Callable) -> DataFrame:
    """Links between the texts of each bucket and its probes.

    Both sides are cut into blocks of about ``BLOCK`` bytes, ``tall`` and ``wide`` in number, and each pair of blocks is
    one group.  A text is thus sent once for each block of probes, not once for each probe.
    """
    block = lambda count: F.pmod(F.xxhash64("row"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    texts = placed.withColumns({"i": block("tall"), "j": every("wide")}).join(vectors, "row")
    others = probes.withColumns({"i": every("tall"), "j": block("wide")}).join(vectors, "row")
    grouped = lambda side: side.select([F.col(c).alias(c) for c in ("bucket", "i", "j", "row", "label", "vector")]).groupBy(
        "bucket", "i", "j")
    return grouped(texts).cogroup(grouped(others)).applyInPandas(compare, "src long, dst long")


def _linked(texts: DataFrame, frequency: np.ndarray, threshold: float) -> DataFrame:
    """``node, component`` for the texts (``row, vector``) that have a near duplicate among them.

    Between rounds, texts carry the smallest label seen along their links.  Equal labels imply a path of links, so
    texts that share one need no comparison; the components themselves are computed once, from all links.
    """
    drawn = stored(texts.mapInPandas(_draw(frequency), "row long, bytes int, bands array<long>"), "near-draws")
    buckets = drawn.select("row", "bytes", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("low")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "near-buckets")
    # The stored list of rows has a known size: Spark sends it to all tasks if it is small, and only else moves the vectors.
    compared = stored(members.select("row").distinct(), "near-compared")
    vectors = stored(texts.join(compared, "row", "left_semi"), "near-vectors")
    pairs = members.where("row != low").select(F.col("low").alias("src"), F.col("row").alias("dst")).distinct()
    links = [stored(_verified(pairs, vectors, frequency, threshold), "near-links")]
    members = members.where("row != low").select("bucket", "row", "bytes")
    labels, turns = _spread(links[0], members.select("row", F.col("row").alias("label")).limit(0)), PROBES
    while True:
        labels = stored(labels, "near-labels")
        placed = members.join(labels, "row", "left").select("bucket", "row", "bytes", F.coalesce("label", "row").alias("label"))
        sizes = placed.groupBy("bucket").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"),
            F.sum("bytes").alias("bytes")).where("low < high").select(
            "bucket", "low", "n", F.ceil(F.col("bytes") / BLOCK).alias("tall"),
            F.ceil(F.col("bytes") / F.col("n") * F.least("n", F.lit(turns)) / BLOCK).alias("wide"))
        placed = stored(placed.join(sizes, "bucket"), "near-open")
        if placed.isEmpty():
            break
        turn = F.when(F.col("n") <= turns, F.col("row")).otherwise(F.pmod(F.xxhash64("row"), F.lit(turns)))
        probes = stored(placed.where("label != low").groupBy("bucket", "tall", "wide", turn.alias("turn"))
                        .agg(F.min(F.struct("row", "label")).alias("probe"))
                        .select("bucket", "tall", "wide", "probe.*"), "near-probes")
        links.append(stored(_block_links(placed, probes, vectors, _overlaps(frequency, threshold)).distinct(), "near-links"))
        labels = _spread(reduce(DataFrame.unionByName, links), labels)
        members = placed.where(F.col("n") > turns).select("bucket", "row", "bytes").join(
            probes.select("bucket", "row"), ["bucket", "row"], "left_anti")
        turns *= 16
    return connected_components(reduce(DataFrame.unionByName, links))


def _classes(docs: DataFrame, number: Column, threshold: float) -> DataFrame:
    """``row, doc_id, keep, class_size``: ``keep`` is the smallest ``doc_id`` of the class and its row number."""
    described = stored(docs.select(number.alias("row"), F.col("doc_id").cast("string"), "text").mapInPandas(
        _describe, "row long, doc_id string, content string, vector binary")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "near-texts")
    narrow = described.select("row", "doc_id", F.coalesce("content", F.col("row").cast("string")).alias("content"))
    firsts = narrow.groupBy("content").agg(F.min("row").alias("first"))
    copies = stored(narrow.join(firsts, "content").where("row != first").select("row"), "near-copies")
    texts = described.where(F.length("vector") > 0).select("row", "vector").join(copies, "row", "left_anti")
    # Weights differ by up to RARITY_RANGE: this bound keeps every pair whose plain similarity reaches the threshold.
    least = threshold / (threshold + (1 - threshold) * RARITY_RANGE)
    linked = _linked(texts, rarity(texts), least).select(F.col("node").alias("first"), "component")
    placed = stored(narrow.join(firsts.join(linked, "first", "left"), "content").select(
        "row", "doc_id", F.coalesce("component", "first").alias("class")), "near-placed")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    sizes = placed.groupBy("class").agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(sizes, "class")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size`` for each row of ``docs`` (``doc_id``, ``text``).

    A class is a connected group of texts whose shingles have a Jaccard similarity of at least ``threshold``, repeats
    counted; weights can let in pairs up to a hundredth below it.  Its id is its smallest ``doc_id``.  Texts of
    fewer than five words are only alike when their words are the same, and a null or wordless text is alike to none.  Other columns are ignored; repeated rows are each returned.
    """
    return _classes(docs, F.monotonically_increasing_id(), threshold).select(
        "doc_id", F.col("keep.doc_id").alias("class_id"), "class_size")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, less all but one row of each class: the one with the smallest ``doc_id``."""
    docs, row = numbered(docs, "near-docs")
    # Stored, the list has a known size, so that the texts only move if it is too long to be sent to all tasks.
    extra = stored_alone(docs.sparkSession, lambda: _classes(docs, F.col(row), threshold).where(
        F.col("row") != F.col("keep.row")).select(F.col("row").alias(row)), "near-extra")
    return docs.join(extra, row, "left_anti").drop(row)
