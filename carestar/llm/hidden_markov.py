"""Hidden Markov language model over whole texts.

A text is a sequence of words and one end mark.  A latent state moves from word to word and emits a symbol: one of
the ``WORDS`` most frequent words itself, or the class of a rarer word, given by its last letters.  Within a class a
word has its share of the class's count.  Every pass of Baum-Welch runs over all training texts: each partition sums
its expected counts, and only those sums are gathered.  Scoring runs the scaled forward
recursion over the whole text, however long, and gives the exact log-likelihood.

Word counts cover every training word.  The most frequent ones, a bounded table, travel to the tasks; the others are
joined by word.

Texts are split and looked up once, a few megabytes at a time and in Arrow's arrays, so that a task's memory depends
neither on the number of texts nor on one Python object for each word.  Training and scoring both read the stored symbols.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.llm.storage import stored

#: The end mark; no word holds a space.
END = b" "
STATES = 8
WORDS = 20_000
CLASSES = 1_000
#: How the symbols of a text, ``WORDS + CLASSES`` in all, are stored.
SYMBOL = "<u2"
#: Words whose counts travel to the tasks.
FREQUENT = 200_000
#: Bytes of text that a task splits at once; a longer text stays whole.
PORTION = 4 << 20
#: Rows of word counts that a task gathers before it hands them on.
COUNTED = 1_000_000
#: Training cuts texts into runs of so many tokens, so that many advance at once; scoring never cuts.
TRAINING_RUN = 64
#: Tokens that a matrix of runs holds.
TRAINING_TOKENS = 1 << 18


def token_lists(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many tokens each text has, and those of all texts in order.

    Tokens are the words between ASCII white space, with A-Z in lower case, and the end mark; a null text has only the latter.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().cast(pa.binary())
    full = np.flatnonzero(pc.binary_length(words))
    begins = np.concatenate(([0], np.cumsum(pc.list_value_length(split))))
    lengths = np.diff(np.searchsorted(full, begins)) + 1
    order, inner = np.full(lengths.sum(), len(words), np.int32), np.ones(lengths.sum(), bool)
    inner[np.cumsum(lengths) - 1] = False
    order[inner] = full
    return lengths, pa.concat_arrays([words, pa.array([END])]).take(pa.array(order))


def tokens(text: str | None) -> list[bytes]:
    """The tokens of one text."""
    return token_lists(pa.array([text], pa.string()))[1].to_pylist()


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PORTION`` bytes of text; at the end, memory that Arrow holds in reserve is freed."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0))
        for start, stop in pairwise([0, *np.flatnonzero(np.diff(ends // PORTION)) + 1, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged() -> Iterator[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return iter(sums.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches(max_chunksize=100_000))

    held: list[pa.RecordBatch] = []
    for batch in _portions(batches):
        counts = pc.value_counts(token_lists(batch["text"])[1])
        held.append(pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"]))
        if sum(map(len, held)) > COUNTED:
            yield from merged()
            held.clear()
    if held:
        yield from merged()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts of ``docs``, stored."""
    counted = docs.select("text").mapInArrow(_count_partition, "word binary, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _classes(words: pa.Array) -> np.ndarray:
    """The class of each word, by its last three bytes."""
    last = pc.binary_slice(words, -3).dictionary_encode()
    classes = np.array([zlib.crc32(letters) % CLASSES for letters in last.dictionary.to_pylist()], np.int64)
    return classes[last.indices]


@dataclass
class Vocabulary:
    """Totals of the training tokens, the frequent words with their counts, and the classes' totals."""

    total: int
    distinct: int
    words: pa.Array
    counts: np.ndarray
    class_weight: np.ndarray


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    seen = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    enough = seen["n"][seen["words"].cumsum() >= FREQUENT]
    top = (counts.where(F.col("n") >= int(enough.max() if len(enough) else 0))  # so that few words are sorted
           .orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().combine_chunks())
    words = pa.concat_arrays([pa.array([], pa.binary()), *top["word"].chunks])
    ranked = counts.join(F.broadcast(counts.sparkSession.createDataFrame(
        pa.table({"word": words[:WORDS]}), "word binary")), "word", "left_anti")

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(CLASSES)
        for batch in batches:
            weight += np.bincount(_classes(batch["word"]), batch["n"].to_numpy() + 1, CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES, dtype="int32"), "weight": weight})

    weight = np.ones(CLASSES)
    for row in ranked.mapInArrow(classes, "class int, weight double").groupBy("class").agg(F.sum("weight")).collect():
        weight[row[0]] += row[1]
    return Vocabulary(int((seen["n"] * seen["words"]).sum()), int(seen["words"].sum()), words,
                      top["n"].to_numpy().astype(float), weight)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row and its text as symbols, stored, with all that scoring needs to know of its words.

    ``n_known`` and ``base_score`` cover the frequent words, ``others`` has the rest; ``within`` is the log10 share that
    the words have of their classes, without the counts of ``others``.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Place -1, the last of each table, stands for the other words.
        log_counts, log_classes = np.append(np.log10(vocabulary.counts + 1), 0), np.log10(vocabulary.class_weight)
        log_total = np.log10(vocabulary.total + vocabulary.distinct + 1)
        places = np.arange(len(vocabulary.words))
        table = np.append(np.where(places < WORDS, places, WORDS + _classes(vocabulary.words)), 0)
        for batch in _portions(batches):
            lengths, own = token_lists(batch["text"])
            begins = np.cumsum(lengths) - lengths
            place = pc.fill_null(pc.index_in(own, vocabulary.words), -1).to_numpy()
            symbols, logs, other = table[place], log_counts[place], place < 0
            others = own.filter(pa.array(other))
            symbols[other] = WORDS + _classes(others)
            within, classed = np.zeros(len(own)), symbols >= WORDS
            within[classed] = logs[classed] - log_classes[symbols[classed] - WORDS]
            rare = np.add.reduceat(other, begins, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in ("row", *keep)} | {
                "symbols": _cut(symbols.astype(SYMBOL), lengths), "n_tokens": lengths, "n_known": lengths - rare,
                "base_score": np.add.reduceat(logs, begins) - lengths * log_total, "within": np.add.reduceat(within, begins),
                "others": pa.ListArray.from_arrays(np.append(0, np.cumsum(rare)).astype("int32"), others)})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), *keep, "text")
    schema = T.StructType([field for field in rows.schema if field.name != "text"])
    for name, kind in (("symbols", T.BinaryType()), ("n_tokens", T.LongType()), ("n_known", T.LongType()),
                       ("base_score", T.DoubleType()), ("within", T.DoubleType()), ("others", T.ArrayType(T.BinaryType()))):
        schema = schema.add(name, kind)
    return stored(rows.mapInArrow(encoded, schema), "symbols")


def _cut(symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The symbols of all texts as one binary value for each text."""
    ends = np.append(0, np.cumsum(lengths) * symbols.itemsize).astype("int32")
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(symbols)])


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; emissions by symbol, one column per state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HiddenMarkov:
        """Shares of expected counts; every state keeps a small part of the overall symbol distribution."""
        overall = emits.sum(axis=1, keepdims=True) + 0.5
        emits = emits + 50 * overall / overall.sum()
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                   emits / emits.sum(axis=0))

    def log_likelihoods(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log of each symbol sequence's probability, by the scaled forward recursion; longest first inside."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[k] for k in order])
        begins = np.cumsum(lengths[order]) - lengths[order]
        active = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        logs = np.zeros(len(texts))
        state = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for step, n in enumerate(active):
            state = (state[:n] @ self.moves if step else state[:n]) * np.take(self.emits, flat[begins[:n] + step], axis=0)
            scale = state.sum(axis=1)
            logs[:n] += np.log(scale)
            state = state / scale[:, None]
        out = np.empty(len(texts))
        out[order] = logs
        return out

    def expected_counts(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, transition and emission counts over a matrix of equally long symbol runs, one in each row."""
        symbols = runs.T.ravel().astype(np.int64)
        emitted = np.take(self.emits.astype(np.float32), symbols, axis=0).reshape(*runs.T.shape, -1)
        ahead, onward = self.moves.astype(np.float32), np.ascontiguousarray(self.moves.T, np.float32)
        ones = np.ones((len(self.start), 1), np.float32)
        forward, scales = np.empty_like(emitted), np.empty((*runs.T.shape, 1), np.float32)
        for step, emit in enumerate(emitted):
            state = forward[step]
            np.multiply(forward[step - 1] @ ahead if step else self.start.astype(np.float32), emit, out=state)
            np.matmul(state, ones, out=scales[step])
            state /= scales[step]
        emitted /= scales
        moves, backward = np.zeros_like(self.moves), np.ones(emitted.shape[1:], np.float32)
        chances = np.empty((len(self.start), *runs.T.shape), np.float32)
        for step in range(len(emitted) - 1, -1, -1):
            reached = emitted[step] * backward
            forward[step] *= backward  # now the chance of each state at this step
            chances[:, step] = forward[step].T
            if step:
                moves += forward[step - 1].T @ reached * self.moves
                backward = reached @ onward
        emits = np.stack([np.bincount(symbols, chance.ravel(), len(self.emits)) for chance in chances], 1)
        return forward[0].sum(axis=0), moves, emits


def _runs(texts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Matrices of equally long runs: full ones, and the texts' remainders cut to the next shorter even length."""
    held: dict[int, list[np.ndarray]] = {}
    waiting: Counter[int] = Counter()
    for text in texts:
        size = TRAINING_RUN
        while len(text):
            while size > len(text):
                size //= 2
            whole = min(len(text), TRAINING_TOKENS) // size * size
            held.setdefault(size, []).append(text[:whole].reshape(-1, size))
            text = text[whole:]
            waiting[size] += whole
            if waiting[size] > TRAINING_TOKENS:
                waiting[size] = 0
                yield np.concatenate(held.pop(size))
    yield from map(np.concatenate, held.values())


def _summed(model: HiddenMarkov, texts: Iterator[np.ndarray]) -> list[np.ndarray]:
    sums = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
    for runs in _runs(texts):
        for total, part in zip(sums, model.expected_counts(runs), strict=True):
            total += part
    return sums


def train(docs: DataFrame, vocabulary: Vocabulary, passes: int = 17, seed: int = 5) -> HiddenMarkov:
    """Baum-Welch from random emissions, in ``passes`` over all texts; the first ones part the states.

    ``docs`` has the texts or, without a column ``text``, what ``encode_texts`` made of them.
    """
    rng = np.random.default_rng(seed)
    size = WORDS + CLASSES
    model = HiddenMarkov.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES),
                                     rng.gamma(1.0, 1.0, (size, STATES)))
    coded = (encode_texts(docs, vocabulary, keep=()) if "text" in docs.columns else docs).select("symbols")
    for _ in range(passes):
        model = _one_pass(coded, model)
    return model


def _one_pass(coded: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """Expected counts of each partition, summed by row of the three matrices laid on end."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, moves, emits = _summed(model, (np.frombuffer(row, SYMBOL) for batch in batches for row in batch["symbols"]))
        rows = np.concatenate((start[None], moves, emits))
        used = np.flatnonzero(rows.any(axis=1))
        yield pd.DataFrame({"row": used} | {f"s{k}": rows[used, k] for k in range(STATES)})

    names = [f"s{k}" for k in range(STATES)]
    summed = (coded.mapInPandas(counted, "row int, " + ", ".join(f"{n} double" for n in names))
              .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    rows = np.zeros((1 + STATES + WORDS + CLASSES, STATES))
    rows[summed["row"]] = summed[names]
    return HiddenMarkov.from_counts(rows[0], rows[1:1 + STATES], rows[1 + STATES:])


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkov) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

    ``docs`` has the texts or, without a column ``text``, what ``encode_texts`` made of them.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of counts plus one for each word on its own.  Words that the training texts
    lack count as seen zero times.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                logs = model.log_likelihoods([np.frombuffer(text, SYMBOL) for text in batch["symbols"].to_pylist()])
                yield batch.drop_columns(["symbols"]).append_column("score", pa.array(logs / np.log(10)))

    coded = encode_texts(docs, vocabulary) if "text" in docs.columns else docs
    part = coded.drop("others")
    part = part.mapInArrow(scored, part.drop("symbols").schema.add("score", "double"))
    rare = (coded.select("row", F.explode("others").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts")))
    more = F.coalesce("log_counts", F.lit(0.0))
    return part.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + F.col("within") + more).alias("score"))
