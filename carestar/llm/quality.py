"""Text quality with a factorisation machine.

Features are hashed words, binned statistics of the text's structure, and binned numeric metadata.  Besides a weight,
each feature has a short vector, and each pair of features interacts by the product of their vectors.  The sum over
all pairs follows from the square of the sum less the sum of the squares, so a text is scored in time linear in its
number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.words import portions, word_hashes

WORD_BITS = 13
#: Each binned number has this many places after those of the words.
BINS = 32
#: Capitals, digits, spaces, line ends, sentence marks, other signs, other letters; then words, distinct words, length.
STATISTICS = 10
RANK = 8


@cache
def _character_kinds() -> np.ndarray:
    def kind(c: str) -> int:
        if c.isalpha():
            return 0 if c.isupper() else 6
        return 1 if c.isdigit() else 3 if c == "\n" else 2 if c.isspace() else 4 if c in ".,;:?!'\"-()" else 5
    return np.fromiter((kind(chr(c)) for c in range(0x110000)), np.uint8, 0x110000)


def _binned(values: np.ndarray) -> np.ndarray:
    """Bin on a logarithmic scale; the ends take all beyond them."""
    return np.clip(np.round(np.log2(np.maximum(values, 0) + 2.0**-10) + 10), 0, BINS - 1).astype(np.int64)


def features(texts: Sequence[str | None], metadata: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the places and values of its features; ``metadata`` has a row of numbers for each."""
    done = 0
    for part in portions(texts):
        words, offsets = word_hashes(part)
        lengths = np.array([len(text) for text in part])
        code = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.bincount(np.repeat(np.arange(len(part)) * 8, lengths) + _character_kinds()[code],
                            minlength=8 * len(part)).reshape(-1, 8)[:, :7]
        shares = kinds / np.maximum(lengths, 1)[:, None]
        for k in range(len(part)):
            own = words[offsets[k]:offsets[k + 1]]
            places, counts = np.unique(own >> np.uint64(64 - WORD_BITS), return_counts=True)
            values = np.sqrt(counts)
            numbers = np.concatenate((shares[k], [len(own) / max(1, lengths[k]), len(places) / max(1, len(own)),
                                                  lengths[k]], metadata[done + k]))
            bins = (1 << WORD_BITS) + np.arange(len(numbers)) * BINS + _binned(numbers)
            norm = max(1e-9, float(np.sqrt(len(own))))
            yield (np.concatenate((places.astype(np.int64), bins)),
                   np.concatenate((values / norm, np.full(len(bins), 0.5))).astype(np.float32))
        done += len(part)


class FactorisationMachine:
    """Weights and interaction vectors of all feature places."""

    def __init__(self, places: int, seed: int = 0):
        self.bias = 0.0
        self.weights = np.zeros((places, 1 + RANK), np.float32)
        self.weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (places, RANK))

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        parts = self.weights[places] * values[:, None]
        pairs = parts[:, 1:].sum(axis=0) ** 2 - (parts[:, 1:] ** 2).sum(axis=0)
        return float(1 / (1 + np.exp(-np.clip(self.bias + parts[:, 0].sum() + pairs.sum() / 2, -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, batch: int = 128,
            rate: float = 0.05, penalty: float = 1e-5) -> FactorisationMachine:
        """Minimise the log loss by stochastic steps whose size adapts to each weight."""
        rng, seen = np.random.default_rng(1), np.full_like(self.weights, 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), batch):
                chosen = order[start:start + batch]
                x = np.zeros((len(chosen), len(self.weights)), np.float32)
                for k, row in enumerate(chosen):
                    x[k, rows[row][0]] = rows[row][1]
                used = np.flatnonzero(x.any(axis=0))
                x, own = x[:, used], self.weights[used]
                sums = x @ own[:, 1:]
                raw = self.bias + x @ own[:, 0] + (sums**2 - x**2 @ own[:, 1:] ** 2).sum(axis=1) / 2
                error = (1 / (1 + np.exp(-raw)) - labels[chosen]).astype(np.float32)[:, None] / len(chosen)
                step = np.empty_like(own)
                step[:, :1] = x.T @ error
                step[:, 1:] = x.T @ (error * sums) - (x**2).T @ error * own[:, 1:]
                step += penalty * own
                seen[used] += step**2
                self.weights[used] -= rate * step / np.sqrt(seen[used])
                self.bias -= rate * float(error.sum())
        return self


def _metadata(docs: DataFrame, names: Sequence[str]) -> Column:
    return F.array(*(F.coalesce(docs[name].cast("double"), F.lit(0.0)) for name in names)).cast("array<double>")


def _numbers(metadata: pd.Series, width: int) -> np.ndarray:
    return np.array(metadata.tolist(), float).reshape(len(metadata), width)


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), most_rows: int = 10_000) -> FactorisationMachine:
    """Fit on at most about ``most_rows`` of the labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are ignored.  Only the chosen rows'
    features reach the driver.  Without labelled rows every text scores 0.5 or nearly so.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select("doc_id", "quality")
    share = max(1, -(-known.count() // most_rows))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0))
    width = len(metadata)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(features(batch["text"], _numbers(batch["metadata"], width)))
            yield pd.DataFrame({"quality": batch["quality"], "places": [p.astype("<i4").tobytes() for p, _ in found],
                                "sizes": [v.tobytes() for _, v in found]})

    rows = (docs.select("doc_id", "text", _metadata(docs, metadata).alias("metadata")).join(chosen, "doc_id")
            .select("text", "metadata", F.col("quality").cast("double").alias("quality"))
            .mapInPandas(describe, "quality double, places binary, sizes binary").toPandas())
    model = FactorisationMachine((1 << WORD_BITS) + (STATISTICS + width) * BINS)
    pairs = [(np.frombuffer(p, "<i4"), np.frombuffer(v, "<f4")) for p, v in zip(rows["places"], rows["sizes"], strict=True)]
    return model.fit(pairs, rows["quality"].to_numpy(float))


def quality_score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> Column:
    """Score column (0 to 1) for the rows of ``docs``; null and empty texts are scored by their statistics alone."""
    width = len(metadata)

    @F.pandas_udf("double")
    def score(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([model.score(*row) for row in features(texts, _numbers(numbers, width))], dtype=float)

    return score(docs["text"], _metadata(docs, metadata))
