"""Language identification with error-correcting output codes.

Each language gets a codeword.  One binary classifier per bit decides, from hashed character n-grams, between the
languages whose codeword has that bit set and the others.  Decoding adds up the classifiers' losses against every
codeword, each weighted by how well its bit separates that language, and picks the nearest.  A wrong bit is thus
outvoted, and two codewords at nearly the same distance mark an ambiguous text.

Training counts n-grams per language over all labelled rows in one distributed aggregation.  The model is a matrix
of ``BUCKETS`` rows by one column per bit, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.words import portions

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
MAX_BITS = 63


@cache
def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def ngram_buckets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hash buckets of its runs of one to three letters, with single spaces between words.

    A text without a letter has none.
    """
    for part in portions(texts):
        lowered = [text.lower() for text in part]
        code = _letters()[np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        kept = np.ones(len(code), bool)
        kept[1:] = (code[1:] != 32) | (code[:-1] != 32)
        limits = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        limits = np.concatenate(([0], np.cumsum(kept)))[limits]
        code = np.concatenate((code[kept], np.full(2, 32, np.uint32)))
        grams = np.empty((len(code) - 2, 3), np.uint16)
        run = np.zeros(len(code), np.uint32)
        for n in range(3):
            run = run[:len(code) - n] * np.uint32(0x01000193) + code[n:]
            mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            grams[:, n] = mixed[:len(grams)] >> np.uint32(32 - BUCKET_BITS)
        for start, end in zip(limits[:-1], limits[1:], strict=True):
            yield grams[start:end].ravel() if (code[start:end] != 32).any() else grams[:0].ravel()


def codewords(languages: int) -> np.ndarray:
    """One row of -1/+1 bits per language: every distinct split of the languages, or a fixed random choice of them.

    Few languages get the exhaustive code, in which two rows differ in more than half of the bits.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if 2 ** (languages - 1) - 1 <= MAX_BITS:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    tries = (rng.permuted(np.resize([1.0, -1.0], (MAX_BITS, languages)), axis=1).T for _ in range(200))
    return min(tries, key=lambda code: np.max(code @ code.T - np.eye(languages) * MAX_BITS))


@dataclass
class LanguageModel:
    """Codewords, the classifiers' n-gram weights, and how well each bit separates each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    separation: np.ndarray

    def predict(self, grams: np.ndarray) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is close; ``und`` with score 0 where none applies."""
        total = len(grams)
        if not total or not self.languages:
            return "und", 0.0, True
        margin = np.bincount(grams, minlength=BUCKETS) @ self.weights / total
        loss = np.logaddexp(0, -self.code * margin / self.separation.mean(axis=0) * min(np.sqrt(total), 30))
        distance = (loss * self.separation).sum(axis=1) / self.separation.sum(axis=1).clip(1e-9)
        share = np.exp(distance.min() - distance)
        share /= share.sum()
        first = int(share.argmax())
        rest = np.delete(share, first)
        return self.languages[first], float(share[first]), bool(rest.size and share[first] - rest.max() < 0.2)


def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for grams, lang in zip(ngram_buckets(batch["text"]), batch["lang"], strict=True):
            if len(grams):
                totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``text``, ``lang``) with a language and a letter; ties and repeats count.

    Without such a row the model answers ``und``.
    """
    counted = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
               .mapInPandas(_count_partition, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    for row, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        table[row, own["bucket"]] += own["n"].to_numpy()
    share = table / table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    on = (code > 0).astype(float)
    weights = (np.log((on / on.sum(axis=0).clip(1)).T @ share)
               - np.log(((1 - on) / (1 - on).sum(axis=0).clip(1)).T @ share)).T if code.size else np.zeros((BUCKETS, 0))
    separation = np.maximum(code * (share @ weights), 1e-6) if code.size else np.ones((len(languages), 1))
    return LanguageModel(languages, code, weights, separation)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct column ``lang_pred, score, ambiguous`` for ``text``."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(grams) for grams in ngram_buckets(texts)], columns=["lang_pred", "score", "ambiguous"])

    return predicted(text)
