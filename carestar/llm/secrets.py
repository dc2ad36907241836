"""Secret scan: fixed patterns for known shapes, and character Markov models for random-looking strings.

Two first-order character models are trained: one on the random strings that the patterns find in the corpus, one on
the ordinary long names and words around them.  A long string whose likelihood under the first exceeds that
under the second by enough is reported as a further secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed when two spans start at one place.
KINDS = ("assign", "access", "hex", "markov")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: The parts of a name: a word in one case or with a capital, or a number.
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Least share of a transition's chance that does not come from its own count, for ordinary and for random strings.  As
#: it is fixed, what is rare does not grow ever less likely with the size of the corpus.
ORDINARY_SHARE, RANDOM_SHARE = 0.1, 0.5
#: Character classes of the models: digits, lower-case, upper-case, the signs of base64 and identifiers, and the start.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
START = len(ALPHABET)
_CODES = np.full(128, START, np.uint8)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(START)

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """``(kind, start, end)`` in code points of every match of the fixed patterns, leftmost first within a kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _touch(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a string from ``start`` to ``end`` touches any of ``spans``, in logarithmic time."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def touched(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    return touched


def _steps(word: str) -> np.ndarray:
    """Index of each transition, the first from the start state, in a flat matrix."""
    code = _CODES[np.frombuffer(word.encode(), np.uint8)].astype(np.int64)
    return np.concatenate(([START], code[:-1])) * START + code


def _labelled(text: str) -> Iterator[tuple[int, str]]:
    """Long strings with label 1 where a fixed pattern covers them, and with 0 if they are words or names.

    A name may hold numbers, but its parts have four characters or more on average; those of random strings are shorter.
    Other strings may be secrets that no pattern knows, or plain numbers; they have no label.
    """
    touched = _touch(known_secrets(text))
    for m in _CANDIDATE.finditer(text):
        if touched(*m.span()):
            yield 1, m[0]
        elif any(map(str.isalpha, m[0])):
            parts = _PART.findall(m[0])
            if sum(map(len, parts)) >= 4 * len(parts):
                yield 0, m[0]
                yield 0, m[0].upper()  # constants are named like everything else


def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, (START + 1) * START), np.int64)
    for batch in batches:
        for text in batch["text"]:
            for label, word in _labelled(text or ""):
                np.add.at(counts[label], _steps(word), 1)
    for label in (0, 1):
        used = np.flatnonzero(counts[label])
        yield pd.DataFrame({"label": label, "step": used, "n": counts[label][used]})


def _chances(counts: np.ndarray, fallback: np.ndarray | float, weight: int, least: float) -> np.ndarray:
    """Shares of each row's counts, mixed with ``fallback``, which weighs as much as ``weight`` counts, or ``least``."""
    n = counts.sum(axis=1, keepdims=True)
    share = np.maximum(least, weight / (n + weight))
    return (1 - share) * counts / np.maximum(n, 1) + share * fallback


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character transition, from all texts of ``docs``.

    The counts have at most two values per pair of characters, whatever the size of the corpus.  Without random
    strings in the corpus the first model stays uniform.
    """
    counted = (docs.select("text").mapInPandas(_count_partition, "label int, step int, n long")
               .groupBy("label", "step").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((2, (START + 1) * START))
    table[counted["label"], counted["step"]] += counted["n"]
    ordinary, random = table.reshape(2, START + 1, START)
    # An ordinary string's rare transitions fall back on how common the character is, a random one's on pure chance.
    common = _chances(ordinary.sum(axis=0, keepdims=True), 1 / START, START, ORDINARY_SHARE)
    return np.log(_chances(random, 1 / START, 20, RANDOM_SHARE) / _chances(ordinary, common, 20, ORDINARY_SHARE)).ravel()


def scan(text: str | None, ratios: np.ndarray, threshold: float = 12.0) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans; strings that touch a fixed span are not reported again.

    ``threshold`` is the least log-likelihood ratio of a whole string, in nats.  A string also needs a letter: plain
    numbers are not secrets.
    """
    text = text or ""
    known = known_secrets(text)
    touched = _touch(known)
    more = [("markov", m.start(), m.end()) for m in _CANDIDATE.finditer(text)
            if any(map(str.isalpha, m[0]))
            and not touched(*m.span())
            and ratios[_steps(m[0])].sum() >= threshold]
    return _ordered(known), _ordered(known + more)


def secret_spans(text: Column, ratios: np.ndarray, threshold: float = 12.0) -> Column:
    """Struct column ``known, spans``: arrays of ``kind, start, end``, ordered by start; empty for a null text."""
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"known {span}, spans {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t, ratios, threshold) for t in texts]
        as_dicts = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in row] for row in rows]
        return pd.DataFrame(as_dicts, columns=["known", "spans"])

    return found(text)
