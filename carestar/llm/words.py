"""Fast word and shingle hashing inside Spark tasks.

Words are maximal runs of letters and digits in the lower-cased text.  Texts are hashed many at a time, vectorised
over their code points, so a document costs no Python loop over its words.  Results come as one array for all texts
and the offsets at which each text's part begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")


def cut_before_spaces(text: str, size: int = PIECE) -> Iterator[str]:
    """Yield the text in pieces of about ``size`` characters, cut only where a space or line end follows a non-space.

    No word spans such a cut.  A text without one stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _BEFORE_SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def portions(texts: Sequence[str | None], size: int = PIECE) -> Iterator[list[str]]:
    """Split a batch into runs of texts of about ``size`` characters in all, to bound memory; null becomes empty."""
    part, held = [], 0
    for text in texts:
        text = text or ""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, in order, and the offsets of the texts in that array."""
    if len(texts) == 1 and len(texts[0]) > 2 * PIECE:
        words = np.concatenate([_hash_words(piece.lower())[0] for piece in cut_before_spaces(texts[0])])
        return words, np.array([0, len(words)])
    lowered = [text.lower() for text in texts]
    words, starts = _hash_words("\n".join(lowered))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in lowered)]))


def _hash_words(lowered: str) -> tuple[np.ndarray, np.ndarray]:
    code = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(code) + 2, bool)
    inside[1:-1] = _word_characters()[code]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return run_hashes(code, starts, ends), starts


def run_hashes(code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points from each start to its end, wherever they stand."""
    power, inverse = _powers(max(19, len(code).bit_length()))
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum((code + np.uint64(1)) * power[:len(code)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def join_words(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of one text, in order, and the texts' offsets; a shorter text has none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k:k + n]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.cumsum(counts)
    place = np.arange(counts.sum()) + np.repeat(offsets[:-1] - ends + counts, counts)
    return mix(out[place]), np.concatenate(([0], ends))


def shingle_hashes(texts: Sequence[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shingles of each text, and the texts' offsets."""
    return join_words(*word_hashes(texts), size)
