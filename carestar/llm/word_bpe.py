"""Token ids of a word-level BPE vocabulary (lower case, white space dropped), for whole texts at a time.

The vocabulary's own library merges the characters of a word.  Everything around that - lower-casing, splitting into
words, and looking up words seen before - is vectorised over the code points of many texts, since natural text repeats
most of its words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carestar.llm.words import run_hashes

#: Words that a process remembers; a full memory is emptied.
REMEMBERED = 1 << 20
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_APOSTROPHE = ord("'")
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


@cache
def _kinds() -> np.ndarray:
    """Kind of each code point: white space, letter, digit or another sign."""
    kind = {"L": _LETTER, "N": _DIGIT, "Z": _SPACE}
    kinds = np.fromiter((kind.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[[*range(9, 14), 0x85]] = _SPACE
    return kinds


def _split(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-cased text: runs of letters, single digits, and runs of other signs.

    An apostrophe that stands alone before ``s``, ``t``, ``m``, ``d``, ``re``, ``ve`` or ``ll`` forms one word with it.
    """
    kind = _kinds()[code]
    starts = np.append(True, kind[1:] != kind[:-1]) | (kind == _DIGIT)
    lone = np.flatnonzero((code == _APOSTROPHE) & starts)
    if len(lone):
        padded = np.append(code, [0, 0, 0])
        one, two = padded[lone + 1], padded[lone + 2]
        pairs = np.isin(one * np.uint32(1 << 16) + two, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])
        length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pairs, 2, 0))
        lone, length = lone[length > 0], length[length > 0]
        starts[lone + 1] = False
        after = lone + length + 1
        starts[after[after < len(code)]] = True
    at = np.flatnonzero(starts)
    ends = np.append(at[1:], len(code))
    worded = kind[at] != _SPACE
    return at[worded], ends[worded]


@lru_cache(maxsize=2)
class WordEncoder:
    """Encodes texts with the vocabulary in ``vocabulary``, the content of a tokenizer file.  One per process and file."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        """Start with no known words: their hashes in order, where each one's ids begin, how many it has, and all ids."""
        self.known, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add the ids of new words.  They are kept in arrays, as lists in a dictionary take many times the room."""
        merged = [self._merge(word) for word in words]
        sizes = np.fromiter(map(len, merged), np.int32, len(merged))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(merged), np.uint32, sizes.sum()))

    def _merge(self, word: str) -> list[int]:
        plain = word.isascii() and word.isprintable()
        return [token.id for token in self.model.tokenize(word if plain else _BYTES.pre_tokenize_str(word)[0][0])]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the offsets of the texts in it.

        The ids are those that the library gives without special tokens, whose names in a text are ordinary text.
        """
        lowered = [(t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ")).lower() for t in texts]
        joined = "\n".join(lowered)
        limits = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(code):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts, ends = _split(code)
        distinct, first, which = np.unique(run_hashes(code, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right")
        self._learn(distinct[new], [joined[start:end] for start, end in zip(starts[first[new]], ends[first[new]], strict=True)])
        which = np.searchsorted(self.known, distinct)[which]
        counts = self.sizes[which]
        word_ends = np.append(0, np.cumsum(counts))
        place = np.arange(word_ends[-1]) + np.repeat(self.begins[which] - word_ends[:-1], counts)
        return self.ids[place], word_ends[np.searchsorted(starts, limits)]
