"""Byte-level BPE: encode whole texts with tiktoken and a local rank file, and decode ids back to raw bytes.

Long texts are cut where a space or line end follows a non-space.  The split pattern never matches across such a
point and never looks behind it, so the ids equal those of the uncut text.  tiktoken merges one piece in quadratic
time, so very long pieces (a pasted base64 blob, a run of blanks) go through a heap that applies the same merges in
the same order.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.words import cut_before_spaces, portions

#: The public split pattern of the vocabulary: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]")
                        .replace(r"(?!\S)", f"(?=[{_SPACE}]|\\Z)"))
LONG_PIECE = 2000
_LONG_RUN = re.compile(rf"\S{{{LONG_PIECE}}}|\s{{{LONG_PIECE}}}")


@lru_cache(maxsize=4)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one piece: always the lowest-ranked adjacent pair, leftmost first, in O(n log n)."""
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < len(piece) and (rank := ranks.get(piece[start:ends[middle]])) is not None:
            heapq.heappush(heap, (rank, start, ends[middle]))

    for start in range(len(piece)):
        offer(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle == 0 or middle >= len(piece) or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    out, start = [], 0
    while start < len(piece):
        out.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return out


def encode(text: str | None, tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text as little-endian unsigned 32-bit integers; none for a null or empty text."""
    ids: list[int] = []
    for part in cut_before_spaces(text or ""):
        if not _LONG_RUN.search(part):
            ids += tokenizer.encode_ordinary(part)
            continue
        for piece in _PIECES.findall(part):
            ids += (tokenizer.encode_ordinary(piece) if len(piece) < LONG_PIECE
                    else merge_piece(piece.encode(), tokenizer._mergeable_ranks))
    return np.array(ids, "<u4")


def token_ids(text: Column, rank_file: str) -> Column:
    """Binary column with the ids of ``text``, four little-endian bytes each.

    The file is read once, where the query is built; its content (about 1 MB) travels with the function.
    """
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        tokenizer = encoding(ranks)
        return pd.Series([encode(t, tokenizer).tobytes() for t in texts], dtype=object)

    return ids(text)


def token_bytes(ids: Column, rank_file: str) -> Column:
    """Binary column with the raw bytes that ``ids`` stand for; not every id sequence is valid UTF-8."""
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        tokenizer = encoding(ranks)
        return pd.Series([tokenizer.decode_bytes(np.frombuffer(r or b"", "<u4").tolist()) for r in rows], dtype=object)

    return decoded(ids)


def _coder(ranks: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Encode and decode ``doc_id, text`` rows; the results of only a few texts at a time are held."""
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(ranks)
        for batch in batches:
            done = 0
            for part in portions(batch["text"]):
                ids = [encode(text, tokenizer) for text in part]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done:done + len(part)].to_numpy(),
                                    "n_tokens": [len(own) for own in ids], "ids": [own.tobytes() for own in ids],
                                    "decoded": [tokenizer.decode_bytes(own.tolist()) for own in ids]})
                done += len(part)

    return coded


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for each row; a null text counts as empty.  Other columns are ignored."""
    key = docs.schema["doc_id"].dataType
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _coder(Path(rank_file).read_bytes()), "doc_id string, n_tokens long, ids binary, decoded binary").withColumn(
        "doc_id", F.col("doc_id").cast(key))
