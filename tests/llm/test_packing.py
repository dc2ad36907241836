"""Packing against the tokenizer library and a plain first-fit search."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestar.llm.packing import first_fit_decreasing, pack_documents
from carestar.llm.word_bpe import WordEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(vocabulary: str, text: str) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_ids_equal_those_of_the_library(vocabulary):
    signs = ["'s", "'", "ll", "'VE", " ", "\n", "\t", "12", "½", "É", "é", "ΑΣ", "İ", "中文", "👍🏽", "​", "\x00", "\x1f", " ",
             "<|endoftext|>", "...", "don't", "Straße", "अनु", "word"]
    rng = random.Random(5)
    texts = ["", " ", *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(400))]
    ids, offsets = WordEncoder(open(vocabulary, encoding="utf-8").read()).encode(texts)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == library_ids(vocabulary, text), repr(text)


def test_known_words_take_little_memory(vocabulary):
    content = open(vocabulary, encoding="utf-8").read()
    encoder = WordEncoder.__wrapped__(content)
    encoder.encode(["once"])
    words = [f"{k * 2654435761 % 2**32:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(50_000)]  # made up
    tracemalloc.start()
    try:
        ids, _ = encoder.encode([" ".join(words)])
        del ids
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 100 * len(words)


def test_tournament_tree_finds_the_first_bin_with_room():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = rng.integers(1, 101, rng.integers(1, 80))
        bins, offsets = first_fit_decreasing(lengths, 100)
        room = [100] * len(lengths)
        for item in np.argsort(-lengths, kind="stable"):
            first = next(b for b, free in enumerate(room) if free >= lengths[item])
            assert (bins[item], offsets[item]) == (first, 100 - room[first])
            room[first] -= lengths[item]


def test_sequences_hold_each_token_once(spark, vocabulary):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Sun", "moon's", "stars,", "2049"], k=rng.randint(0, 90))) for _ in range(200)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id"), (None, None), (900, "long " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"length": F.lit("x"), "sequence_id": F.lit(1)})
    pieces = pack_documents(docs, vocabulary, capacity=64, end_id=1).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (sequences["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert sequences["length"].sum().max() <= 64 and (sequences["length"].sum() < 64).mean() < 0.1
    held = defaultdict(int)
    for piece in pieces.itertuples():
        held[None if np.isnan(piece.doc_id) else int(piece.doc_id)] += piece.length
        if piece.doc_id == 3:
            whole = [*library_ids(vocabulary, texts[3]), 1]
            assert np.frombuffer(piece.ids, "<u4").tolist() == whole[piece.start:piece.start + piece.length]
    assert held[7] == 2 * (len(library_ids(vocabulary, texts[7])) + 1)
    assert held[None] == 2 + 1 + 1 and held[900] == 5001
    assert pack_documents(docs.limit(0), vocabulary).isEmpty()
