"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carestar.llm import (bpe, decontaminate, exact_dedup, hidden_markov, jobs, language_id, near_dedup, quality, secrets,
                          storage, warc)
from carestar.llm.token_rollup import TokenRollup

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "sun"], "bb": ["ix", "vor", "dle", "quo", "zan"], "cc": ["bel", "fug", "hy", "pto", "wex"]}


def made_text(seed: int, words: int, lang: str = "aa") -> str:
    """Invented words of one invented language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in three languages, with copies, near copies, a repeated row, empty and null values, and odd columns."""
    rows = [(k, made_text(k, 20 + 7 * (k % 23), "abc"[k % 3] * 2), "abc"[k % 3] * 2, f"s{k % 2}", None) for k in range(150)]
    rows += [(200 + k, rows[k][1].replace(" ", " \n", 1), rows[k][2], "s0", 1) for k in range(10)]
    rows += [(300 + k, rows[20][1] + f" extra{k}", rows[20][2], "s0", 1) for k in range(40)]
    rows += [(400, None, None, None, None), (401, "", "aa", "s1", 0), (402, "12 !?", "bb", "s1", 5), (None, "ka to", "aa", "s1", 5)]
    rows += [rows[3], (403, made_text(9, 30_000), "aa", "s0", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {"row": F.lit("x"), "score": F.lit(1), "row_number": F.lit(2), "key": F.lit(3)}).cache()


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def empty(docs):
    return docs.where(F.lit(False))


def test_languages_are_told_apart_on_unseen_texts(docs):
    model = language_id.train(docs.where("doc_id % 4 != 0"))
    found = docs.where("doc_id % 4 = 0").select("text", "lang", language_id.predict_language(F.col("text"), model).alias("p")).collect()
    worded = [r for r in found if r.text and re.search("[a-z]", r.text)]
    assert len(worded) > 30 and all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in worded)
    assert all(r.p.lang_pred == "und" for r in found if r not in worded)
    assert language_id.train(empty(docs)).languages == []


def test_codewords_differ_in_more_than_half_of_the_bits():
    code = language_id.codewords(5)
    distance = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(5)
    assert code.shape == (5, 15) and distance.min() == 8


def test_factorisation_machine_score_equals_the_sum_over_pairs():
    model = quality.FactorisationMachine(40)
    places, values = np.array([3, 7, 20, 31]), np.array([0.5, 1.0, 2.0, 0.1], np.float32)
    vectors = model.weights[:, 1:]
    raw = sum(float(vectors[a] @ vectors[b]) * x * y for i, (a, x) in enumerate(zip(places, values))
              for b, y in list(zip(places, values))[i + 1:])
    assert model.score(places, values) == pytest.approx(1 / (1 + np.exp(-raw)), rel=1e-5)


def test_quality_model_ranks_unseen_texts(spark):
    rows = [(k, made_text(k, 60) if k % 3 else made_text(k, 60).upper().replace(" ", "!! "), k % 3 > 0, None) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean, n_chars long")
    labels = docs.where("doc_id < 200").select("doc_id", F.col("good").cast("int").alias("quality"))
    model = quality.train(docs, labels, ["n_chars"])
    scored = docs.where("doc_id >= 200").select("good", quality.quality_score(docs, model, ["n_chars"]).alias("score")).collect()
    assert min(r.score for r in scored if r.good) > 0.7 > max(r.score for r in scored if not r.good)


def test_tokens_of_a_large_batch_come_in_parts(ranks):
    texts = ["some words " * 10_000, None, "more words " * 20_000, "", "last words " * 10_000]
    batch = pd.DataFrame({"doc_id": list("abcde"), "text": texts})
    parts = list(bpe._coder(open(ranks, "rb").read())(iter([batch])))
    assert len(parts) > 1 and max(part["decoded"].str.len().sum() for part in parts) < sum(len(t or "") for t in texts)
    rows = pd.concat(parts)
    assert rows["doc_id"].tolist() == list("abcde")
    assert rows["decoded"].tolist() == [(text or "").encode() for text in texts]


def test_token_ids_equal_those_of_the_uncut_text_and_decode_to_it(docs, ranks):
    plain = bpe.encoding(open(ranks, "rb").read())
    for row in bpe.encode_documents(docs, ranks).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")
    for text in ("a" * 5000, " " * 4000 + "x", "the" * 900 + " 1's \n", "é" * 2500 + "\x1c" * 2100 + " z"):
        assert bpe.encode(text, plain).tolist() == plain.encode_ordinary(text)


def test_token_rollup_follows_changes_and_ignores_repeated_batches(spark, ranks, tmp_path):
    kinds = "doc_id long, revision int, deleted boolean, text string, source string, lang string"
    batch = lambda *rows: spark.createDataFrame(rows, kinds)
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().collect() == []
    first = batch((1, 1, False, "one two", "s", "aa"), (2, 1, False, "one", "s", "aa"), (None, 1, False, "x", "t", None))
    assert rollup.commit("a", first, "v1", ranks) and not rollup.commit("a", first, "v1", ranks)
    assert rollup.commit("b", batch((1, 2, False, "one two three", "s", "bb"), (2, 2, True, None, "s", "aa")), "v2", ranks)
    found = {tuple(r) for r in rollup.totals().collect()}
    assert found == {("s", "bb", "v2", 1, 3), ("t", None, "v1", 1, 1)}


def test_token_rollup_equals_a_replay_whatever_the_order_of_batches(spark, ranks, tmp_path):
    rng, plain = random.Random(3), bpe.encoding(open(ranks, "rb").read())
    changes = [(rng.randrange(12), k, rng.random() < 0.3, made_text(k, rng.randint(0, 5)), rng.choice("st"), "aa") for k in range(60)]
    newest = {c[0]: c for c in changes}.values()
    expected = {(s, "aa", "v1", len(t), sum(t)) for s in "st"
                if (t := [len(plain.encode_ordinary(c[3])) for c in newest if c[4] == s and not c[2]])}
    rng.shuffle(changes)
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    kinds = "doc_id long, revision int, deleted boolean, text string, source string, lang string"
    for k in range(4):
        rollup.commit(f"batch {k}", spark.createDataFrame(changes[k * 15:k * 15 + 15], kinds), "v1", ranks)
    assert {tuple(r) for r in rollup.totals().collect()} == expected
    before = rollup.totals().collect()
    assert rollup.commit("none", spark.createDataFrame([], kinds), "v1", ranks) and rollup.totals().exceptAll(
        spark.createDataFrame(before, rollup.totals().schema)).isEmpty()


def test_leaks_equal_a_comparison_with_every_item(spark):
    items = [(k, made_text(1000 + k, 8 + 3 * k)) for k in range(18)] + [(90, "too few words here"), (91, None), (92, "")]
    texts = [made_text(k, 300) for k in range(40)] + [None, "", "ka"]
    for k in range(0, 36, 2):
        words = items[k // 2][1].split()
        cut = len(words) if k % 4 else max(5, len(words) * 4 // 5)
        texts[k] = f"{texts[k][:700]} {' '.join(words[:cut]).upper()}, {texts[k][700:]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    shingles = [(i, decontaminate.word_shingles(t or "")) for i, t in items]
    expected = {(d, i) for d, t in enumerate(texts) for i, s in shingles
                if s and len(s & decontaminate.word_shingles(t or "")) >= 0.8 * len(s)}
    assert len(expected) >= 9
    for block in (50_000, 5):
        found = decontaminate.find_leaks(docs, benchmark, items_per_pass=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    clean = decontaminate.drop_leaked(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontaminate.find_leaks(docs, benchmark.where("false")).collect() == []


def test_every_item_of_five_or_six_words_is_found():
    items = [(k, made_text(5_000 + k, 5 + k % 2)) for k in range(1_000)]
    texts = [f"{made_text(k, 40)} {item} {made_text(9_000 + k, 40)}" for k, item in items]
    found = decontaminate.ItemIndex(items, 0.8).leaks(texts)
    assert all((k, 1.0) in leaks for k, leaks in enumerate(found))


def test_secrets_of_fixed_kinds_and_random_strings(spark):
    rng = random.Random(3)  # all credentials here are made up for the test
    random_text = lambda n: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))
    rows = [(k, f"{made_text(k, 20)} some_ordinary_identifier_{k} another_long_identifier API_KEY = '{random_text(32)}' sun") for k in range(200)]
    hidden = random_text(32)
    rows += [(500, f"é password: abc, passwd=abcdef {hidden} AKIA{'Q7' * 8}"), (501, None), (502, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train(docs)).alias("found")).collect()}
    text = rows[200][1]
    assert [(s.kind, text[s.start:s.end]) for s in found[500].spans] == [
        ("assign", "passwd=abcdef"), ("markov", hidden), ("access", f"AKIA{'Q7' * 8}")]
    assert [s.kind for s in found[500].known] == ["assign", "access"] and found[501].spans == found[502].spans == []
    assert all(len(found[k].spans) == 1 for k in range(200))


def test_secrets_do_not_depend_on_the_size_of_the_corpus(spark):
    rng = random.Random(5)  # all credentials here are made up for the test
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    random_text = lambda n, signs: "".join(rng.choices(signs, k=n))
    names = [made_text(k, 3).replace(" ", "_") + "_identifier" for k in range(300)] + [f"yearly_summary_{y}" for y in (2019, 2021)]
    text = " ".join([*names, *(f"token={random_text(32, letters + '0123456789')}" for _ in range(100))])
    keys = [random_text(20, letters) for _ in range(20)]
    for copies in (1, 300):
        ratios = secrets.train(spark.createDataFrame([(text,)] * copies, "text string"))
        assert secrets.scan("monthly_reports_2024 sales_identifier_1987 identifier_20240131", ratios) == ([], [])
        assert secrets.scan(" ".join(names), ratios) == ([], [])
        assert [len(secrets.scan(key, ratios)[1]) for key in keys] == [1] * len(keys)


def plain_similarity(a: str | None, b: str | None) -> float:
    """Jaccard similarity of five-word shingles, repeats counted; texts with the same words are alike."""
    words = [re.findall("[a-z0-9]+", (t or "").lower()) for t in (a, b)]
    if words[0] == words[1]:
        return float(bool(words[0]))
    left, right = (Counter(zip(*(w[k:] for k in range(5)))) for w in words)
    return (left & right).total() / max(1, (left | right).total())


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def test_secret_scan_of_long_texts_takes_linear_time(spark):
    """All secrets here are made up."""
    texts = [" ".join(f"token=abcdef{k} plain_name_of_thing_{k} x{k:024x}" for k in range(n)) for n in (1500, 15_000)]
    ratios, seconds = np.zeros((secrets.START + 1) * secrets.START), []
    for text in texts:
        start = time.process_time()
        known, spans = secrets.scan(text, ratios, threshold=0.0)
        seconds.append(time.process_time() - start)
        covered = [(a, b) for _, a, b in known]
        assert all(kind != "markov" or "plain_name" in text[a:b] for kind, a, b in spans) and len(covered) == text.count("x0") * 2
    assert seconds[1] < 40 * seconds[0]


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    base = [made_text(k, 120) for k in range(12)]
    texts = list(base)
    for k in range(60):  # a drifting group: each text changes a word of an earlier one
        texts.append(changed(texts[-1 if k % 3 else 0], [(k * 7) % 120]))
    texts += [texts[0], "ka to", "ka, TO", "", None, "!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class", F.lit(1))
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if plain_similarity(texts[a], texts[b]) >= 0.8:
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(classes)) and len(set(classes)) < 30
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(classes))


def test_near_duplicates_are_found_down_to_the_threshold_and_not_below(spark):
    near, far = [10, 60], [10, 30, 50, 70]  # similarities of about 0.84 and 0.71
    texts = {k: made_text(k, 120) for k in range(300)}
    copies = {1000 + k: changed(texts[k], near if k < 200 else far) for k in texts}
    assert min(plain_similarity(texts[k], copies[1000 + k]) for k in range(200)) >= 0.8
    docs = spark.createDataFrame([*texts.items(), *copies.items()], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {k: k for k in texts} | {k: k - 1000 if k < 1200 else k for k in copies}


def test_near_duplicates_of_odd_tables(spark):
    long = made_text(5, 60_000)
    rows = [(1, long), (2, long + " end"), (3, "ka to mi re sun ka"), (3, "ka to mi re sun ka"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_dedup.near_duplicates(docs).collect()), key=str)
    assert found == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (3, 3, 2), (None, None, 1)]
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty() and near_dedup.drop_near_duplicates(docs).count() == 3


def test_near_copies_that_hold_a_third_of_the_rows_form_one_class(spark):
    base, texts = made_text(0, 120).split(), [made_text(1000 + k, 120) for k in range(80)]
    for k in range(40):
        place = 5 + k * 7 % 110
        texts.append(" ".join([*base[:place], f"new{k}", *base[place + 1:]]))
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: min(k, 80) for k in range(120)}


def test_exact_duplicates_equal_a_grouping_by_text(docs):
    rows = docs.select("doc_id", "text").collect()
    fold = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    sizes = Counter(fold(r.text) for r in rows)
    found = exact_dedup.exact_duplicates(docs).collect()
    texts = {r.doc_id: fold(r.text) for r in rows}
    least = {t: min((d for d in texts if texts[d] == t and d is not None), default=None) for t in sizes}
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(sizes)
    for r in found:
        text = texts[r.doc_id]
        assert (r.keep_id, r.group_size) == (least[text], sizes[text]) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_dedup.exact_duplicates(empty(docs)).collect() == []


def test_dropping_duplicates_leaves_only_the_texts_and_the_list_of_dropped_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "scratch_dir", lambda _, name: str(tmp_path / name))
    docs = spark.createDataFrame([(1, "one  text"), (2, "one text"), (3, None), (4, ""), (5, "another")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["exact-docs", "exact-extra"]


def test_directory_splits_only_overfull_buckets():
    sizes = {0: 60, 1: 50, 2: 5, 15: 300}
    directory = exact_dedup.grow_directory(sizes, 4, 100)
    assert len(directory) == 16 and directory[0] != directory[1] == directory[1] and len(set(directory[8:12])) == 1
    assert exact_dedup.grow_directory({}, 4, 100) == [0]


def test_colliding_keys_form_separate_chains():
    import pandas as pd
    import zstandard
    pack = zstandard.ZstdCompressor().compress
    heads = pd.DataFrame({"bucket": 0, "key": [5, 5, 5, 6], "row": [1, 2, 3, 4], "body": [pack(b) for b in (b"x", b"y", b"x", b"x")]})
    assert next(exact_dedup._own_buckets(iter([heads])))["chain"].tolist() == [1, 2, 1, 4]


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = hidden_markov.HiddenMarkov.from_counts(rng.random(2), rng.random((2, 2)), rng.random((3, 2)))
    texts = [np.array([0, 2, 1, 1]), np.array([1]), np.array([2, 0])]
    for text, found in zip(texts, model.log_likelihoods(texts), strict=True):
        total = 0.0
        for path in np.ndindex(*(2,) * len(text)):
            p = model.start[path[0]] * model.emits[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= model.moves[a, b] * model.emits[symbol, b]
            total += p
        assert found == pytest.approx(np.log(total))


def test_baum_welch_never_lowers_the_likelihood_by_much_and_beats_single_words(docs):
    counts = hidden_markov.word_counts(docs)
    vocabulary = hidden_markov.learn_vocabulary(counts)
    seen = Counter(w for r in docs.collect() for w in hidden_markov.tokens(r.text))
    assert {bytes(r.word): r.n for r in counts.collect()} == dict(seen)
    model = hidden_markov.train(docs, vocabulary)
    scored = hidden_markov.score_texts(docs, counts, vocabulary, model).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    size = sum(seen.values()) + len(seen) + 1
    for r in scored:
        own = hidden_markov.tokens(texts[r.doc_id])
        assert r.n_tokens == r.n_known == len(own)
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / size) for w in own))
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_every_training_pass_covers_all_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(made_text(k, 6),) for k in range(3_000)], "text string")
    vocabulary = hidden_markov.learn_vocabulary(hidden_markov.word_counts(docs))
    seen, from_counts = [], hidden_markov.HiddenMarkov.from_counts
    monkeypatch.setattr(hidden_markov.HiddenMarkov, "from_counts", lambda *counts: seen.append(counts[2].sum()) or from_counts(*counts))
    hidden_markov.train(docs, vocabulary)
    assert len(seen) > 2 and seen[1:] == pytest.approx([vocabulary.total] * (len(seen) - 1), rel=1e-3)


def test_training_holds_a_bounded_part_of_a_long_text():
    text = np.arange(3_000_001, dtype=np.uint32)
    runs = list(hidden_markov._runs(iter([text, text[:5]])))
    assert max(part.size for part in runs) <= 2 * hidden_markov.TRAINING_TOKENS
    assert np.array_equal(np.sort(np.concatenate([part.ravel() for part in runs])), np.sort(np.concatenate([text, text[:5]])))


def test_batches_are_split_into_the_words_of_each_text():
    rng = random.Random(2)
    texts = [*("".join(rng.choices("aB \t\n\x0b\x0c\r\x1c\x85\xa0\u2003É日Z\x00", k=k % 12)) for k in range(2_000)), None]
    expected = [[*(text or "").encode().lower().split(), hidden_markov.END] for text in texts]
    lengths, words = hidden_markov.token_lists(pa.array(texts))
    assert lengths.tolist() == list(map(len, expected)) and words.to_pylist() == sum(expected, [])
    batch = pa.record_batch({"text": ["x" * hidden_markov.PORTION, None, *"ab", "y" * hidden_markov.PORTION, "c"]})
    parts = list(hidden_markov._portions(iter([batch, batch[:0]])))
    assert [len(part) for part in parts] == [4, 2] and [x for part in parts for x in part["text"].to_pylist()] == batch["text"].to_pylist()


def test_an_archive_that_starts_with_a_long_page_has_a_dictionary():
    records = [made_text(1, 400_000).encode(), *(f"<html><head><title>{made_text(k, 3)}</title></head><body class='page'>".encode() * 2
                                                  for k in range(2000))]
    frames = list(warc.compress_archive(iter(records)))
    assert frames[0][:4] == warc.DICTIONARY_FRAME and len(frames) == len(records) + 1
    plain = warc.zstandard.ZstdCompressor(level=3)
    assert sum(map(len, frames[2:])) < 0.7 * sum(len(plain.compress(r)) for r in records[1:])


def test_archives_round_trip_with_revisits(spark, tmp_path):
    html = [f"<p>{made_text(k, 300)}</p>" for k in range(60)]
    rows = [(k, f"http://a.example/{k}", h) for k, h in enumerate(html)]
    rows += [(100, "u", html[5]), (101, None, html[5]), (102, "u", "short"), (103, "u", "short"), (104, "u", None), (None, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit(1))
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, archive_bytes=60_000)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, text in rows:
        payload, r = (text or "").encode(), found[None if page_id is None else str(page_id)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "101") if page_id in (5, 100) else ("response", None))


def test_pipeline_runs_over_the_tables(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.read(spark, path, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns, name
    out = corpus_pipeline.run(spark, path)
    assert 0 < out.count() < docs.count()


def test_pipeline_stages_pass_texts_to_python_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ka to "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [batch["text"].str.len().sum()]})

    before = spark.conf.get(corpus_pipeline.BATCH_SETTING, None)
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
    try:
        for _, stage in corpus_pipeline.STAGES[1:2] + corpus_pipeline.STAGES[4:]:
            spark.conf.unset(corpus_pipeline.BATCH_SETTING)
            stage(spark, texts.limit(5), "")
            found = [r.n for r in texts.mapInPandas(sizes, "n long").collect()]
            assert sum(found) == 18_000_000 and max(found) < 5_000_000
        spark.conf.set(corpus_pipeline.BATCH_SETTING, "1000000")
        corpus_pipeline.tokenize(spark, texts, "")
        assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == "1000000"
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_SETTING)
        if before is not None:
            spark.conf.set(corpus_pipeline.BATCH_SETTING, before)
