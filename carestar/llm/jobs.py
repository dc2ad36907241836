"""Runnable corpus jobs: each takes a session and a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (bpe, decontaminate, exact_dedup, hidden_markov, language_id, near_dedup, packing, quality, secrets,
                          warc)
from carestar.session import scratch_dir

QUALITY_CUT = 0.7


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Fold of a document, from a checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, path, "documents")
    model = language_id.train(docs.where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                       language_id.predict_language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read(spark, path, "documents")
    model = quality.train(docs, read(spark, path, "labels").where(_fold(4) != 2), ["n_chars"])
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.quality_score(docs, model, ["n_chars"]).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int")))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_leaks(read(spark, path, "documents"), read(spark, path, "benchmark"))


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    coded = bpe.encode_documents(read(spark, path, "documents"), rank_file())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, and the places of all."""
    docs = read(spark, path, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train(docs)).alias("found")).select("doc_id", "found.*")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_dedup.near_duplicates(read(spark, path, "documents"))


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(read(spark, path, "documents"))


def document_likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six sevenths of them."""
    docs = read(spark, path, "documents")
    counts = hidden_markov.word_counts(docs.where(_fold(7) != 2))
    vocabulary = hidden_markov.learn_vocabulary(counts)
    coded = hidden_markov.encode_texts(docs, vocabulary)
    model = hidden_markov.train(coded.where(_fold(7) != 2), vocabulary)
    scored = hidden_markov.score_texts(coded, counts, vocabulary, model)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and describe the records read back."""
    pages, folder = read(spark, path, "pages"), scratch_dir(spark, "archives")
    warc.write_archives(pages, folder)
    key = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder).withColumns({c: F.col(c).cast(key) for c in ("page_id", "refers_to")})


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, with a checksum of the ids of each piece."""
    packed = packing.pack_documents(read(spark, path, "documents"), rank_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
