"""Clean a text corpus in five stages: quality, exact and near duplicates, benchmark leaks, and tokens.

Each stage takes the documents that the one before kept, written as Parquet and read again.  All but the last return
whole rows of the documents table.

All stages share the executors, whose processes keep the memory that any stage once took.  Texts therefore go to Python in
batches of bounded size: Spark's default of 10,000 rows can be a task's whole share of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from carestar.llm import bpe, decontaminate, exact_dedup, jobs, near_dedup, quality
from carestar.llm.storage import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with at most about ``BATCH_BYTES`` of rows in a batch, unless the session has a limit of its own.

    The session keeps the setting, since the stage's result is only computed when it is used.
    """
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels, accepts."""
    model = quality.train(docs, jobs.read(spark, sf_dir, "labels"), ["n_chars"])
    return docs.where(quality.quality_score(docs, model, ["n_chars"]) >= jobs.QUALITY_CUT)


@in_small_batches
def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


@in_small_batches
def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


@in_small_batches
def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaked(docs, jobs.read(spark, sf_dir, "benchmark"))


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes decoded from them."""
    return bpe.encode_documents(docs, jobs.rank_file())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("benchmark leaks", keep_unleaked),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``.  The session's settings are left as they were."""
    docs, limited = jobs.read(spark, sf_dir, "documents"), spark.conf.get(BATCH_SETTING, None) is not None
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        if not limited:
            spark.conf.unset(BATCH_SETTING)
    return docs
