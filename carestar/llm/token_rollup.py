"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch inserts, revises and deletes documents.  Each change becomes signed rows: the document's standing count is
taken back and its new one added.  A batch's rows are summed before they are stored, so totals are the sum of small
per-batch sums and never need the documents again.

Each document's standing revision is kept, also that of a deleted one, so a late batch can't bring back what a newer one
has changed.  Documents lie in buckets, and a batch reads only those that it touches.

A batch writes its files to a new folder and counts only once its name is in the list of commits.  A batch that
stopped halfway can be sent again, and sending a committed batch again changes nothing.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.bpe import encode, encoding

GROUP = ("source", "lang", "tokenizer")
BUCKETS = 64


def token_count(text: Column, rank_file: str) -> Column:
    """Number of byte-level BPE tokens of a whole text; 0 for null."""
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        tokenizer = encoding(ranks)
        return pd.Series([len(encode(text, tokenizer)) for text in texts], dtype="int64")

    return counted(text)


class TokenRollup:
    """The rollup stored under ``path``, a folder that every executor reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        """A part's committed rows; none before the first commit."""
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
            rows.schema
        except Exception as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return self.spark.createDataFrame([], schema)
        return rows

    def commits(self) -> DataFrame:
        """``batch, attempt``: the attempt that counts for each batch; of two at once, the first in order."""
        return self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, part: str, schema: str) -> DataFrame:
        return self._read(part, f"{schema}, attempt string").join(self.commits().select("attempt"), "attempt").drop("attempt")

    def commit(self, batch: str, changes: DataFrame, tokenizer: str, rank_file: str) -> bool:
        """Apply ``changes`` (``doc_id, revision, deleted, text, source, lang``) once; false if the batch was committed.

        Of several rows for one ``doc_id`` the highest revision stands, and of equal ones that with most tokens, whatever
        batches bring them in whatever order.  With another ``tokenizer``, the standing revision is counted anew.  A row
        without an id can't be revised: each counts as a document of its own.  Null texts have no tokens.
        """
        if not self.commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        state = "revision long, tokens long, deleted boolean, source string, lang string"
        kinds = (f"doc_id {changes.schema['doc_id'].dataType.simpleString()}, change struct<{state}>, tokenizer string, turn long, "
                 f"before struct<change: struct<{state}>, tokenizer: string>, bucket int")
        deleted = F.coalesce("deleted", F.lit(False))
        counted = changes.select(
            "doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own"),
            F.struct(F.col("revision").cast("long").alias("revision"), F.when(deleted, 0).otherwise(token_count(F.col("text"), rank_file)).alias("tokens"),
                     deleted.alias("deleted"), "source", "lang").alias("change"))
        latest = counted.groupBy("doc_id", "own").agg(F.max("change").alias("change")).select(
            "doc_id", "change", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int").alias("bucket"))
        folder = f"{self.path}/latest/attempt={attempt}"
        latest.write.parquet(folder)
        latest = self.spark.read.schema(latest.schema).parquet(folder)
        touched = [row.bucket for row in latest.select("bucket").distinct().collect()]
        standing = (self._committed("documents", kinds).where(F.col("bucket").isin(touched) & F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.max(F.struct("turn", "change", "tokenizer")).alias("old")))
        old, new = F.col("old.change"), F.col("change")
        recounted = (new["revision"].eqNullSafe(old["revision"]) & ~old["deleted"] & (F.col("old.tokenizer") != tokenizer))
        accepted = latest.join(standing, "doc_id", "left").where(F.col("old").isNull() | (new > old) | recounted).select(
            "doc_id", "change", F.lit(tokenizer).alias("tokenizer"), F.coalesce(F.col("old.turn") + 1, F.lit(0)).alias("turn"),
            F.when(F.col("old").isNotNull(), F.struct(old.alias("change"), "old.tokenizer")).alias("before"), "bucket")
        documents = f"{self.path}/documents/attempt={attempt}"
        accepted.repartition("bucket").write.partitionBy("bucket").parquet(documents)
        sign = lambda n, change, name: F.struct(F.lit(n).alias("n"), change.alias("change"), name.alias("tokenizer"))
        signed = self.spark.read.schema(kinds).parquet(documents).select(F.explode(F.array(
            sign(1, F.col("change"), F.col("tokenizer")), sign(-1, F.col("before.change"), F.col("before.tokenizer")))).alias("s"))
        (signed.where("s.change is not null and not s.change.deleted").groupBy("s.change.source", "s.change.lang", "s.tokenizer")
         .agg(F.sum("s.n").alias("docs"), F.sum(F.col("s.n") * F.col("s.change.tokens")).alias("tokens"))
         .write.parquet(f"{self.path}/totals/attempt={attempt}"))
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(
            f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` over all committed batches; groups without documents are left out."""
        return (self._committed("totals", "source string, lang string, tokenizer string, docs long, tokens long")
                .groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0"))
