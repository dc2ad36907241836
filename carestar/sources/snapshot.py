"""Tables that appear together or not at all.

A job writes its tables to a new folder under its root and publishes that folder once all of them are complete and checked.
Readers ask for the published folder, so they never see the tables of a job that was stopped or whose result was refused;
running the job again writes a new folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from carestar.sources.load import committed_batches


def new_snapshot(root: str) -> str:
    """Path of a folder under ``root`` that no other run writes to."""
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"


def publish_snapshot(spark: SparkSession, folder: str) -> None:
    """Make ``folder``, a complete snapshot, the one that readers of its root find."""
    root, name = folder.rsplit("/", 1)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(name, now)], "batch_id string, committed_at timestamp_ntz").coalesce(1).write.mode("append").parquet(
        f"{root}/_commits")


def published_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder under ``root`` that was published last, if any."""
    commits = committed_batches(spark, root)
    name = None if commits is None else commits.agg(F.max_by("batch_id", "committed_at")).first()[0]
    return name and f"{root.rstrip('/')}/{name}"
