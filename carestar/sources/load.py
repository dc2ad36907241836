"""Loading rows into the declared tables: defaults, validation and all-or-nothing appends.

``apply_defaults`` fills only the columns a batch omits (an explicit NULL stays
NULL).  ``validated_append`` checks a batch against the declared rules - within
itself and against what is already stored - and appends every table of the
batch or none.  Each batch is written under its own ``batch_id=`` partition and
becomes visible only when its commit marker is written, so a rerun after a
stop rewrites the same partitions instead of appending twice, and readers of
``read_committed`` never see half a batch.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import ntz_literal
from carestar.sources.scan import conform
from carestar.sources.schema import NOW, SPECS, TableSpec


def _default_value(c, now_col):
    if c.default is None:
        return None
    if c.default == NOW:
        return now_col
    if c.default == "uuid":
        return F.expr("uuid()")
    if c.default == "9999-12-31":
        return F.lit(_dt.date(9999, 12, 31))
    return F.lit(c.default)


def apply_defaults(df: DataFrame, table: TableSpec | str, now: _dt.datetime, extra: list[str] | None = None
                   ) -> DataFrame:
    """Fill the declared defaults of columns ``df`` does not have; keep the columns it has as given.

    ``now`` stands for the load time in audit columns.  The result has the
    table's columns (plus any of ``extra`` the frame carries) in declared order.
    """
    t = SPECS[table] if isinstance(table, str) else table
    now_col = ntz_literal(now)
    cols = []
    for c in t.columns:
        if c.name in df.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            v = _default_value(c, now_col)
            cols.append((v if v is not None else F.lit(None)).cast(c.dtype).alias(c.name))
    keep = [F.col(x) for x in (extra or []) if x in df.columns and x not in t.names]
    return df.select(*cols, *keep)


def task_change_defaults(task_change: DataFrame, now: _dt.datetime) -> DataFrame:
    """A task-change batch with the task dimension's defaults for omitted priority, active flag and audit times."""
    t = SPECS["dim_task_definition"]
    feed = SPECS["task_change"]
    now_col = ntz_literal(now)
    cols = [F.col(c).alias(c) for c in feed.names if c not in ("priority", "is_active") and c in task_change.columns]
    for name in ("priority", "is_active", "created_on", "updated_on"):
        c = t.col(name)
        if name in task_change.columns:
            cols.append(F.col(name).cast(c.dtype).alias(name))
        else:
            cols.append(_default_value(c, now_col).cast(c.dtype).alias(name))
    return task_change.select(*cols)


def assign_uuid_keys(df: DataFrame, key: str, natural_key: list[str] | None = None) -> DataFrame:
    """Add a UUID column ``key``: repeatable from ``natural_key`` columns when given, else random.

    A repeatable id depends only on the row's values, so reloading the same
    rows keeps their ids whatever the order or partitioning.
    """
    from carestar.functions.ids import content_uuid

    value = content_uuid(*natural_key) if natural_key else F.expr("uuid()")
    return df.withColumn(key, value)


# Validated, idempotent appends ----------------------------------------------------------------------

def batch_id(spark: SparkSession, paths: list[str]) -> str:
    """An id of the files under ``paths``, from each one's path, size and modification time.

    A rerun over the same files gives the same id; new or changed files in the same folders give another.
    """
    files = [spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size",
                                             "_metadata.file_modification_time") for path in paths]
    each = reduce(DataFrame.unionByName, files).distinct().select(F.xxhash64("*").alias("h"), F.xxhash64(F.lit(7), "*").alias("g"))
    h, g = each.agg(F.bit_xor("h"), F.bit_xor("g")).first()
    return f"{(h or 0) % 2**64:016x}{(g or 0) % 2**64:016x}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed_batches(spark: SparkSession, store: str) -> DataFrame | None:
    marker = f"{store.rstrip('/')}/_commits"
    if not _exists(spark, marker):
        return None
    return spark.read.parquet(marker)


def read_committed(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored table holding only committed batches."""
    t = SPECS[name]
    path = f"{store.rstrip('/')}/{name}"
    commits = committed_batches(spark, store)
    if commits is None or not _exists(spark, path):
        return spark.createDataFrame([], t.schema)
    rows = spark.read.parquet(path)
    return conform(rows.join(commits.select("batch_id"), "batch_id", "left_semi"), t)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this load wrote in the same run (an uncommitted staging partition)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def validated_append(spark: SparkSession, batch: dict[str, DataFrame], store: str, batch_key: str,
                     now: _dt.datetime) -> DataFrame:
    """Validate a multi-table batch and append all of it or nothing.

    Returns the violations (empty when the batch was appended).  The batch is
    conformed (UUIDs lower-cased) and defaults fill omitted columns.  Each
    table is then staged once under its ``batch_id=`` folder, invisible to
    ``read_committed`` until the commit marker exists, and the staged files are
    what gets checked: required columns, widths, key repeats (within the batch
    and against committed rows) and references (resolved against the batch
    plus the committed parents).  With no violation the marker commits all
    tables at once; otherwise the staging folders written here are removed.
    A rerun of a committed batch appends nothing.
    """
    from carestar.plans import quality

    root = store.rstrip("/")
    marker = f"{root}/_commits"
    commits = committed_batches(spark, store)
    if commits is not None and commits.where(F.col("batch_id") == batch_key).limit(1).count() > 0:
        return spark.createDataFrame([], quality.VIOLATION_SCHEMA)

    stored = {name: read_committed(spark, store, name) for name in batch}
    staged_paths = {name: f"{root}/{name}/batch_id={batch_key}" for name in batch}
    for name, df in batch.items():
        conform(apply_defaults(df, name, now), name).write.mode("overwrite").parquet(staged_paths[name])
    staged = {name: spark.read.schema(SPECS[name].schema).parquet(staged_paths[name]) for name in batch}
    combined = {name: staged[name].unionByName(stored[name]) for name in batch}

    # Committed rows were valid when they were appended; they only say which keys are taken and which parents exist.
    parts = quality.row_rule_violations(staged, {quality.NOT_NULL, quality.LENGTH})
    parts += quality.reference_violations(staged, parents=combined)
    parts += quality.unique_violations(staged, taken=stored)
    own = quality.union_all(parts, spark)
    own = own.checkpoint(eager=True)
    if own.limit(1).count() > 0:
        for path in staged_paths.values():
            _delete_own(spark, path)
        return own
    spark.createDataFrame([(batch_key, now)], "batch_id string, committed_at timestamp_ntz").write.mode(
        "append").parquet(marker)
    return own


CLINICAL = ("patient", "practitioner", "encounter", "observation", "medication_request")


def clinical_batch_load(spark: SparkSession, data_dir: str, store: str | None = None,
                        now: _dt.datetime | None = None) -> DataFrame:
    """Validate the five clinical tables of ``data_dir`` as one batch and append them to ``store``.

    Without ``store`` the batch goes to a fresh folder under the session's
    checkpoint folder (so the stored tables start empty).  ``now`` fills omitted
    creation times and defaults to the current time.  Returns one row per
    violation; an empty result means all five were appended.
    """
    from carestar.session import scratch_dir
    from carestar.sources.scan import read_raw

    store = store or scratch_dir(spark, "clinical-store")
    batch = {name: read_raw(spark, data_dir, name) for name in CLINICAL}
    key = batch_id(spark, [f"{data_dir}/{name}.parquet" for name in CLINICAL])
    return validated_append(spark, batch, store, key, now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))


__all__ = ["apply_defaults", "assign_uuid_keys", "clinical_batch_load", "read_committed", "task_change_defaults",
           "validated_append"]


# The fixed statuses --------------------------------------------------------------------------------

def status_dimension(spark: SparkSession, now: _dt.datetime) -> DataFrame:
    """The fixed occurrence statuses, with the declared defaults for the columns the seed omits."""
    from carestar.sources.schema import STATUSES

    rows = [(k, code, label, cat, term, order) for k, code, label, cat, term, order in STATUSES]
    df = spark.createDataFrame(rows, "status_key long, status_code string, status_label string, "
                                     "status_category string, is_terminal boolean, sort_order short")
    now_col = ntz_literal(now)
    return df.withColumn("is_active", F.lit(False)).withColumn("created_on", now_col).withColumn(
        "updated_on", now_col)
