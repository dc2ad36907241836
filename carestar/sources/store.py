"""A lasting clinical store that takes the sound rows of a batch and sets the unsound ones aside.

Tables are checked from parents to children, so a rejected patient takes their visits, readings and prescriptions with
them.  Everything that a load writes goes to folders of its own, which count only once the load is committed.  A stopped
load leaves nothing that readers see; sending the batch again completes it, and sending a committed batch again does
nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.operators.spread import spread
from carestar.session import scratch_dir
from carestar.sources.load import CLINICAL, apply_defaults, batch_id, committed_batches, read_committed
from carestar.sources.scan import table_path
from carestar.sources.schema import SPECS, TableSpec


def _given(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns that ``df`` has, in their types, with lower-case ids."""
    typed = lambda c: F.lower(F.col(c.name).cast(c.dtype)) if c.uuid else F.col(c.name).cast(c.dtype)
    return df.select(*[typed(c).alias(c.name) for c in spec.columns if c.name in df.columns])


def _row_rule(spec: TableSpec) -> Column:
    missing = reduce(Column.__or__, [F.col(c.name).isNull() for c in spec.columns if c.required])
    long = reduce(Column.__or__, [F.coalesce(F.length(c.name) > c.width, F.lit(False)) for c in spec.columns if c.width])
    return F.when(missing, "not_null").when(long, "length")


def _orphans(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame | None:
    """``id`` of rows that name a parent that isn't there, or nothing if the table has no parents.  Only keys are moved."""
    found = []
    for key in spec.foreign_keys:
        if key.column in rows.columns:
            known = parents[key.parent].select(F.col("id").alias(key.column))
            found.append(rows.select("id", key.column).where(F.col(key.column).isNotNull()).join(known, key.column, "left_anti").select("id"))
    return reduce(DataFrame.unionByName, found) if found else None


def _taken_identifiers(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``id`` of rows whose identifier a stored row or an earlier one of ``rows`` has.  ``rows`` have different ids."""
    taken = stored.select("identifier").distinct().withColumn("taken", F.lit(True))
    first = rows.groupBy("identifier").agg(F.min(F.struct("created_at", "id")).alias("first"))
    return rows.select("id", "identifier").join(first, "identifier").join(taken, "identifier", "left").where(
        F.col("taken") | (F.col("id") != F.col("first.id"))).select("id")


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_rows(df: DataFrame, name: str, stored: DataFrame, parents: dict[str, DataFrame], now: _dt.datetime) -> DataFrame:
    """The new rows of one table with the first ``rule`` that rejects each, or none.

    Exact copies count once, and rows that are stored already are left out.  ``parents`` holds the tables that the rows
    may refer to.  Whole rows are moved once, by id: copies, rows that share an id and the ids of orphans meet there.
    """
    spec = SPECS[name]
    given = _given(df, spec)
    if "id" not in given.columns:
        given = _kept(given.subtract(stored.select(given.columns)).withColumn("id", F.expr("uuid()")), f"numbered-{name}")
    columns = given.columns
    both = given.withColumn("old", F.lit(False)).unionByName(stored.select(*columns, F.lit(True).alias("old")))
    count = both.count()
    rows = spread(both, count, "id").groupBy(*columns).agg(F.bool_or("old").alias("old")).withColumn(
        "shared", F.count(F.lit(1)).over(Window.partitionBy("id")) > 1).where(~F.col("old"))
    orphans = _orphans(given, spec, parents)
    if orphans is None:
        rows = rows.withColumn("orphan", F.lit(None).cast("boolean"))
    else:
        rows = rows.join(spread(orphans, count, "id").distinct().withColumn("orphan", F.lit(True)).hint("shuffle_hash"), "id", "left")
    rule = F.coalesce(_row_rule(spec), F.when(F.col("shared"), "unique"), F.when(F.col("orphan"), "foreign_key"))
    tagged = _kept(apply_defaults(rows, spec, now, ["shared", "orphan"]).select(*spec.names, rule.alias("rule")), f"checked-{name}")
    if "identifier" not in spec.names:
        return tagged
    again = _kept(_taken_identifiers(tagged.where("rule is null"), stored).withColumn("again", F.lit("unique")), f"rejected-{name}")
    return tagged.join(again, "id", "left").select(*spec.names, F.coalesce("rule", "again").alias("rule"))


def store_load(spark: SparkSession, batch: dict[str, DataFrame], store: str, batch_key: str, now: _dt.datetime) -> DataFrame:
    """Append the sound rows of ``batch`` to ``store``; return ``table_name, row_key, rule`` of those set aside.

    ``batch`` holds parents before children.  Rejected rows are written in full, with their rule, under
    ``<store>/rejected/<table>``; ``read_rejected`` reads them.  For a batch that was committed before, those of that load
    are returned.
    """
    root = store.rstrip("/")
    commits = committed_batches(spark, root)
    done = commits.where(F.regexp_replace("batch_id", "-[0-9a-f]{12}$", "") == batch_key).first() if commits is not None else None
    load = done["batch_id"] if done else f"{batch_key}-{uuid.uuid4().hex[:12]}"
    if not done:
        parents: dict[str, DataFrame] = {}
        for name, df in batch.items():
            stored = read_committed(spark, root, name)
            rows = checked_rows(df, name, stored, parents, now)
            rows.where("rule is null").drop("rule").write.parquet(f"{root}/{name}/batch_id={load}")
            rows.where("rule is not null").write.parquet(f"{root}/rejected/{name}/batch_id={load}")
            accepted = spark.read.schema(SPECS[name].schema).parquet(f"{root}/{name}/batch_id={load}")
            parents[name] = accepted.select("id").unionByName(stored.select("id"))
        spark.createDataFrame([(load, now)], "batch_id string, committed_at timestamp_ntz").coalesce(1).write.mode(
            "append").parquet(f"{root}/_commits")
    rejects = [read_rejected(spark, root, name, load) for name in batch]
    return reduce(DataFrame.unionByName, [r.select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"), "rule")
                                          for name, r in zip(batch, rejects, strict=True)])


def read_rejected(spark: SparkSession, store: str, name: str, load: str) -> DataFrame:
    """Rows of one table that a load set aside, each with its ``rule``."""
    schema = SPECS[name].schema.add("rule", "string")
    return spark.read.schema(schema).parquet(f"{store.rstrip('/')}/rejected/{name}/batch_id={load}")


def clinical_store_load(spark: SparkSession, data_dir: str, store: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Load the five clinical tables of ``data_dir`` into ``store``, by default a new one, and report the rejected rows.

    The batch is known by its files: new files in the same folder are another batch.  Tables may lack columns that have
    a default.
    """
    batch = {name: spark.read.parquet(table_path(data_dir, name)) for name in CLINICAL}
    key = batch_id(spark, [table_path(data_dir, name) for name in CLINICAL])
    moment = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return store_load(spark, batch, store or scratch_dir(spark, "clinical-store"), key, moment)
