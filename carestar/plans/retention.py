"""Moving patients who have not been seen for long out of the clinical tables."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import ntz_literal
from carestar.sources.scan import read_raw, table_path
from carestar.sources.schema import SPECS
from carestar.sources.snapshot import new_snapshot, publish_snapshot

#: The times that show activity, per table; the patient's own row comes first.
ACTIVITY = {
    "patient": ["created_at"],
    "encounter": ["encounter_date", "created_at"],
    "observation": ["recorded_at"],
    "medication_request": ["created_at"],
}


def _owner(name: str) -> str:
    return "id" if name == "patient" else "patient_id"


def expired_patients(tables: dict[str, DataFrame], cutoff: _dt.datetime) -> DataFrame:
    """Patients whose every known time lies before ``cutoff``, with the latest one and their rows per table.

    A patient without any known time stays.
    """
    seen = reduce(DataFrame.unionByName, [
        tables[name].select(F.lower(_owner(name)).alias("patient_id"), F.lit(name).alias("kind"),
                            F.array_max(F.array(*times)).alias("at"))
        for name, times in ACTIVITY.items()])
    rows = lambda name: F.count_if(F.col("kind") == name)
    return (seen.where("patient_id is not null").groupBy("patient_id")
            .agg(F.max("at").alias("last_activity_at"), rows("encounter").alias("encounter_count"),
                 rows("observation").alias("observation_count"), rows("medication_request").alias("prescription_count"),
                 rows("patient").alias("own"))
            .where((F.col("own") > 0) & (F.col("last_activity_at") < ntz_literal(cutoff))).drop("own"))


def without_archived_visits(observation: DataFrame, archived_visits: DataFrame) -> DataFrame:
    """Readings whose ``encounter_id`` is emptied where it names an archived visit."""
    gone = archived_visits.select(F.lower("id").alias("visit")).where("visit is not null").distinct().withColumn("gone", F.lit(True))
    # Readings that name no visit look up their own id, which spreads them evenly and finds nothing.
    named = F.coalesce(F.lower("encounter_id"), F.concat(F.lit("reading "), F.lower("id")))
    kept_id = F.when(F.col("gone").isNull(), F.col("encounter_id"))
    return observation.join(gone, named == F.col("visit"), "left").withColumn("encounter_id", kept_id).select(*observation.columns)


def patient_retention_purge(spark: SparkSession, data_dir: str, out_dir: str, cutoff: _dt.datetime) -> DataFrame:
    """Split the clinical tables into ``archive`` and ``remaining`` and return the expired patients.

    Both are written to one new snapshot of ``out_dir``, which is published when all tables are complete.  The tables in
    ``data_dir`` stay as they are, so a stopped run can simply be started again.  Rows move as stored, repeated ones too.
    """
    tables = {name: read_raw(spark, data_dir, name) for name in ACTIVITY}
    folder = new_snapshot(out_dir)
    expired_patients(tables, cutoff).write.parquet(f"{folder}/expired_patients")
    expired = spark.read.parquet(f"{folder}/expired_patients")
    ids = expired.select(F.col("patient_id").alias("expired_id"))
    for name, rows in tables.items():
        is_expired = F.lower(_owner(name)) == F.col("expired_id")
        rows.join(ids, is_expired, "left_semi").write.parquet(table_path(f"{folder}/archive", name))
        kept = rows.join(ids, is_expired, "left_anti")
        if name == "observation":
            visits = spark.read.schema(SPECS["encounter"].schema).parquet(table_path(f"{folder}/archive", "encounter"))
            kept = without_archived_visits(kept, visits)
        kept.write.parquet(table_path(f"{folder}/remaining", name))
    publish_snapshot(spark, folder)
    return expired
