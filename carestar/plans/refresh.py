"""Nightly refresh of the task star as a chain of new snapshots.

Steps, each written to its own new folder and read back by the next (which
also cuts the lineage, so a lost executor recomputes one step, not the
night):

1. calendar for the reporting years;
2. people merged with the person-change feed (versioned);
3. task definitions upserted from the task-change feed, rejects kept;
4. new occurrences scheduled from task changes with a start date;
5. raw status events turned into new transitions of the log, quarantine kept;
6. each occurrence's status, completion date and measures refreshed;
7. assignees re-pointed at the person version valid on the assignment day.

Inputs are never overwritten.  Rerunning with the same inputs into a new
folder gives the same snapshots, because every key assignment is a dense
numbering in a total order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import CALENDAR_END, CALENDAR_START, date_key, ntz_literal
from carestar.operators.keys import dense_keys, max_key
from carestar.operators.latest import latest_by
from carestar.plans import dimensions, occurrences
from carestar.sources.scan import read_table
from carestar.sources.schema import SPECS

NOW = _dt.datetime(2026, 2, 1)
AS_OF = _dt.date(2026, 1, 1)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def schedule_rows(planned: DataFrame, dim_task: DataFrame, occurrence: DataFrame, now: _dt.datetime) -> DataFrame:
    """Fact rows for newly scheduled occurrences, keyed after the stored maximum."""
    now_lit = ntz_literal(now)
    task_keys = latest_by(dim_task, ["task_code"], ["task_definition_key"])
    keyed = dense_keys(planned.join(task_keys, "task_code", "inner"), ["occurrence_id"], "occurrence_key",
                       max_key(occurrence, "occurrence_key"))
    return keyed.select(
        "occurrence_key", "task_definition_key", F.lit(None).cast("long").alias("assignee_person_key"),
        "status_key", F.lit(None).cast("int").alias("assigned_date_key"), date_key("due_date").alias("due_date_key"),
        F.lit(None).cast("int").alias("completed_date_key"), "occurrence_id", "occurrence_index",
        F.lit(None).cast("int").alias("days_to_complete"), F.lit(None).cast("int").alias("days_from_assignment"),
        F.lit(False).alias("is_overdue"), now_lit.alias("created_on"), now_lit.alias("updated_on"),
    )


def log_rows(new_transitions: DataFrame, log: DataFrame, now: _dt.datetime) -> DataFrame:
    """Log rows for new transitions, keyed after the stored maximum in time, then event order."""
    now_lit = ntz_literal(now)
    keyed = dense_keys(new_transitions, ["changed_at", "event_id"], "change_key", max_key(log, "change_key"))
    return keyed.select(*[c for c in SPECS["fact_status_change"].names if c not in ("created_on", "updated_on")],
                        now_lit.alias("created_on"), now_lit.alias("updated_on"))


def apply_refresh(occurrence: DataFrame, refreshed: DataFrame, assigned: DataFrame | None,
                  now: _dt.datetime) -> DataFrame:
    """The occurrence fact with refreshed status, measures and (if given) assignee.

    ``updated_on`` moves to ``now`` on rows whose values changed.
    """
    now_lit = ntz_literal(now)
    cols = ["status_key", "completed_date_key", "days_from_assignment", "days_to_complete", "is_overdue"]
    r = refreshed.select("occurrence_key", *[F.col(c).alias(f"n_{c}") for c in cols])
    j = occurrence.join(r, "occurrence_key", "left")
    if assigned is not None:
        a = assigned.select("occurrence_key", F.col("assignee_person_key").alias("n_assignee_person_key"))
        j = j.join(a, "occurrence_key", "left")
    else:
        j = j.withColumn("n_assignee_person_key", F.col("assignee_person_key"))
    every = cols + ["assignee_person_key"]
    new_value = {c: F.coalesce(F.col(f"n_{c}"), F.col(c)) if c in ("status_key", "assignee_person_key", "is_overdue")
                 else F.col(f"n_{c}") for c in every}
    changed = F.lit(False)
    for c in every:
        changed = changed | ~new_value[c].eqNullSafe(F.col(c))
    out = [new_value[c].alias(c) if c in every else F.col(c) for c in SPECS["fact_task_occurrence"].names
           if c != "updated_on"]
    return j.select(*out, F.when(changed, now_lit).otherwise(F.col("updated_on")).alias("updated_on"))


def task_star_refresh(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW,
                      as_of: _dt.date = AS_OF) -> DataFrame:
    """Run the nightly refresh from the tables in ``data_dir`` into new snapshots under ``out_dir``.

    Returns one row per written snapshot: ``table_name, row_count``.
    """
    t = {n: read_table(spark, data_dir, n) for n in
         ("dim_person", "dim_task_definition", "fact_task_occurrence", "fact_status_change", "person_change",
          "task_change", "status_event")}
    out = out_dir.rstrip("/")
    written: dict[str, DataFrame] = {}
    written["dim_date"] = _write(dimensions.date_dimension(spark, CALENDAR_START, CALENDAR_END), f"{out}/dim_date")
    person = _write(dimensions.person_dimension_refresh(t["dim_person"], t["person_change"], now), f"{out}/dim_person")
    written["dim_person"] = person
    task = _write(dimensions.task_definition_refresh(t["dim_task_definition"], t["task_change"], now),
                  f"{out}/dim_task_definition")
    written["dim_task_definition"] = task
    written["task_change_rejects"] = _write(dimensions.task_change_rejects(t["task_change"]),
                                            f"{out}/task_change_rejects")
    planned = occurrences.occurrence_schedule_build(t["task_change"], t["fact_task_occurrence"])
    scheduled = _write(t["fact_task_occurrence"].unionByName(
        schedule_rows(planned, task, t["fact_task_occurrence"], now)), f"{out}/_scheduled")
    transitions = occurrences.status_log_append(t["status_event"], t["fact_status_change"], scheduled, person)
    log = _write(t["fact_status_change"].unionByName(log_rows(transitions, t["fact_status_change"], now)),
                 f"{out}/fact_status_change")
    written["fact_status_change"] = log
    _, quarantined = occurrences.resolve_events(t["status_event"], scheduled)
    written["status_event_quarantine"] = _write(quarantined, f"{out}/status_event_quarantine")
    refreshed = occurrences.occurrence_status_refresh(scheduled, log, as_of)
    assigned = occurrences.assign_occurrences(scheduled, person)
    written["fact_task_occurrence"] = _write(apply_refresh(scheduled, refreshed, assigned, now),
                                             f"{out}/fact_task_occurrence")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in written.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
