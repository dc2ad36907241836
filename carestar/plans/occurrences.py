"""Maintenance of the occurrence fact and its transition log.

Scheduling expands task definitions into occurrences, assignment points an
occurrence at the person version valid on its assignment day, raw status
events become validated transitions of the append-only log, and each
occurrence's present status and measures are refreshed from that log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.dates import date_key, key_to_date
from carestar.operators.latest import latest_by
from carestar.plans.dimensions import winning_task_changes
from carestar.sources.schema import COMPLETED, STATUSES

AS_OF = _dt.date(2026, 1, 1)


def measures(assigned: Column, due: Column, completed: Column, as_of: _dt.date = AS_OF,
             signed: bool = False) -> dict[str, Column]:
    """Effort, lateness and overdue flag from real dates (never from key arithmetic).

    ``days_to_complete`` is raised to 0 when the work finished early, unless
    ``signed``; both day counts are NULL while a date is missing.  An
    occurrence without a due date is never overdue.
    """
    late = F.datediff(completed, due)
    return {
        "days_from_assignment": F.datediff(completed, assigned),
        "days_to_complete": late if signed else F.when(late.isNotNull(), F.greatest(late, F.lit(0))),
        "is_overdue": F.when(due.isNull(), F.lit(False)).otherwise(F.coalesce(completed, F.lit(as_of)) > due),
    }


def occurrence_measures(occurrence: DataFrame, as_of: _dt.date = AS_OF, signed: bool = False) -> DataFrame:
    """Recomputed measures of every occurrence from its stored date keys."""
    m = measures(key_to_date("assigned_date_key"), key_to_date("due_date_key"), key_to_date("completed_date_key"),
                 as_of, signed)
    return occurrence.select("occurrence_key", *[v.alias(k) for k, v in m.items()])


def assign_occurrences(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Each occurrence's assignee re-pointed at the person version valid on its assignment date.

    The stored key names a person; among that person's versions whose range
    holds the date the greatest key wins.  Without such a version, an
    assignment date or a known assignee, the stored key stays.
    """
    keymap = dim_person.select(F.col("person_key").alias("assignee_person_key"), "person_id")
    versions = dim_person.select("person_id", F.col("person_key").alias("_v_key"), "effective_date", "expiry_date")
    o = occurrence.select("occurrence_key", "assignee_person_key",
                          key_to_date("assigned_date_key").alias("_assigned"))
    named = o.join(keymap, "assignee_person_key", "left")
    cond = ((named["person_id"] == versions["person_id"])
            & (named["_assigned"] >= versions["effective_date"]) & (named["_assigned"] <= versions["expiry_date"]))
    matched = named.join(versions, cond, "left")
    picked = matched.groupBy("occurrence_key", "assignee_person_key").agg(F.max("_v_key").alias("_v_key"))
    return picked.select("occurrence_key", F.coalesce("_v_key", "assignee_person_key").alias("assignee_person_key"))


def occurrence_schedule_build(task_change: DataFrame, occurrence: DataFrame) -> DataFrame:
    """New occurrences of task definitions that carry a start date.

    ``once`` tasks get one occurrence; others ``max_occurrences``, due every
    day, week or calendar month from the start date (each offset from the
    start, so month ends clamp without drifting: Jan 31, Feb 28, Mar 31).
    Occurrences whose id already exists are left out, so a rerun adds nothing.
    """
    w = winning_task_changes(task_change).where(
        F.col("start_date").isNotNull() & F.coalesce(F.col("is_active"), F.lit(True)))
    n = F.when(F.col("cadence") == "once", F.lit(1)).otherwise(F.col("max_occurrences"))
    steps = w.select("task_code", "cadence", "start_date", F.explode(F.sequence(F.lit(1), n)).alias("i"))
    k = F.col("i") - 1
    due = (F.when(F.col("cadence") == "daily", F.date_add("start_date", k))
           .when(F.col("cadence") == "weekly", F.date_add("start_date", k * 7))
           .when(F.col("cadence") == "monthly", F.add_months("start_date", k))
           .otherwise(F.col("start_date")))
    planned = steps.select(
        "task_code",
        F.format_string("%s-OCC-%02d", F.col("task_code"), F.col("i")).alias("occurrence_id"),
        F.col("i").cast("short").alias("occurrence_index"),
        due.alias("due_date"),
        F.lit(1).cast("long").alias("status_key"),
    )
    return planned.join(occurrence.select("occurrence_id"), "occurrence_id", "left_anti").select(
        "task_code", "occurrence_id", "occurrence_index", "due_date", "status_key")


def status_key_of(code) -> Column:
    """Status key of a raw code after trimming and lower-casing; NULL when unknown."""
    c = F.lower(F.trim(F.col(code) if isinstance(code, str) else code))
    expr = None
    for key, status_code, *_ in STATUSES:
        expr = F.when(c == status_code, F.lit(key).cast("long")) if expr is None else expr.when(
            c == status_code, F.lit(key).cast("long"))
    return expr


def resolve_events(status_event: DataFrame, occurrence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated events resolved to status and occurrence keys, and the quarantined rest."""
    events = status_event.dropDuplicates(["event_id"]).withColumn("to_status_key", status_key_of("status_code"))
    occ = occurrence.select("occurrence_id", "occurrence_key", "task_definition_key")
    joined = events.join(occ, "occurrence_id", "left")
    reason = (F.when(F.col("to_status_key").isNull(), F.lit("unknown_status"))
              .when(F.col("occurrence_key").isNull(), F.lit("unknown_occurrence")))
    tagged = joined.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*status_event.columns, "reason")
    return good, bad


def status_log_append(status_event: DataFrame, log: DataFrame, occurrence: DataFrame,
                      dim_person: DataFrame) -> DataFrame:
    """New valid transition rows from a batch of raw status events.

    Per occurrence the state starts at its last logged row; events not later
    than that row are stale.  The rest are replayed in ``changed_at, event_id``
    order: repeating the present status is dropped, as is anything after
    completion.  Because a dropped event always repeats the present status,
    the status before an event is simply the previous event's (or the logged
    one), so one window pass replays the whole batch.  The window is per
    occurrence, whose history is bounded by its status workflow.  Replaying
    the same batch against the extended log yields nothing.
    """
    good, _ = resolve_events(status_event, occurrence)
    last = latest_by(log, ["occurrence_key"], ["changed_at", "change_key"], ["to_status_key"]).select(
        "occurrence_key", F.col("changed_at").alias("_seed_at"), F.col("to_status_key").alias("_seed_status"))
    fresh = good.join(last, "occurrence_key", "left").where(
        F.col("_seed_at").isNull() | (F.col("changed_at") > F.col("_seed_at")))
    w = Window.partitionBy("occurrence_key").orderBy("changed_at", "event_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    present = F.coalesce(F.lag("to_status_key").over(w), F.col("_seed_status"))
    done_before = F.coalesce(F.max((F.col("to_status_key") == COMPLETED).cast("int")).over(before), F.lit(0)) == 1
    replay = fresh.withColumn("from_status_key", present).withColumn(
        "_done", done_before | F.coalesce(F.col("_seed_status") == COMPLETED, F.lit(False)))
    kept = replay.where(
        ~F.col("_done") & (F.col("from_status_key").isNull() | (F.col("from_status_key") != F.col("to_status_key"))))

    versions = dim_person.select(F.col("person_id").alias("_pid"), "person_key", "effective_date", "expiry_date")
    day = F.to_date("changed_at")
    carried = ["event_id", "occurrence_key", "task_definition_key", "from_status_key", "to_status_key", "changed_at",
               "change_reason"]
    who = kept.select(*carried, "person_id").join(
        versions,
        (F.col("person_id") == F.col("_pid")) & (day >= F.col("effective_date")) & (day <= F.col("expiry_date")),
        "left",
    ).groupBy(*carried).agg(F.max("person_key").alias("changed_by_person_key"))
    return who.select(
        "event_id", "occurrence_key", "task_definition_key", "changed_by_person_key", "from_status_key",
        "to_status_key", date_key("changed_at").alias("change_date_key"), "changed_at", "change_reason",
    )


def occurrence_status_refresh(occurrence: DataFrame, log: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Present status, completion date and measures of each occurrence from its latest transition."""
    last = latest_by(log, ["occurrence_key"], ["changed_at", "change_key"], ["to_status_key"]).select(
        "occurrence_key", F.col("changed_at").alias("_last_at"), F.col("to_status_key").alias("_last_status"))
    j = occurrence.join(last, "occurrence_key", "left")
    status = F.coalesce(F.col("_last_status"), F.col("status_key"))
    completed = F.when((F.col("_last_status") == COMPLETED), F.to_date("_last_at"))
    staged = j.select("occurrence_key", status.alias("status_key"), completed.alias("_completed"),
                      key_to_date("assigned_date_key").alias("_assigned"), key_to_date("due_date_key").alias("_due"))
    m = measures(F.col("_assigned"), F.col("_due"), F.col("_completed"), as_of)
    return staged.select("occurrence_key", "status_key", date_key("_completed").alias("completed_date_key"),
                         *[v.alias(k) for k, v in m.items()])
