"""Reporting over the task star: the four labelled views and workload reports.

The status dimension is the fixed set of three statuses, so labels are a CASE
expression instead of a join, and date keys resolve to dates by parsing the
key instead of joining a calendar three times.  The remaining joins go from a
fact to a dimension keyed by a unique surrogate key; adaptive execution
broadcasts a dimension when its measured size is small and otherwise splits a
hot key (such as a shared queue account) on the fact side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import key_to_date, key_to_report_date, month_text
from carestar.functions.numbers import rounded_ratio
from carestar.functions.text import full_name
from carestar.operators.latest import latest_by
from carestar.sources.schema import COMPLETED, STATUS_KEYS, STATUSES

AS_OF = _dt.date(2026, 1, 1)


def status_label(key) -> Column:
    """Label of a status key; NULL for an unknown key."""
    k = F.col(key) if isinstance(key, str) else key
    expr = None
    for status_key, _code, label, _cat, _term, _order in STATUSES:
        expr = (F.when(k == status_key, F.lit(label)) if expr is None
                else expr.when(k == status_key, F.lit(label)))
    return expr


def is_terminal(key) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    terminal = [s[0] for s in STATUSES if s[4]]
    return F.when(k.isin(*STATUS_KEYS), k.isin(*terminal))


def _people(dim_person: DataFrame, current_only: bool) -> DataFrame:
    people = dim_person.where(F.col("is_current")) if current_only else dim_person
    return people.select("person_key", "first_name", "last_name", "department", "role_title")


def occurrence_detail(occurrence: DataFrame, task: DataFrame, dim_person: DataFrame,
                      current_only: bool = True) -> DataFrame:
    """One labelled row per occurrence with a known task and status.

    The assignee is the person version the occurrence points to, and only if
    that version is current unless ``current_only=False``; without one the
    name is a single space.
    """
    o = occurrence.where(F.col("status_key").isin(*STATUS_KEYS))
    t = task.select("task_definition_key", "task_code", "task_title", "cadence", "priority")
    p = _people(dim_person, current_only)
    j = o.join(t, "task_definition_key", "inner").join(p, o["assignee_person_key"] == p["person_key"], "left")
    return j.select(
        "task_code", "task_title", "cadence", "priority", "occurrence_index", "occurrence_id",
        full_name("first_name", "last_name").alias("assignee_name"), "department", "role_title",
        key_to_report_date("assigned_date_key").alias("assigned_date"),
        key_to_report_date("due_date_key").alias("due_date"),
        key_to_report_date("completed_date_key").alias("completed_date"),
        status_label("status_key").alias("current_status"),
        is_terminal("status_key").alias("is_terminal"),
        "days_from_assignment", "days_to_complete", "is_overdue",
    )


def person_completion_time(occurrence: DataFrame, task: DataFrame, dim_person: DataFrame,
                           current_only: bool = True) -> DataFrame:
    """Days taken on completed occurrences per assignee name, department, task title and cadence.

    Groups are by names, not keys, so namesakes merge, as the report is
    defined.  Means are rounded once to one decimal.
    """
    o = occurrence.where(F.col("status_key") == COMPLETED)
    t = task.select("task_definition_key", "task_title", "cadence")
    p = _people(dim_person, current_only)
    j = o.join(t, "task_definition_key", "inner").join(p, o["assignee_person_key"] == p["person_key"], "inner")
    g = j.groupBy("first_name", "last_name", "department", "task_title", "cadence").agg(
        F.count(F.lit(1)).alias("completed_count"),
        F.min("days_from_assignment").alias("fastest_days"),
        F.max("days_from_assignment").alias("slowest_days"),
        F.sum("days_from_assignment").alias("_sa"), F.count("days_from_assignment").alias("_na"),
        F.sum("days_to_complete").alias("_sd"), F.count("days_to_complete").alias("_nd"),
        F.count_if(F.col("is_overdue")).alias("overdue_count"),
    )
    return g.select(
        full_name("first_name", "last_name").alias("assignee_name"), "department", "task_title", "cadence",
        "completed_count", "fastest_days",
        rounded_ratio("_sa", "_na", 1, 10).alias("avg_days_from_assignment"),
        "slowest_days",
        rounded_ratio("_sd", "_nd", 1, 10).alias("avg_days_vs_due_date"),
        "overdue_count",
    )


def task_summary(task: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Progress per task definition, keeping tasks without occurrences (zero counts).

    The fact is aggregated by task key before the join, so the join sees one
    row per task; tasks equal in code, title, cadence, priority and maximum
    merge afterwards, summing their parts.
    """
    per_task = occurrence.groupBy("task_definition_key").agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        F.count_if(F.col("status_key") == 3).alias("completed"),
        F.count_if(F.col("status_key") == 2).alias("in_progress"),
        F.count_if(F.col("status_key") == 1).alias("not_started"),
        F.count_if(F.col("is_overdue")).alias("overdue_count"),
        F.sum("days_from_assignment").alias("_s"), F.count("days_from_assignment").alias("_n"),
    )
    keys = ["task_code", "task_title", "cadence", "priority", "max_occurrences"]
    j = task.select("task_definition_key", *keys).join(per_task, "task_definition_key", "left")
    counts = ["total_occurrences", "completed", "in_progress", "not_started", "overdue_count", "_s", "_n"]
    g = j.groupBy(*keys).agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts])
    return g.select(
        *keys,
        *[F.col(c).cast("long").alias(c) for c in ("total_occurrences", "completed", "in_progress", "not_started")],
        rounded_ratio(F.col("completed") * 100, "total_occurrences", 1, 5).alias("pct_complete"),
        F.col("overdue_count").cast("long").alias("overdue_count"),
        rounded_ratio("_s", "_n", 1, 10).alias("avg_days_to_complete"),
    )


def status_audit_trail(log: DataFrame, occurrence: DataFrame, task: DataFrame, dim_person: DataFrame,
                       current_only: bool = True) -> DataFrame:
    """One labelled row per logged transition to a known status, with who made it.

    The task comes from the log's own task key.  Self-transitions and moves
    after completion are kept: this is an audit trail, not a cleaned history.
    """
    lg = log.where(F.col("to_status_key").isin(*STATUS_KEYS))
    o = occurrence.select("occurrence_key", "occurrence_id")
    t = task.select("task_definition_key", "task_title")
    p = _people(dim_person, current_only).select("person_key", "first_name", "last_name")
    j = (lg.join(o, "occurrence_key", "inner").join(t, "task_definition_key", "inner")
         .join(p, lg["changed_by_person_key"] == p["person_key"], "left"))
    return j.select(
        "changed_at",
        full_name("first_name", "last_name").alias("changed_by"),
        "task_title", "occurrence_id",
        status_label("from_status_key").alias("from_status"),
        status_label("to_status_key").alias("to_status"),
        "change_reason",
        key_to_report_date("change_date_key").alias("change_date"),
    )


REPORTING_VIEWS = ("occurrence_detail", "person_completion_time", "task_summary", "status_audit_trail")


def reporting_views(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reporting views over a star given as ``{table name: DataFrame}``."""
    o, t, p, lg = (star["fact_task_occurrence"], star["dim_task_definition"], star["dim_person"],
                   star["fact_status_change"])
    return {
        "occurrence_detail": occurrence_detail(o, t, p),
        "person_completion_time": person_completion_time(o, t, p),
        "task_summary": task_summary(t, o),
        "status_audit_trail": status_audit_trail(lg, o, t, p),
    }


def register_reporting_views(spark: SparkSession, star: dict[str, DataFrame]) -> DataFrame:
    """Create or replace the four views for SQL users; return each view's row count."""
    parts = []
    for name, df in reporting_views(star).items():
        df.createOrReplaceTempView(name)
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("view_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Workload reports -------------------------------------------------------------------------------

def task_completion_by_month(occurrence: DataFrame, task: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per due month and cadence: due, completed, completed on time, and still open past due."""
    o = occurrence.where(F.col("due_date_key").isNotNull()).join(
        task.select("task_definition_key", "cadence"), "task_definition_key", "inner")
    due, done = key_to_date("due_date_key"), key_to_date("completed_date_key")
    status = F.col("status_key")
    return o.groupBy(month_text(due).alias("due_month"), "cadence").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(status == COMPLETED).alias("completed"),
        F.count_if((status == COMPLETED) & (done <= due)).alias("on_time"),
        F.count_if(status.isin(1, 2) & (due < F.lit(as_of))).alias("open_overdue"),
    )


def current_versions(dim_person: DataFrame) -> DataFrame:
    """Each person's current version (the greatest key if several claim to be current)."""
    return latest_by(dim_person.where(F.col("is_current")), ["person_id"], ["person_key"],
                     ["first_name", "last_name", "department", "role_title"])


def department_workload(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Open, completed and overdue occurrences per department of the assignee's current version."""
    keymap = dim_person.select(F.col("person_key").alias("assignee_person_key"), "person_id")
    current = current_versions(dim_person).select("person_id", "department")
    j = occurrence.join(keymap, "assignee_person_key", "left").join(current, "person_id", "left")
    status = F.col("status_key")
    return j.groupBy("department").agg(
        F.count_if(status.isin(1, 2)).alias("open"),
        F.count_if(status == COMPLETED).alias("completed"),
        F.count_if(F.col("is_overdue")).alias("overdue"),
        F.count(F.lit(1)).alias("total"),
    )


def overdue_open_occurrences(occurrence: DataFrame, task: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Occurrences not completed whose due date is before ``as_of``, with days overdue."""
    due = key_to_date("due_date_key")
    early = F.col("due_date_key") < int(as_of.strftime("%Y%m%d"))  # keys sort like dates, so the scan can skip data
    o = occurrence.where(F.col("status_key").isin(1, 2) & early).withColumn("due_date", due).where(
        F.col("due_date") < F.lit(as_of))
    j = o.join(task.select("task_definition_key", "task_code"), "task_definition_key", "left")
    return j.select("occurrence_key", "occurrence_id", "task_code", "due_date",
                    F.datediff(F.lit(as_of), F.col("due_date")).alias("days_overdue"))


def assignee_history_workload(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Per person across all versions: occurrences assigned, completed and mean days from assignment."""
    keymap = dim_person.select(F.col("person_key").alias("assignee_person_key"), "person_id")
    j = occurrence.join(keymap, "assignee_person_key", "inner")
    done = F.col("status_key") == COMPLETED
    g = j.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("days_from_assignment"))).alias("_s"),
        F.count(F.when(done, F.col("days_from_assignment"))).alias("_n"),
    )
    return g.select("person_id", "assigned", "completed",
                    rounded_ratio("_s", "_n", 1, 10).alias("avg_days_from_assignment"))


def status_transition_matrix(log: DataFrame) -> DataFrame:
    """Logged transitions per (from, to) status pair, with the occurrences that made them."""
    return log.groupBy("from_status_key", "to_status_key").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("occurrence_key").alias("occurrences"))


def status_dwell_time(log: DataFrame) -> DataFrame:
    """Whole seconds each occurrence spent in each status, over closed stays only.

    The window is per occurrence; an occurrence's log is bounded by its status
    workflow, so no window group grows with the table.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("occurrence_key").orderBy("changed_at", "change_key")
    stays = log.select("occurrence_key", "to_status_key", "changed_at", "change_key").withColumn(
        "_next", F.lead("changed_at").over(w)).where(F.col("_next").isNotNull())
    from carestar.functions.numbers import idiv
    from carestar.operators.timeline import MICROS_PER_SECOND, epoch_micros

    secs = idiv(epoch_micros("_next") - epoch_micros("changed_at"), F.lit(MICROS_PER_SECOND))
    return stays.groupBy("occurrence_key", F.col("to_status_key").alias("status_key")).agg(
        F.sum(secs).cast("long").alias("seconds"), F.count(F.lit(1)).alias("stays"))


def person_version_as_of(dim_person: DataFrame, as_of: _dt.date = _dt.date(2024, 7, 1)) -> DataFrame:
    """Every person as on ``as_of``: the version whose range holds the day (greatest key if several)."""
    valid = dim_person.where((F.col("effective_date") <= F.lit(as_of)) & (F.col("expiry_date") >= F.lit(as_of)))
    attrs = ["first_name", "last_name", "email", "department", "role_title", "person_status"]
    return latest_by(valid, ["person_id"], ["person_key"], attrs).select("person_id", "person_key", *attrs)
