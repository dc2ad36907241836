"""Maintenance of the star's dimensions: calendar, versioned people and task definitions.

Each function takes the stored dimension and a batch and returns the whole new
dimension; writing it to a new snapshot path (never over its input) is the
caller's step, see ``plans.refresh``.  Replaying a batch gives the same
dimension again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions.dates import OPEN_END, date_key, key_to_date, ntz_literal
from carestar.operators.keys import dense_keys, max_key
from carestar.operators.latest import latest_by
from carestar.sources.schema import CADENCES, PRIORITIES, SPECS

NOW = _dt.datetime(2026, 2, 1)

PERSON_ATTRS = ["first_name", "last_name", "email", "department", "role_title", "person_status"]
TASK_ATTRS = ["task_title", "task_description", "cadence", "max_occurrences", "priority", "is_active"]


def _same(cols_a: list[str], cols_b: list[str]) -> Column:
    """Null-safe equality of two column lists."""
    cond = F.lit(True)
    for a, b in zip(cols_a, cols_b):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


# Calendar -----------------------------------------------------------------------------------------

def date_dimension(spark: SparkSession, start: _dt.date, end: _dt.date, holidays: DataFrame | None = None,
                   fiscal_start_month: int | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``, keyed ``YYYYMMDD``, with Sunday as day 1.

    Weeks start on Sunday: week 1 holds January 1.  Fiscal fields stay NULL
    unless a fiscal start month is given; a fiscal year is named for the year
    it ends in.  ``holidays`` is an optional frame of ``full_date`` values.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    jan1 = F.make_date(F.year("full_date"), F.lit(1), F.lit(1))
    week = F.floor((F.dayofyear("full_date") + F.dayofweek(jan1) - 2) / 7) + 1
    out = d.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofweek("full_date").cast("short").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").cast("short").alias("day_of_month"),
        F.dayofyear("full_date").cast("short").alias("day_of_year"),
        week.cast("short").alias("week_of_year"),
        F.month("full_date").cast("short").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("short").alias("quarter"),
        F.year("full_date").cast("short").alias("year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )
    if holidays is not None:
        h = holidays.select("full_date").distinct().withColumn("_holiday", F.lit(True))
        out = out.join(F.broadcast(h), "full_date", "left").withColumn(
            "is_holiday", F.coalesce("_holiday", F.lit(False))).drop("_holiday")
    else:
        out = out.withColumn("is_holiday", F.lit(False))
    if fiscal_start_month and fiscal_start_month != 1:
        shifted = F.add_months("full_date", 12 - fiscal_start_month + 1)
        out = out.withColumn("fiscal_year", F.year(shifted).cast("short")).withColumn(
            "fiscal_quarter", F.quarter(shifted).cast("short"))
    elif fiscal_start_month == 1:
        out = out.withColumn("fiscal_year", F.col("year")).withColumn("fiscal_quarter", F.col("quarter"))
    else:
        out = out.withColumn("fiscal_year", F.lit(None).cast("short")).withColumn(
            "fiscal_quarter", F.lit(None).cast("short"))
    return out.select("date_key", "full_date", "day_of_week", "day_name", "day_of_month", "day_of_year",
                      "week_of_year", "month_number", "month_name", "quarter", "year", "is_weekend", "is_holiday",
                      "fiscal_year", "fiscal_quarter")


def used_years(occurrence: DataFrame, log: DataFrame) -> tuple[_dt.date, _dt.date] | None:
    """First day of the first year and last day of the last one that a date key names; None without any."""
    keys = [occurrence.select(F.explode(F.array("assigned_date_key", "due_date_key", "completed_date_key")).alias("key")),
            log.select(F.col("change_date_key").alias("key"))]
    year = F.year(key_to_date("key"))
    first, last = keys[0].unionByName(keys[1]).agg(F.min(year), F.max(year)).first()
    return None if first is None else (_dt.date(first, 1, 1), _dt.date(last, 12, 31))


# People (type 2) ----------------------------------------------------------------------------------

def assign_surrogate_keys(person_change: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Distinct change rows numbered densely after the largest stored ``person_key``."""
    after = max_key(dim_person, "person_key")
    rows = person_change.distinct()
    order = ["person_id", "effective_date", "department", "role_title", "email", "first_name", "last_name",
             "person_status"]
    keyed = dense_keys(rows, [F.col(c).asc_nulls_first() for c in order], "person_key", after)
    return keyed.select("person_key", *SPECS["person_change"].names)


def person_dimension_refresh(dim_person: DataFrame, person_change: DataFrame, now: _dt.datetime = NOW) -> DataFrame:
    """Merge a batch of person changes into the versioned person dimension.

    * Exact repeated change rows collapse; of two changes for one person and
      day, the greatest attribute tuple (NULLs lowest) wins.
    * A change on a stored version's effective date corrects that version.
    * A change equal to the version in force the day before is dropped; the
      rest open new versions.
    * Versions expire the day before the next one starts; the last is open
      (9999-12-31) and alone current.
    * Stored versions keep their key and ``created_on``; new ones get dense
      keys after the stored maximum, in ``person_id, effective_date`` order.
      ``updated_on`` moves to ``now`` on every row whose values changed.
    """
    now_lit = ntz_literal(now)
    batch = latest_by(person_change.distinct(), ["person_id", "effective_date"], PERSON_ATTRS)
    batch = batch.select("person_id", "effective_date", *[F.col(a).alias(f"c_{a}") for a in PERSON_ATTRS])

    stored = dim_person.select(
        "person_key", "person_id", "effective_date", *PERSON_ATTRS, "expiry_date", "is_current",
        "created_on", "updated_on",
        *[F.col(a).alias(f"o_{a}") for a in PERSON_ATTRS + ["expiry_date", "is_current"]],
    )
    corrected = stored.join(batch, ["person_id", "effective_date"], "left").select(
        "person_key", "person_id", "effective_date",
        *[F.when(F.col("c_first_name").isNotNull(), F.col(f"c_{a}")).otherwise(F.col(a)).alias(a)
          for a in PERSON_ATTRS],
        *[f"o_{a}" for a in PERSON_ATTRS + ["expiry_date", "is_current"]],
        "created_on", "updated_on", F.lit(True).alias("_stored"),
    )
    fresh = batch.join(stored.select("person_id", "effective_date"), ["person_id", "effective_date"], "left_anti")
    fresh = fresh.select(
        F.lit(None).cast("long").alias("person_key"), "person_id", "effective_date",
        *[F.col(f"c_{a}").alias(a) for a in PERSON_ATTRS],
        *[F.lit(None).cast(SPECS["dim_person"].col(a).dtype).alias(f"o_{a}")
          for a in PERSON_ATTRS + ["expiry_date", "is_current"]],
        F.lit(None).cast("timestamp_ntz").alias("created_on"), F.lit(None).cast("timestamp_ntz").alias("updated_on"),
        F.lit(False).alias("_stored"),
    )
    timeline = corrected.unionByName(fresh)

    w = Window.partitionBy("person_id").orderBy("effective_date", F.col("_stored").desc())
    with_prev = timeline
    for a in PERSON_ATTRS:
        with_prev = with_prev.withColumn(f"_p_{a}", F.lag(a).over(w))
    has_prev = F.lag("effective_date").over(w).isNotNull()
    with_prev = with_prev.withColumn("_has_prev", has_prev)
    repeat = F.col("_has_prev") & _same(PERSON_ATTRS, [f"_p_{a}" for a in PERSON_ATTRS])
    kept = with_prev.where(F.col("_stored") | ~repeat).drop(*[f"_p_{a}" for a in PERSON_ATTRS], "_has_prev")

    w2 = Window.partitionBy("person_id").orderBy("effective_date")
    nxt = F.lead("effective_date").over(w2)
    versioned = kept.withColumn("_next", nxt).withColumn(
        "expiry_date", F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(OPEN_END))).withColumn(
        "is_current", F.col("_next").isNull()).drop("_next")

    new_rows = versioned.where(~F.col("_stored"))
    after = max_key(dim_person, "person_key")
    new_keyed = dense_keys(new_rows, ["person_id", "effective_date"], "_new_key", after)
    new_out = new_keyed.withColumn("person_key", F.col("_new_key")).withColumn(
        "created_on", now_lit).withColumn("updated_on", now_lit).drop("_new_key")

    old_rows = versioned.where(F.col("_stored"))
    changed = ~_same(PERSON_ATTRS + ["expiry_date", "is_current"],
                     [f"o_{a}" for a in PERSON_ATTRS + ["expiry_date", "is_current"]])
    old_out = old_rows.withColumn("updated_on", F.when(changed, now_lit).otherwise(F.col("updated_on")))

    cols = SPECS["dim_person"].names
    return old_out.select(*cols).unionByName(new_out.select(*cols))


# Task definitions (type 1) ------------------------------------------------------------------------

def _task_change_rules() -> dict[str, Column]:
    return {
        "domain:cadence": F.coalesce(F.col("cadence").isin(*CADENCES), F.lit(False)),
        "range:max_occurrences": F.coalesce(F.col("max_occurrences").between(1, 32767), F.lit(False)),
        "domain:priority": F.col("priority").isNull() | F.col("priority").isin(*PRIORITIES),
    }


def task_change_rejects(task_change: DataFrame) -> DataFrame:
    """Change rows that break a rule, with the failed rules (comma-separated)."""
    rules = _task_change_rules()
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]))
    return task_change.withColumn("rule", F.array_join(failed, ",")).where(F.size(failed) > 0)


def winning_task_changes(task_change: DataFrame) -> DataFrame:
    """Per task code, the valid change row with the latest ``changed_at`` (then the greatest title)."""
    rules = _task_change_rules()
    ok = F.lit(True)
    for cond in rules.values():
        ok = ok & cond
    valid = task_change.where(ok)
    rest = ["task_description", "cadence", "max_occurrences", "priority", "is_active", "start_date"]
    return latest_by(valid, ["task_code"], ["changed_at", "task_title"], rest)


def task_definition_refresh(dim_task: DataFrame, task_change: DataFrame, now: _dt.datetime = NOW) -> DataFrame:
    """Upsert the winning valid change per task code into the task dimension, in place.

    Stored rows of a changed code take its title, description, cadence and
    maximum, and its priority and active flag unless NULL; they keep their key
    and ``created_on``, and ``updated_on`` moves only if a value changed.  New
    codes get keys after the stored maximum in code order, with priority
    'normal' and active true when NULL.
    """
    now_lit = ntz_literal(now)
    w = winning_task_changes(task_change).select("task_code", *[F.col(a).alias(f"c_{a}") for a in TASK_ATTRS])
    s = dim_task.select("task_definition_key", "task_code", *TASK_ATTRS, "created_on", "updated_on")
    matched = s.join(w, "task_code", "left")
    hit = F.col("c_task_title").isNotNull()
    merged = matched.select(
        "task_definition_key", "task_code",
        F.when(hit, F.col("c_task_title")).otherwise(F.col("task_title")).alias("n_task_title"),
        F.when(hit, F.col("c_task_description")).otherwise(F.col("task_description")).alias("n_task_description"),
        F.when(hit, F.col("c_cadence")).otherwise(F.col("cadence")).alias("n_cadence"),
        F.when(hit, F.col("c_max_occurrences")).otherwise(F.col("max_occurrences")).alias("n_max_occurrences"),
        F.coalesce(F.when(hit, F.col("c_priority")), F.col("priority")).alias("n_priority"),
        F.coalesce(F.when(hit, F.col("c_is_active")), F.col("is_active")).alias("n_is_active"),
        *TASK_ATTRS, "created_on", "updated_on",
    )
    changed = ~_same([f"n_{a}" for a in TASK_ATTRS], TASK_ATTRS)
    stored_out = merged.select(
        "task_definition_key", "task_code", *[F.col(f"n_{a}").alias(a) for a in TASK_ATTRS], "created_on",
        F.when(changed, now_lit).otherwise(F.col("updated_on")).alias("updated_on"),
    )
    new_codes = w.join(s.select("task_code").distinct(), "task_code", "left_anti")
    after = max_key(dim_task, "task_definition_key")
    new_keyed = dense_keys(new_codes, ["task_code"], "task_definition_key", after)
    new_out = new_keyed.select(
        "task_definition_key", "task_code", F.col("c_task_title").alias("task_title"),
        F.col("c_task_description").alias("task_description"), F.col("c_cadence").alias("cadence"),
        F.col("c_max_occurrences").alias("max_occurrences"),
        F.coalesce("c_priority", F.lit("normal")).alias("priority"),
        F.coalesce("c_is_active", F.lit(True)).alias("is_active"),
        now_lit.alias("created_on"), now_lit.alias("updated_on"),
    )
    return stored_out.unionByName(new_out)
