"""Clinical analytics over patients, practitioners, visits, readings and prescriptions.

Every function takes conformed DataFrames (see ``sources.scan.read_table``: UUID
columns already lower-cased) and returns a lazy DataFrame.  Per-patient picks
are aggregations, not windows, so the one patient who holds a large share of
visits or readings is combined map-side instead of landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import month_text
from carestar.functions.numbers import idiv, rounded_ratio, rounded_ratio_units
from carestar.functions.text import norm_text
from carestar.operators.latest import latest_by
from carestar.operators.timeline import next_within

PATIENT_COLUMNS = ["id", "identifier", "name", "gender", "birth_date", "address", "telecom", "active", "created_at"]
PRACTITIONER_COLUMNS = ["id", "identifier", "name", "specialty", "telecom", "active", "created_at"]
REQUEST_COLUMNS = ["id", "patient_id", "practitioner_id", "medication_name", "dosage", "status", "created_at"]


def active_patients(patient: DataFrame) -> DataFrame:
    """Patients flagged active; a NULL or false flag is left out."""
    return patient.where(F.col("active")).select(*PATIENT_COLUMNS)


def most_observed_patient(observation: DataFrame) -> DataFrame:
    """The patient with the most readings (ties to the smallest id), as one row."""
    counts = observation.groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings"))
    return counts.orderBy(F.desc("readings"), "patient_id").limit(1)


def patient_encounters(encounter: DataFrame, patient_id: str) -> DataFrame:
    """All visits of one patient (id in any case) with status and date, unordered."""
    return encounter.where(F.col("patient_id") == patient_id.lower()).select("patient_id", "status", "encounter_date")


def patient_observations(observation: DataFrame, patient_id: str) -> DataFrame:
    """All readings of one patient (id in any case): type, value, unit and time, unordered."""
    return observation.where(F.col("patient_id") == patient_id.lower()).select(
        "patient_id",
        F.col("type").alias("observation_type"),
        "value",
        "unit",
        F.col("recorded_at").alias("recorded_date"),
    )


def latest_encounter(encounter: DataFrame) -> DataFrame:
    """Each patient's newest visit of any status; NULL dates rank last, ties to the greatest id."""
    picked = latest_by(encounter, ["patient_id"], ["encounter_date", "id"], ["status"])
    return picked.select("patient_id", "encounter_date", "status")


def multi_practitioner_patients(encounter: DataFrame, min_practitioners: int = 2) -> DataFrame:
    """Patients seen by at least ``min_practitioners`` different, non-NULL practitioners."""
    seen = encounter.where(F.col("practitioner_id").isNotNull()).groupBy("patient_id").agg(
        F.count_distinct("practitioner_id").alias("n"))
    return seen.where(F.col("n") >= min_practitioners).select("patient_id")


def top_medications(medication_request: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most prescribed names as stored, every status counted; ties by name."""
    counts = medication_request.groupBy("medication_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("medication_name")).limit(k).select("medication_name")


def non_prescribers(practitioner: DataFrame, medication_request: DataFrame) -> DataFrame:
    """Practitioners named on no prescription at all, whatever its status."""
    prescribers = medication_request.where(F.col("practitioner_id").isNotNull()).select(
        F.col("practitioner_id").alias("id")
    ).distinct()
    return practitioner.join(prescribers, "id", "left_anti").select(*PRACTITIONER_COLUMNS)


def _visit_totals(encounter: DataFrame) -> DataFrame:
    per_patient = encounter.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return per_patient.agg(F.sum("visits").alias("total"), F.count(F.lit(1)).alias("patients"))


def avg_encounters(encounter: DataFrame, exact: bool = False) -> DataFrame:
    """Mean visits per patient who has any.

    By default the mean is truncated to a whole number, as an average of an
    integer count is in the original exercise; ``exact=True`` gives the value
    rounded half away from zero to two decimals, as its statement intends.
    One row, NULL on empty input.
    """
    t = _visit_totals(encounter)
    if exact:
        value = (rounded_ratio_units("total", "patients", 2).cast("double") / F.lit(100.0)).alias(
            "average_num_encounter")
    else:
        value = F.when(F.col("patients") > 0, idiv("total", "patients")).cast("long").alias(
            "average_num_encounter")
    return t.select(value)


def prescribed_without_encounter(patient: DataFrame, medication_request: DataFrame, encounter: DataFrame,
                                 per_patient: bool = False) -> DataFrame:
    """Patients with a prescription and no visit.

    One row per such prescription, with the prescription's columns prefixed
    ``rx_``; ``per_patient=True`` gives one row per patient instead.
    """
    visited = encounter.select("patient_id").distinct()
    if per_patient:
        prescribed = medication_request.select(F.col("patient_id").alias("id")).distinct()
        return (
            patient.join(prescribed, "id", "left_semi")
            .join(visited.withColumnRenamed("patient_id", "id"), "id", "left_anti")
            .select(*PATIENT_COLUMNS)
        )
    orphan_rx = medication_request.join(visited, "patient_id", "left_anti")
    rx = orphan_rx.select(*[F.col(c).alias(f"rx_{c}") for c in REQUEST_COLUMNS])
    joined = patient.join(rx, patient["id"] == rx["rx_patient_id"], "inner")
    return joined.select(*PATIENT_COLUMNS, *[f"rx_{c}" for c in REQUEST_COLUMNS])


def _first_visits(encounter: DataFrame) -> DataFrame:
    dated = encounter.where(F.col("encounter_date").isNotNull())
    return dated.groupBy("patient_id").agg(F.min("encounter_date").alias("first_at"))


def _retained(encounter: DataFrame, firsts: DataFrame, months: int) -> DataFrame:
    """Patients with another visit strictly after the first and at most ``months`` later.

    The visits are the large, possibly skewed side of a many-to-one join with
    one row per patient, which adaptive execution splits when one patient is
    hot; the filter runs in the same stage and the per-patient flag is
    aggregated map-side before the shuffle.
    """
    bound = F.timestamp_add("MONTH", F.lit(months), F.col("first_at"))
    follow = (
        encounter.where(F.col("encounter_date").isNotNull())
        .select("patient_id", "encounter_date")
        .join(firsts, "patient_id", "inner")
        .where((F.col("encounter_date") > F.col("first_at")) & (F.col("encounter_date") <= bound))
    )
    return follow.groupBy("patient_id").agg(F.lit(True).alias("retained"))


def cohort_retention(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Per month of first visit, patients with another visit within ``months`` after it.

    The window starts at the first visit's timestamp, excludes it and includes
    its end, which keeps the time of day and clamps to the month's last day.
    Months where nobody returned are absent.
    """
    firsts = _first_visits(encounter)
    kept = _retained(encounter, firsts, months)
    return (
        firsts.join(kept, "patient_id", "left_semi")
        .groupBy(month_text("first_at").alias("first_encounter_date_month"))
        .agg(F.count(F.lit(1)).alias("continuous_visitor_patients"))
    )


def cohort_retention_rate(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Per month of first visit: cohort size, retained patients and retention percentage."""
    firsts = _first_visits(encounter)
    kept = _retained(encounter, firsts, months)
    per_month = (
        firsts.join(kept, "patient_id", "left")
        .groupBy(month_text("first_at").alias("first_encounter_date_month"))
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.count("retained").alias("retained"))
    )
    return per_month.select(
        "first_encounter_date_month",
        "cohort_size",
        "retained",
        rounded_ratio(F.col("retained") * 100, "cohort_size", 1, 5).alias("retention_pct"),
    )


def patient_activity_summary(patient: DataFrame, encounter: DataFrame, observation: DataFrame,
                             medication_request: DataFrame) -> DataFrame:
    """Per patient: visits, distinct readings, distinct prescriptions, first and last visit.

    Each fact is aggregated to one row per patient first (map-side combined),
    then joined to the patient list, so no join fans out.
    """
    people = patient.select(F.col("id").alias("patient_id")).distinct()
    visits = encounter.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("encounter_date").alias("first_encounter_at"),
        F.max("encounter_date").alias("last_encounter_at"),
    )
    readings = observation.groupBy("patient_id").agg(F.count_distinct("id").alias("observation_count"))
    scripts = medication_request.groupBy("patient_id").agg(F.count_distinct("id").alias("prescription_count"))
    out = people.join(visits, "patient_id", "left").join(readings, "patient_id", "left").join(
        scripts, "patient_id", "left")
    return out.select(
        "patient_id",
        F.coalesce("encounter_count", F.lit(0)).cast("long").alias("encounter_count"),
        F.coalesce("observation_count", F.lit(0)).cast("long").alias("observation_count"),
        F.coalesce("prescription_count", F.lit(0)).cast("long").alias("prescription_count"),
        "first_encounter_at",
        "last_encounter_at",
    )


def practitioner_workload(practitioner: DataFrame, encounter: DataFrame, medication_request: DataFrame) -> DataFrame:
    """Per practitioner: visits held, distinct patients seen and distinct prescriptions written."""
    people = practitioner.select(F.col("id").alias("practitioner_id")).distinct()
    visits = encounter.where(F.col("practitioner_id").isNotNull()).groupBy("practitioner_id").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.count_distinct("patient_id").alias("distinct_patients"))
    scripts = medication_request.where(F.col("practitioner_id").isNotNull()).groupBy("practitioner_id").agg(
        F.count_distinct("id").alias("prescription_count"))
    out = people.join(visits, "practitioner_id", "left").join(scripts, "practitioner_id", "left")
    return out.select(
        "practitioner_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("encounter_count", "distinct_patients", "prescription_count")],
    )


def monthly_encounter_volume(encounter: DataFrame) -> DataFrame:
    """Visits and distinct patients per calendar month and normalised status."""
    dated = encounter.where(F.col("encounter_date").isNotNull()).select(
        month_text("encounter_date").alias("month"), norm_text("status").alias("status"), "patient_id")
    return dated.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"))


def dedupe_requests(medication_request: DataFrame) -> DataFrame:
    """One row per prescription id: the copy with the latest ``created_at``, then the greatest name."""
    return latest_by(medication_request, ["id"], ["created_at", "medication_name"],
                     ["patient_id", "practitioner_id", "status", "dosage"])


def medication_usage(medication_request: DataFrame) -> DataFrame:
    """Per medication (name trimmed and lower-cased): prescriptions, patients, prescribers, active ones."""
    rx = dedupe_requests(medication_request).select(
        norm_text("medication_name").alias("medication_name"), "id", "patient_id", "practitioner_id",
        (norm_text("status") == F.lit("active")).alias("is_active"))
    return rx.groupBy("medication_name").agg(
        F.count(F.lit(1)).alias("prescriptions"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("practitioner_id").alias("prescribers"),
        F.count_if("is_active").alias("active"),
    )


def return_visits_within_30_days(encounter: DataFrame, days: int = 30) -> DataFrame:
    """Visits followed by another visit of the same patient within ``days`` days (inclusive)."""
    visits = encounter.select("id", "patient_id", "encounter_date")
    found = next_within(visits, "patient_id", "encounter_date", days * 86_400, out="next_encounter_date")
    return found.select("id", "patient_id", "encounter_date", "next_encounter_date")
