"""Declared tables: column types, defaults, widths and integrity rules.

One ``TableSpec`` per stored table drives the typed scan (column order and
types), the defaults for omitted columns, and every data-quality rule (required
columns, keys, references, allowed values, row predicates and text widths).
Types follow the stored files: surrogate keys are 64-bit, date keys are
``YYYYMMDD`` integers and timestamps are zone-less.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Allowed values of the coded columns.
PERSON_STATUSES = ("active", "inactive", "suspended")
CADENCES = ("once", "daily", "weekly", "monthly")
PRIORITIES = ("low", "normal", "high", "critical")

# The fixed occurrence statuses: key, code, label, category, terminal flag, sort order.
STATUSES = (
    (1, "not_started", "Not Started", "active", False, 1),
    (2, "in_progress", "In Progress", "active", False, 2),
    (3, "completed", "Completed", "terminal", True, 3),
)
STATUS_KEYS = tuple(s[0] for s in STATUSES)
COMPLETED = 3

NOW = "now"  # marker default: the load or audit time


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None
    uuid: bool = False
    default: object = None
    comment: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # a table name, or "status" / "date" for the fixed status set and calendar
    parent_column: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    predicates: dict[str, str] = field(default_factory=dict)  # rule name -> SQL predicate
    comment: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0].name

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.dtype, True, {"comment": c.comment} if c.comment else {})
            for c in self.columns
        ])

    @property
    def uuid_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.uuid]


S, L, I, SH, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.ShortType(), T.BooleanType(),
                         T.DateType(), T.TimestampNTZType())

PATIENT = TableSpec(
    "patient",
    (
        Col("id", S, True, uuid=True, default="uuid"),
        Col("identifier", S, True, 255, comment="Medical record number"),
        Col("name", S, True, 255),
        Col("gender", S, False, 10),
        Col("birth_date", D),
        Col("address", S),
        Col("telecom", S, False, 255, comment="Phone number or e-mail address"),
        Col("active", B, default=True),
        Col("created_at", TS, default=NOW),
    ),
    unique=(("id",), ("identifier",)),
    comment="One row per patient",
)

PRACTITIONER = TableSpec(
    "practitioner",
    (
        Col("id", S, True, uuid=True, default="uuid"),
        Col("identifier", S, True, 255),
        Col("name", S, True, 255),
        Col("specialty", S, False, 255),
        Col("telecom", S, False, 255),
        Col("active", B, default=True),
        Col("created_at", TS, default=NOW),
    ),
    unique=(("id",), ("identifier",)),
    comment="One row per clinician",
)

ENCOUNTER = TableSpec(
    "encounter",
    (
        Col("id", S, True, uuid=True, default="uuid"),
        Col("patient_id", S, True, uuid=True),
        Col("practitioner_id", S, uuid=True),
        Col("status", S, True, 50),
        Col("encounter_date", TS, default=NOW),
        Col("reason", S),
        Col("created_at", TS, default=NOW),
    ),
    unique=(("id",),),
    foreign_keys=(ForeignKey("patient_id", "patient"), ForeignKey("practitioner_id", "practitioner")),
    comment="One row per visit",
)

OBSERVATION = TableSpec(
    "observation",
    (
        Col("id", S, True, uuid=True, default="uuid"),
        Col("patient_id", S, True, uuid=True),
        Col("encounter_id", S, uuid=True),
        Col("type", S, True, 255),
        Col("value", S, True, 255),
        Col("unit", S, False, 50),
        Col("recorded_at", TS, default=NOW),
    ),
    unique=(("id",),),
    foreign_keys=(ForeignKey("patient_id", "patient"), ForeignKey("encounter_id", "encounter")),
    comment="One row per reading",
)

MEDICATION_REQUEST = TableSpec(
    "medication_request",
    (
        Col("id", S, True, uuid=True, default="uuid"),
        Col("patient_id", S, True, uuid=True),
        Col("practitioner_id", S, True, uuid=True),
        Col("medication_name", S, True, 255),
        Col("dosage", S, False, 255),
        Col("status", S, True, 50),
        Col("created_at", TS, default=NOW),
    ),
    unique=(("id",),),
    foreign_keys=(ForeignKey("patient_id", "patient"), ForeignKey("practitioner_id", "practitioner")),
    comment="One row per prescription",
)

_AUDIT = (
    Col("created_on", TS, True, default=NOW, comment="When the row was inserted"),
    Col("updated_on", TS, True, default=NOW, comment="When the row last changed"),
)

DIM_PERSON = TableSpec(
    "dim_person",
    (
        Col("person_key", L, True, comment="Surrogate key of one version of a person"),
        Col("person_id", S, True, 64, comment="Business key of the person"),
        Col("first_name", S, True, 100),
        Col("last_name", S, True, 100),
        Col("email", S, False, 150),
        Col("department", S, False, 100),
        Col("role_title", S, False, 100),
        Col("person_status", S, True, 20, default="active"),
        Col("effective_date", D, True, comment="First day this version is valid"),
        Col("expiry_date", D, True, default="9999-12-31", comment="Last day this version is valid"),
        Col("is_current", B, True, default=True, comment="Whether this is the version in force"),
    ) + _AUDIT,
    unique=(("person_key",), ("person_id", "effective_date")),
    domains={"person_status": PERSON_STATUSES},
    comment="People who own task occurrences, one row per version of their attributes (type 2 history)",
)

DIM_TASK_DEFINITION = TableSpec(
    "dim_task_definition",
    (
        Col("task_definition_key", L, True, comment="Surrogate key of the task"),
        Col("task_code", S, True, 100, comment="Business key of the task"),
        Col("task_title", S, True, 255),
        Col("task_description", S),
        Col("cadence", S, True, 20, comment="How often the task recurs"),
        Col("max_occurrences", I, True, comment="How many times the task is scheduled"),
        Col("priority", S, True, 20, default="normal"),
        Col("is_active", B, True, default=True),
    ) + _AUDIT,
    unique=(("task_definition_key",), ("task_code",)),
    domains={"cadence": CADENCES, "priority": PRIORITIES},
    predicates={"max_occurrences_positive": "max_occurrences > 0"},
    comment="Recurring task templates, overwritten in place (type 1)",
)

FACT_TASK_OCCURRENCE = TableSpec(
    "fact_task_occurrence",
    (
        Col("occurrence_key", L, True),
        Col("task_definition_key", L, True),
        Col("assignee_person_key", L),
        Col("status_key", L, True, comment="Present status of this occurrence"),
        Col("assigned_date_key", I),
        Col("due_date_key", I),
        Col("completed_date_key", I),
        Col("occurrence_id", S, True, 100, comment="Task code, -OCC-, and the index"),
        Col("occurrence_index", SH, True, comment="Position of the occurrence, from 1"),
        Col("days_to_complete", I, comment="Completed date minus due date, 0 when early"),
        Col("days_from_assignment", I, comment="Completed date minus assignment date"),
        Col("is_overdue", B, True, default=False),
    ) + _AUDIT,
    unique=(("occurrence_key",), ("occurrence_id",)),
    foreign_keys=(
        ForeignKey("task_definition_key", "dim_task_definition"),
        ForeignKey("assignee_person_key", "dim_person"),
        ForeignKey("status_key", "status"),
        ForeignKey("assigned_date_key", "date"),
        ForeignKey("due_date_key", "date"),
        ForeignKey("completed_date_key", "date"),
    ),
    predicates={
        "occurrence_index_min": "occurrence_index >= 1",
        "days_to_complete_min": "days_to_complete >= 0",
        "days_from_assignment_min": "days_from_assignment >= 0",
    },
    comment="One row per scheduled run of a task",
)

FACT_STATUS_CHANGE = TableSpec(
    "fact_status_change",
    (
        Col("change_key", L, True),
        Col("occurrence_key", L, True),
        Col("task_definition_key", L, True),
        Col("changed_by_person_key", L),
        Col("from_status_key", L, comment="Status before the change; NULL on the first row"),
        Col("to_status_key", L, True),
        Col("change_date_key", I),
        Col("changed_at", TS, True, default=NOW),
        Col("change_reason", S),
    ) + _AUDIT,
    unique=(("change_key",),),
    foreign_keys=(
        ForeignKey("occurrence_key", "fact_task_occurrence"),
        ForeignKey("task_definition_key", "dim_task_definition"),
        ForeignKey("changed_by_person_key", "dim_person"),
        ForeignKey("from_status_key", "status"),
        ForeignKey("to_status_key", "status"),
        ForeignKey("change_date_key", "date"),
    ),
    predicates={"status_differs": "from_status_key IS NULL OR from_status_key <> to_status_key"},
    comment="Append-only log of status transitions of occurrences",
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Col("date_key", I, True, comment="The day as YYYYMMDD"),
        Col("full_date", D, True),
        Col("day_of_week", SH, True, comment="1 is Sunday, 7 is Saturday"),
        Col("day_name", S, True, 10),
        Col("day_of_month", SH, True),
        Col("day_of_year", SH, True),
        Col("week_of_year", SH, True, comment="Weeks start on Sunday; week 1 holds January 1"),
        Col("month_number", SH, True),
        Col("month_name", S, True, 10),
        Col("quarter", SH, True),
        Col("year", SH, True),
        Col("is_weekend", B, True),
        Col("is_holiday", B, True, default=False),
        Col("fiscal_year", SH),
        Col("fiscal_quarter", SH),
    ) + _AUDIT,
    unique=(("date_key",), ("full_date",)),
    predicates={"quarter_range": "quarter BETWEEN 1 AND 4"},
    comment="One row per calendar day",
)

DIM_OCCURRENCE_STATUS = TableSpec(
    "dim_occurrence_status",
    (
        Col("status_key", L, True),
        Col("status_code", S, True, 50),
        Col("status_label", S, True, 100),
        Col("status_category", S, True, 50),
        Col("is_terminal", B, True, default=False, comment="Whether an occurrence stays in this status"),
        Col("sort_order", SH, True),
        Col("is_active", B, True, default=False),
    ) + _AUDIT,
    unique=(("status_key",), ("status_code",)),
    domains={"status_code": tuple(s[1] for s in STATUSES), "status_category": ("active", "terminal")},
    comment="The statuses that an occurrence can have",
)

PERSON_CHANGE = TableSpec(
    "person_change",
    (
        Col("person_id", S, True),
        Col("effective_date", D, True),
        Col("first_name", S, True),
        Col("last_name", S, True),
        Col("email", S),
        Col("department", S),
        Col("role_title", S),
        Col("person_status", S, True),
    ),
    comment="Feed of person attribute changes",
)

TASK_CHANGE = TableSpec(
    "task_change",
    (
        Col("task_code", S, True),
        Col("task_title", S, True),
        Col("task_description", S),
        Col("cadence", S, True),
        Col("max_occurrences", I, True),
        Col("priority", S),
        Col("is_active", B),
        Col("start_date", D),
        Col("changed_at", TS, True),
    ),
    comment="Feed of new and changed task definitions",
)

STATUS_EVENT = TableSpec(
    "status_event",
    (
        Col("event_id", L, True),
        Col("occurrence_id", S, True),
        Col("status_code", S, True),
        Col("changed_at", TS, True),
        Col("person_id", S),
        Col("change_reason", S),
    ),
    comment="Feed of raw status events for occurrences",
)

CLINICAL_TABLES = (PATIENT, PRACTITIONER, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST)
STAR_TABLES = (DIM_PERSON, DIM_TASK_DEFINITION, FACT_TASK_OCCURRENCE, FACT_STATUS_CHANGE)
FEED_TABLES = (PERSON_CHANGE, TASK_CHANGE, STATUS_EVENT)
STORED_TABLES = CLINICAL_TABLES + STAR_TABLES
DERIVED_TABLES = (DIM_DATE, DIM_OCCURRENCE_STATUS)

SPECS: dict[str, TableSpec] = {t.name: t for t in STORED_TABLES + FEED_TABLES + DERIVED_TABLES}


def spec(name: str) -> TableSpec:
    return SPECS[name]


def describe_model(spark):
    """Table and column descriptions of the declared model, one row per described item."""
    rows = []
    for t in SPECS.values():
        if t.comment:
            rows.append((t.name, None, t.comment))
        rows += [(t.name, c.name, c.comment) for c in t.columns if c.comment]
    return spark.createDataFrame(rows, "table_name string, column_name string, description string")
