"""Typed scans of the stored tables.

``read_table`` reads one table's Parquet files with its declared schema, so no
schema is inferred and Catalyst can prune columns and push filters into the
scan.  ``conform`` brings any DataFrame to a table's declared column order and
types and lower-cases its UUID columns, which is how ids are compared
everywhere in the package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.schema import FEED_TABLES, SPECS, STORED_TABLES, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as stored, read with its declared schema."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(data_dir, name))


def conform(df: DataFrame, table: TableSpec | str, lower_uuids: bool = True) -> DataFrame:
    """Declared column order and types; UUID columns lower-cased.

    Columns the frame lacks must be filled first (see ``apply_defaults``).
    """
    t = SPECS[table] if isinstance(table, str) else table
    cols = []
    for c in t.columns:
        e = F.col(c.name).cast(c.dtype)
        if lower_uuids and c.uuid:
            e = F.lower(e)
        cols.append(e.alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table read with its declared schema and lower-cased UUIDs."""
    return conform(read_raw(spark, data_dir, name), name)


def typed_scan(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Every stored table (or those named), read and conformed."""
    names = names or [t.name for t in STORED_TABLES + FEED_TABLES]
    return {n: read_table(spark, data_dir, n) for n in names}


def typed_scan_report(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Rows and columns per typed table: one full scan of each, summed on executors."""
    tables = typed_scan(spark, data_dir, names)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("long").alias("column_count"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
