"""carestar: clinical-record analytics and a recurring-task star schema on Spark.

Every operator is a DataFrame transformation built from Spark's own operators,
so Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join and aggregation strategies.  The package is organised as:

* ``sources``   - table specs, typed scans, validated loads and table generators
* ``functions`` - reusable column expressions (dates, ids, rounding, parsing)
* ``operators`` - reusable skew-safe building blocks (latest row per key, dense
  surrogate keys, connected components, sessions, heavy hitters)
* ``plans``     - the analytics, reporting, maintenance and quality jobs
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
