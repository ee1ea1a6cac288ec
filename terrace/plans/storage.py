"""Storage and SQL jobs: round trips, sinks, row counts by path and SQL transforms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans.history import busiest_batch
from terrace.plans.loads import representative_batches
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_parquet, read_table, register_views, table_path

STORED_TABLES = ["school", "student", "enrollment", "student_change", "school_change", "audit_event", "dq_rule",
                 "landing_file"]

# Formats for text sinks that must keep microsecond timestamps when read back.
TEXT_SINK_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def source_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet", options: dict | None = None,
                schema: str | None = None) -> DataFrame:
    """Read any format with options (and an explicit schema when given) and name it a view."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    df.createOrReplaceTempView(name)
    return df


def round_trip(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Snappy Parquet over ``path`` (staged, so ``df`` may read ``path``) and read it back."""
    rows = overwrite_parquet(spark, df, path)
    return spark.read.parquet(path), rows


def parquet_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The enrollment extracts written as compressed Parquet and read back unchanged."""
    back, _ = round_trip(spark, read_table(spark, base, "enrollment"), f"{scratch_path(spark, 'round_trip')}/enrollment")
    return back


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every stored table, queried by path with SQL (no views needed)."""
    parts = [f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM parquet.`{table_path(base, name)}`"
             for name in STORED_TABLES]
    return spark.sql(" UNION ALL ".join(parts))


def append_batches(spark: SparkSession, enrollment: DataFrame, batches: list[str], path: str, fmt: str = "parquet") -> DataFrame:
    """Append each listed batch to ``path`` in ``fmt``; read the folder back with the schema."""
    options = TEXT_SINK_OPTIONS if fmt in ("json", "csv") else {}
    if fmt == "csv":
        # Spark's CSV writer trims values unless told not to; stored text must stay exact.
        options = {**options, "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "multiLine": "true", "escape": '"'}
    for b in batches:
        enrollment.where(F.col("batch_id") == b).write.mode("append").format(fmt).options(**options).save(path)
    return spark.read.format(fmt).schema(enrollment.schema).options(**options).load(path)


def table_sink_append(spark: SparkSession, base: str, fmt: str = "parquet", batches: list[str] | None = None) -> DataFrame:
    """Enrollment batches appended to a folder in ``fmt`` ('parquet' or 'json') and read back."""
    enrollment = read_table(spark, base, "enrollment")
    batches = batches or representative_batches(enrollment)
    return append_batches(spark, enrollment, batches, f"{scratch_path(spark, 'sink')}/enrollment_{fmt}", fmt)


# A caller's transform as one SQL script: statements run in order, views feed later ones.
DEFAULT_SCRIPT = """
BEGIN
  -- active enrollments of the current extract rows; a ';' inside a literal is harmless
  CREATE OR REPLACE TEMPORARY VIEW active_rows AS
    SELECT e.school_id, e.school_year, e.student_usi
    FROM enrollment e
    WHERE lower(trim(e.enrollment_status)) = 'active' AND e.batch_id <> 'none;--';
  CREATE OR REPLACE TEMPORARY VIEW active_by_school AS
    SELECT s.school_id, s.name_of_institution, s.school_type, a.school_year,
           COUNT(*) AS active_rows, COUNT(DISTINCT a.student_usi) AS active_students
    FROM active_rows a JOIN school s ON s.school_id = a.school_id
    GROUP BY s.school_id, s.name_of_institution, s.school_type, a.school_year;
END
"""


def run_sql_script(spark: SparkSession, script: str, output_view: str, args: dict | None = None,
                   output_path: str | None = None) -> DataFrame:
    """Run a multi-statement Spark SQL script and return (and optionally write) one view.

    Spark parses the script itself, so comments and ';' inside literals are safe and
    parameters are bound with ``args``. With ``output_path`` the view is written once as
    Parquet (staged) and the stored table is returned.
    """
    spark.sql(script, args=args or {})
    out = spark.table(output_view)
    if output_path is None:
        return out
    overwrite_parquet(spark, out, output_path)
    return spark.read.parquet(output_path)


def sql_script_transform(spark: SparkSession, base: str, script: str = DEFAULT_SCRIPT,
                         output_view: str = "active_by_school") -> DataFrame:
    """A multi-statement SQL script over the enrollment, school and student views, written out."""
    register_views(spark, base, ["enrollment", "school", "student"])
    return run_sql_script(spark, script, output_view, output_path=f"{scratch_path(spark, 'sql_script')}/{output_view}")


# One SQL text reused with bound parameters: the table name is bound as an identifier and
# the values as data, so quotes or ';' in a value never change the statement.
PARAMETERIZED_FILTER = "SELECT * FROM IDENTIFIER(:tbl) WHERE batch_id = :batch AND extracted_at >= :since"


def parameterized_filter(spark: SparkSession, tbl: str, batch: str, since: dt.datetime) -> DataFrame:
    """Rows of view ``tbl`` of one batch extracted at or after ``since``."""
    return spark.sql(PARAMETERIZED_FILTER, args={"tbl": tbl, "batch": batch, "since": since})


def sql_parameterized_filter(spark: SparkSession, base: str, batch: str | None = None,
                             since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """The parameterized filter bound to the enrollment table (busiest batch by default)."""
    enrollment = read_table(spark, base, "enrollment")
    enrollment.createOrReplaceTempView("enrollment")
    return parameterized_filter(spark, "enrollment", batch or busiest_batch(enrollment), since)


PARQUET_ROUND_TRIP_SQL = "SELECT * FROM enrollment"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}" for t in STORED_TABLES)

SQL_PARAMETERIZED_FILTER_SQL = """
SELECT * FROM enrollment
WHERE batch_id = (SELECT batch_id FROM enrollment GROUP BY batch_id ORDER BY COUNT(*) DESC, batch_id DESC LIMIT 1)
  AND extracted_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

_LOAD_LIST_SQL = """
WITH c AS (SELECT batch_id, COUNT(*) AS n FROM enrollment GROUP BY batch_id),
top AS (SELECT batch_id, ROW_NUMBER() OVER (ORDER BY n DESC, batch_id DESC) AS r FROM c),
l AS (SELECT batch_id FROM top WHERE r = 1 UNION ALL SELECT batch_id FROM top WHERE r = 2 UNION ALL
      SELECT batch_id FROM top WHERE r = 1)
"""

TABLE_SINK_APPEND_SQL = _LOAD_LIST_SQL + "SELECT e.* FROM l JOIN enrollment e ON e.batch_id = l.batch_id"

BATCH_LOAD_ONCE_SQL = _LOAD_LIST_SQL.replace("UNION ALL\n      SELECT batch_id FROM top WHERE r = 1", "") + \
    "SELECT e.*, e.batch_id AS load_batch FROM l JOIN enrollment e ON e.batch_id = l.batch_id"

SQL_SCRIPT_TRANSFORM_SQL = """
SELECT s.school_id, s.name_of_institution, s.school_type, e.school_year, COUNT(*) AS active_rows,
       COUNT(DISTINCT e.student_usi) AS active_students
FROM enrollment e JOIN school s ON s.school_id = e.school_id
WHERE lower(trim(e.enrollment_status)) = 'active'
GROUP BY s.school_id, s.name_of_institution, s.school_type, e.school_year
"""
