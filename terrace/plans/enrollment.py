"""Enrollment extract jobs: de-duplication, current state, validation and school reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import normalized
from terrace.operators.history import latest_per_key, latest_with_versions
from terrace.plans.history import enrollment_history_from
from terrace.session import scratch_path
from terrace.sources.tables import read_table, write_counted

ENROLLMENT_COLUMNS = ["enrollment_id", "student_usi", "school_id", "entry_date", "exit_withdraw_date",
                      "entry_grade_level", "exit_withdraw_type", "enrollment_status", "school_year", "batch_id",
                      "extracted_at", "last_modified"]

# Validation reasons, in the order they are reported.
REASONS = ["null_student", "unknown_student", "unknown_school", "null_status", "exit_before_entry"]


def enrollment_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct extract row (all twelve columns, NULL equal to NULL)."""
    return read_table(spark, base, "enrollment").distinct()


def current_enrollments(enrollment: DataFrame) -> DataFrame:
    """Latest version of each enrollment and the number of its distinct rows."""
    return latest_with_versions(enrollment, ["enrollment_id"], ["last_modified", "extracted_at"])


# Columns the school reports read from the current state; the rest are pruned at the scan.
REPORT_COLUMNS = ["student_usi", "school_id", "school_year", "enrollment_status"]


def current_for_reports(enrollment: DataFrame) -> DataFrame:
    """Latest version per enrollment restricted to the report columns (no version count).

    Only the needed columns are read and carried through the per-key maximum, and no
    distinct pass over whole rows is made; ties between different rows, which the reports
    leave open, are broken by the report columns.
    """
    cols = enrollment.select("enrollment_id", "last_modified", "extracted_at", *REPORT_COLUMNS)
    return latest_per_key(cols, ["enrollment_id"], ["last_modified", "extracted_at"])


def enrollment_current_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of each enrollment, ranked by last_modified then extracted_at."""
    return current_enrollments(read_table(spark, base, "enrollment"))


def validate_enrollments(enrollment: DataFrame, student: DataFrame, school: DataFrame) -> DataFrame:
    """Every extract row with ``reasons``: the failed checks joined by ',' (NULL when clean).

    Parent existence is tested with left joins against the distinct parent keys, so each
    extract row is kept exactly once whatever its multiplicity. The school list is small and
    is broadcast by Spark's size check; the student keys grow and are shuffle-joined.
    """
    students = student.select("student_usi").distinct().withColumn("_known_student", F.lit(True))
    schools = school.select("school_id").distinct().withColumn("_known_school", F.lit(True))
    joined = (enrollment.join(students, "student_usi", "left").join(schools, "school_id", "left"))
    checks = {
        "null_student": F.col("student_usi").isNull(),
        "unknown_student": F.col("student_usi").isNotNull() & F.col("_known_student").isNull(),
        "unknown_school": F.col("school_id").isNotNull() & F.col("_known_school").isNull(),
        "null_status": F.col("enrollment_status").isNull(),
        "exit_before_entry": F.coalesce(F.col("exit_withdraw_date") < F.col("entry_date"), F.lit(False)),
    }
    reasons = F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in REASONS])
    return joined.select(*ENROLLMENT_COLUMNS, F.nullif(reasons, F.lit("")).alias("reasons"))


def enrollment_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Extract rows that fail validation, each with all its reasons."""
    folder = scratch_path(spark, "validation")
    publish_validation(read_table(spark, base, "enrollment"), read_table(spark, base, "student"),
                       read_table(spark, base, "school"), f"{folder}/validated", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def publish_validation(enrollment: DataFrame, student: DataFrame, school: DataFrame, validated_path: str,
                       quarantine_path: str) -> tuple[int, int]:
    """Write clean extract rows as the validated table and failing rows, with reasons, to quarantine.

    The checks run once: the checked rows are frozen in the checkpoint folder and both tables
    are written from them. Returns (clean rows, quarantined rows).
    """
    checked = validate_enrollments(enrollment, student, school).checkpoint(eager=True)
    clean = write_counted(checked.where(F.col("reasons").isNull()).drop("reasons"), validated_path)
    failed = write_counted(checked.where(F.col("reasons").isNotNull()), quarantine_path)
    return clean, failed


def school_report_from(current: DataFrame, school: DataFrame) -> DataFrame:
    """Per school and year: enrollments, distinct students, active and withdrawn enrollments.

    The distinct count is planned by Spark as an aggregate on (school, year, student) before
    the per-school one, so the school holding a tenth of all rows is split across tasks.
    """
    status = normalized("enrollment_status")
    agg = current.groupBy("school_id", "school_year").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("student_usi").alias("enrolled_students"),
        F.count_if(status == "active").alias("active"),
        F.count_if(status.isin("withdrawn", "transferred")).alias("withdrawn"))
    names = school.select("school_id", "name_of_institution")
    return (agg.join(names, "school_id", "left")
            .select("school_id", "school_year", "name_of_institution", "enrollments", "enrolled_students", "active",
                    "withdrawn"))


def school_enrollment_report(spark: SparkSession, base: str) -> DataFrame:
    """Per school and year counts from the current enrollment state."""
    current = current_for_reports(read_table(spark, base, "enrollment"))
    return school_report_from(current, read_table(spark, base, "school"))


def mobility_from(current: DataFrame) -> DataFrame:
    """Per school year: students, students at two or more schools, and their share."""
    per_student = (current.where(F.col("student_usi").isNotNull())
                   .groupBy("school_year", "student_usi")
                   .agg(F.count_distinct("school_id").alias("_schools")))
    return (per_student.groupBy("school_year")
            .agg(F.count(F.lit(1)).alias("students"), F.count_if(F.col("_schools") >= 2).alias("mobile_students"))
            .withColumn("mobility_rate", F.col("mobile_students") / F.col("students")))


def student_mobility_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per school year, the students enrolled at two or more schools."""
    return mobility_from(current_for_reports(read_table(spark, base, "enrollment")))


def status_transitions_from(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions of the same enrollment.

    Consecutive versions are paired by an equi-join on (enrollment, end = next start), which
    spreads a long history over tasks instead of ordering it in one window. Statuses are
    compared without surrounding spaces and ignoring case; NULL is a status of its own.
    """
    prev = history.select("enrollment_id", F.col("end_ts").alias("_at"), normalized("enrollment_status").alias("from_status"))
    nxt = history.select("enrollment_id", F.col("start_ts").alias("_at"), normalized("enrollment_status").alias("to_status"))
    pairs = prev.where(F.col("_at").isNotNull()).join(nxt, ["enrollment_id", "_at"])
    changed = pairs.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("enrollment_id").alias("enrollments"))


def enrollment_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How enrollments move between statuses over their recorded history."""
    return status_transitions_from(enrollment_history_from(read_table(spark, base, "enrollment")))


def roster_as_of(enrollment: DataFrame, school: DataFrame, when) -> DataFrame:
    """Per school, distinct students enrolled on ``when`` by their current enrollment dates.

    A student is enrolled when the current version's entry date is on or before ``when`` and
    the exit date is missing or after it.
    """
    cols = enrollment.select("enrollment_id", "last_modified", "extracted_at", "student_usi", "school_id", "entry_date",
                             "exit_withdraw_date")
    current = latest_per_key(cols, ["enrollment_id"], ["last_modified", "extracted_at"])
    d = F.lit(when).cast("date")
    on_day = current.where((F.col("entry_date") <= d) & (F.col("exit_withdraw_date").isNull() | (F.col("exit_withdraw_date") > d))
                           & F.col("student_usi").isNotNull())
    counts = on_day.groupBy("school_id").agg(F.count_distinct("student_usi").alias("enrolled_students"))
    return (counts.join(school.select("school_id", "name_of_institution"), "school_id", "left")
            .select("school_id", "name_of_institution", d.alias("as_of_date"), "enrolled_students"))


def school_roster_as_of(spark: SparkSession, base: str, when=None) -> DataFrame:
    """Students enrolled at each school on a date (2022-01-01 by default)."""
    return roster_as_of(read_table(spark, base, "enrollment"), read_table(spark, base, "school"),
                        when or dt.date(2022, 1, 1))


_CURRENT_CTE = """
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC,
          extracted_at DESC, student_usi DESC NULLS LAST, school_id DESC NULLS LAST, entry_date DESC NULLS LAST,
          exit_withdraw_date DESC NULLS LAST, entry_grade_level DESC NULLS LAST, exit_withdraw_type DESC NULLS LAST,
          enrollment_status DESC NULLS LAST, school_year DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM enrollment)) WHERE rn = 1)
"""

_REPORT_CTE = """
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC,
          extracted_at DESC, student_usi DESC NULLS LAST, school_id DESC NULLS LAST, school_year DESC NULLS LAST,
          enrollment_status DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1)
"""

ENROLLMENT_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM enrollment"

ENROLLMENT_CURRENT_STATE_SQL = "WITH " + _CURRENT_CTE + """,
v AS (SELECT enrollment_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM enrollment) GROUP BY enrollment_id)
SELECT cur.*, CAST(v.versions AS BIGINT) AS versions FROM cur JOIN v USING (enrollment_id)
"""

ENROLLMENT_VALIDATION_QUARANTINE_SQL = """
WITH r AS (
  SELECT e.*, concat_ws(',',
    CASE WHEN e.student_usi IS NULL THEN 'null_student' END,
    CASE WHEN e.student_usi IS NOT NULL AND e.student_usi NOT IN (SELECT student_usi FROM student) THEN 'unknown_student' END,
    CASE WHEN e.school_id IS NOT NULL AND e.school_id NOT IN (SELECT school_id FROM school) THEN 'unknown_school' END,
    CASE WHEN e.enrollment_status IS NULL THEN 'null_status' END,
    CASE WHEN e.exit_withdraw_date < e.entry_date THEN 'exit_before_entry' END) AS reasons
  FROM enrollment e)
SELECT * FROM r WHERE reasons <> ''
"""

SCHOOL_ENROLLMENT_REPORT_SQL = "WITH " + _REPORT_CTE + """
SELECT c.school_id, c.school_year, s.name_of_institution, CAST(COUNT(*) AS BIGINT) AS enrollments,
       CAST(COUNT(DISTINCT c.student_usi) AS BIGINT) AS enrolled_students,
       CAST(COUNT(*) FILTER (WHERE lower(trim(c.enrollment_status)) = 'active') AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE lower(trim(c.enrollment_status)) IN ('withdrawn', 'transferred')) AS BIGINT) AS withdrawn
FROM cur c LEFT JOIN school s ON s.school_id = c.school_id
GROUP BY c.school_id, c.school_year, s.name_of_institution
"""

STUDENT_MOBILITY_BY_YEAR_SQL = "WITH " + _REPORT_CTE + """,
p AS (SELECT school_year, student_usi, COUNT(DISTINCT school_id) AS n FROM cur WHERE student_usi IS NOT NULL
      GROUP BY school_year, student_usi)
SELECT school_year, CAST(COUNT(*) AS BIGINT) AS students, CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS mobile_students,
       (COUNT(*) FILTER (WHERE n >= 2)) / COUNT(*) AS mobility_rate
FROM p GROUP BY school_year
"""

ENROLLMENT_STATUS_TRANSITIONS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id, last_modified ORDER BY extracted_at DESC,
             enrollment_status DESC NULLS LAST, entry_date DESC NULLS LAST, student_usi DESC NULLS LAST,
             school_id DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1),
o AS (SELECT *, ROW_NUMBER() OVER w AS k, LAG(enrollment_status) OVER w AS p1, LAG(entry_date) OVER w AS p2
      FROM c WINDOW w AS (PARTITION BY enrollment_id ORDER BY last_modified)),
v AS (SELECT enrollment_id, lower(trim(enrollment_status)) AS s, last_modified FROM o
      WHERE k = 1 OR p1 IS DISTINCT FROM enrollment_status OR p2 IS DISTINCT FROM entry_date),
t AS (SELECT enrollment_id, s AS from_status, LEAD(s) OVER (PARTITION BY enrollment_id ORDER BY last_modified) AS to_status,
             LEAD(last_modified) OVER (PARTITION BY enrollment_id ORDER BY last_modified) AS nxt FROM v)
SELECT from_status, to_status, CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT enrollment_id) AS BIGINT) AS enrollments
FROM t WHERE nxt IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""

SCHOOL_ROSTER_AS_OF_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC, extracted_at DESC,
               student_usi DESC NULLS LAST, school_id DESC NULLS LAST, entry_date DESC NULLS LAST,
               exit_withdraw_date DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1)
SELECT c.school_id, s.name_of_institution, DATE '2022-01-01' AS as_of_date,
       CAST(COUNT(DISTINCT c.student_usi) AS BIGINT) AS enrolled_students
FROM cur c LEFT JOIN school s ON s.school_id = c.school_id
WHERE c.entry_date <= DATE '2022-01-01' AND (c.exit_withdraw_date IS NULL OR c.exit_withdraw_date > DATE '2022-01-01')
  AND c.student_usi IS NOT NULL
GROUP BY c.school_id, s.name_of_institution
"""
