"""Interactive checks of the raw student tables: surname counts and the student-school join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

# Reference SQL for the surname count: every stored surname is its own group, NULL included.
STUDENTS_BY_SURNAME_SQL = """
SELECT last_surname, COUNT(*) AS student_count
FROM student
GROUP BY last_surname
"""

# Reference SQL for the student-school join: inner join on student_usi, one row per pair.
STUDENT_SCHOOL_PAIRS_SQL = """
SELECT s.student_unique_id, e.school_id, e.enrollment_id
FROM enrollment e JOIN student s ON e.student_usi = s.student_usi
"""


def count_by(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Rows per exact stored value of ``column``; NULL forms one group.

    Partial aggregation runs before the shuffle, so a very common value costs one row per
    input partition rather than one per record.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def students_by_surname(spark: SparkSession, base: str) -> DataFrame:
    """Students per surname, compared exactly as stored (case, spaces and Unicode form count)."""
    student = read_table(spark, base, "student")
    return count_by(student, "last_surname", "student_count")


def student_pairs(student: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Enrollment rows joined to their student; NULL keys never match, repeats are kept."""
    return (enrollment.select("student_usi", "school_id", "enrollment_id")
            .join(student.select("student_usi", "student_unique_id"), "student_usi", "inner")
            .select("student_unique_id", "school_id", "enrollment_id"))


def student_school_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every student-school pair over all enrollment rows."""
    return student_pairs(read_table(spark, base, "student"), read_table(spark, base, "enrollment"))


def student_school_preview(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Any ``n`` student-school pairs: a preview, so which rows is left to Spark."""
    pairs = student_pairs(read_table(spark, base, "student"), read_table(spark, base, "enrollment"))
    return pairs.select("student_unique_id", "school_id").limit(n)
