"""Reports that follow enrollments across schools, years and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import normalized
from terrace.operators.history import latest_per_key
from terrace.plans.enrollment import current_for_reports
from terrace.plans.vault import school_hub_from, student_hub_from
from terrace.sources.tables import read_table

# Days in a bucket of the overlap join.
BUCKET_DAYS = 32


def overlapping_enrollments(current: DataFrame) -> DataFrame:
    """Pairs of enrollments of one student and school year at different schools that share a day.

    An enrollment covers the days from entry_date up to, not including, exit_withdraw_date; without
    one it is open. Of an overlapping pair, one enters while the other is enrolled. So each
    enrollment stands in the bucket of its entry, and is compared with those whose days reach that
    bucket: every pair meets once, and enrollments far apart never meet.
    """
    rows = current.where(F.col("student_usi").isNotNull() & F.col("entry_date").isNotNull() & (
        F.col("exit_withdraw_date").isNull() | (F.col("exit_withdraw_date") > F.col("entry_date"))))
    group = ["student_usi", "school_year"]
    bucket = lambda date: F.floor(F.unix_date(date) / BUCKET_DAYS)
    side = lambda mark: [F.col(c).alias(c + mark) for c in ("enrollment_id", "school_id", "entry_date", "exit_withdraw_date")]
    # An open enrollment needs no bucket after the last entry of its group.
    last = rows.groupBy(*group).agg(F.max("entry_date").alias("last_entry"), F.min("school_id").alias("low"),
                                    F.max("school_id").alias("high")).where("low < high").drop("low", "high")
    reach = F.least("last_entry", F.coalesce(F.date_sub("exit_withdraw_date", 1), "last_entry"))
    earlier = rows.join(last, group).select(*group, *side("_1"), F.explode(
        F.sequence(bucket(F.col("entry_date")), bucket(reach))).alias("bucket"))
    later = rows.select(*group, *side("_2"), bucket(F.col("entry_date")).alias("bucket"))
    order = F.struct("entry_date_1", "enrollment_id_1") < F.struct("entry_date_2", "enrollment_id_2")
    enrolled = F.col("exit_withdraw_date_1").isNull() | (F.col("entry_date_2") < F.col("exit_withdraw_date_1"))
    pairs = earlier.join(later, [*group, "bucket"]).where(order & enrolled & (F.col("school_id_1") != F.col("school_id_2")))
    first = F.col("enrollment_id_1") < F.col("enrollment_id_2")
    pick = lambda c, a, b: F.when(first, F.col(f"{c}_{a}")).otherwise(F.col(f"{c}_{b}"))
    return pairs.select(pick("enrollment_id", 1, 2).alias("enrollment_id"), pick("enrollment_id", 2, 1).alias("other_enrollment_id"),
                        *group, pick("school_id", 1, 2).alias("school_id"), pick("school_id", 2, 1).alias("other_school_id"),
                        F.col("entry_date_2").alias("overlap_start"),
                        F.least("exit_withdraw_date_1", "exit_withdraw_date_2").alias("overlap_end"))


def concurrent_enrollments(spark: SparkSession, base: str) -> DataFrame:
    """Students enrolled at two schools at the same time, who would be counted or funded twice."""
    columns = ["enrollment_id", "last_modified", "extracted_at", "student_usi", "school_id", "school_year", "entry_date",
               "exit_withdraw_date"]
    enrollment = read_table(spark, base, "enrollment").select(*columns)
    return overlapping_enrollments(latest_per_key(enrollment, ["enrollment_id"], ["last_modified", "extracted_at"]))


def batch_lineage(enrollment: DataFrame, student_hub: DataFrame, school_hub: DataFrame) -> DataFrame:
    """What became of each batch's rows: repeated, superseded by another version, or in the fact."""
    distinct = enrollment.groupBy(*enrollment.columns).agg(F.count(F.lit(1)).alias("copies"))
    batches = distinct.groupBy("batch_id").agg(F.sum("copies").alias("extracted"), F.count(F.lit(1)).alias("versions"))
    latest = latest_per_key(enrollment.select("enrollment_id", "last_modified", "extracted_at", "student_usi", "school_id", "batch_id"),
                            ["enrollment_id"], ["last_modified", "extracted_at"])
    # One row per student, school and batch meets the hubs, however often they occur.
    kept = latest.groupBy("batch_id", "student_usi", "school_id").agg(F.count(F.lit(1)).alias("rows"))
    marked = (kept.join(student_hub.select("student_usi", F.lit(True).alias("student")), "student_usi", "left")
              .join(school_hub.select("school_id", F.lit(True).alias("school")), "school_id", "left"))
    rows_if = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    in_fact = marked.groupBy("batch_id").agg(
        F.sum("rows").alias("in_fact"), rows_if(F.col("student").isNull()).alias("without_student"),
        rows_if(F.col("school").isNull()).alias("without_school"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return batches.join(in_fact, "batch_id", "left").select(
        "batch_id", "extracted", (F.col("extracted") - F.col("versions")).alias("repeated"),
        (F.col("versions") - F.coalesce("in_fact", F.lit(0))).alias("superseded"), count("in_fact"), count("without_student"),
        count("without_school"))


def enrollment_batch_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every extract row accounted for by batch: repeated, superseded or in the enrollment fact."""
    read = lambda name: read_table(spark, base, name)
    return batch_lineage(read("enrollment"), student_hub_from(read("student"), read("student_change")),
                         school_hub_from(read("school"), read("school_change")))


def retention(current: DataFrame) -> DataFrame:
    """Per school and year: students who return, move, graduate or leave, and the share that returns."""
    graduated = F.max((normalized("enrollment_status") == "graduated").cast("int"))
    enrolled = current.where(F.col("student_usi").isNotNull()).groupBy("student_usi", "school_id", "school_year").agg(
        F.coalesce(graduated, F.lit(0)).alias("graduated"))
    before = (F.col("school_year") - 1).alias("school_year")
    same = enrolled.select("student_usi", "school_id", before, F.lit(True).alias("same"))
    anywhere = enrolled.select("student_usi", before).distinct().withColumn("anywhere", F.lit(True))
    followed = enrolled.select(before).distinct()
    outcome = (F.when(F.col("same"), "returned").when(F.col("anywhere"), "moved")
               .when(F.col("graduated") == 1, "graduated").otherwise("left"))
    students = (enrolled.join(followed, "school_year", "left_semi").join(same, ["student_usi", "school_id", "school_year"], "left")
                .join(anywhere, ["student_usi", "school_year"], "left").withColumn("outcome", outcome))
    return students.groupBy("school_id", "school_year").agg(
        F.count(F.lit(1)).alias("students"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("returned", "moved", "graduated", "left")]).withColumn(
        "retention_rate", F.col("returned") / F.col("students"))


def school_retention_by_year(spark: SparkSession, base: str) -> DataFrame:
    """How many students each school keeps from one school year to the next."""
    return retention(current_for_reports(read_table(spark, base, "enrollment")))


CURRENT_CTE = """
cur AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC, extracted_at DESC,
  student_usi DESC NULLS LAST, school_id DESC NULLS LAST, {ties}) AS rn FROM enrollment) WHERE rn = 1)
"""

CONCURRENT_ENROLLMENTS_SQL = "WITH " + CURRENT_CTE.format(
    ties="school_year DESC, entry_date DESC, exit_withdraw_date DESC NULLS LAST") + """,
c AS (SELECT *, coalesce(exit_withdraw_date, DATE '9999-12-31') AS until FROM cur WHERE student_usi IS NOT NULL)
SELECT a.enrollment_id, b.enrollment_id AS other_enrollment_id, a.student_usi, a.school_year, a.school_id, b.school_id AS other_school_id,
  greatest(a.entry_date, b.entry_date) AS overlap_start, least(a.exit_withdraw_date, b.exit_withdraw_date) AS overlap_end
FROM c a JOIN c b ON a.student_usi = b.student_usi AND a.school_year = b.school_year AND a.enrollment_id < b.enrollment_id
  AND a.school_id <> b.school_id AND greatest(a.entry_date, b.entry_date) < least(a.until, b.until)
"""

ENROLLMENT_BATCH_LINEAGE_SQL = "WITH " + CURRENT_CTE.format(ties="batch_id DESC") + """,
d AS (SELECT batch_id, count(*) AS versions FROM (SELECT DISTINCT * FROM enrollment) GROUP BY batch_id),
e AS (SELECT batch_id, count(*) AS extracted FROM enrollment GROUP BY batch_id),
f AS (SELECT batch_id, count(*) AS in_fact,
  count(*) FILTER (WHERE student_usi IS NULL OR student_usi NOT IN (SELECT student_usi FROM student UNION SELECT student_usi FROM student_change)) AS without_student,
  count(*) FILTER (WHERE school_id NOT IN (SELECT school_id FROM school UNION SELECT school_id FROM school_change)) AS without_school
  FROM cur GROUP BY batch_id)
SELECT batch_id, extracted, extracted - versions AS repeated, versions - coalesce(in_fact, 0) AS superseded, coalesce(in_fact, 0) AS in_fact,
  coalesce(without_student, 0) AS without_student, coalesce(without_school, 0) AS without_school
FROM e JOIN d USING (batch_id) LEFT JOIN f USING (batch_id)
"""

SCHOOL_RETENTION_BY_YEAR_SQL = "WITH " + CURRENT_CTE.format(ties="school_year DESC, enrollment_status DESC NULLS LAST") + """,
s AS (SELECT student_usi, school_id, school_year, max(coalesce(lower(trim(enrollment_status)) = 'graduated', false)) AS done
  FROM cur WHERE student_usi IS NOT NULL GROUP BY ALL),
o AS (SELECT school_id, school_year, CASE
    WHEN EXISTS (SELECT 1 FROM s n WHERE n.student_usi = s.student_usi AND n.school_year = s.school_year + 1 AND n.school_id = s.school_id) THEN 'returned'
    WHEN EXISTS (SELECT 1 FROM s n WHERE n.student_usi = s.student_usi AND n.school_year = s.school_year + 1) THEN 'moved'
    WHEN done THEN 'graduated' ELSE 'left' END AS outcome
  FROM s WHERE school_year + 1 IN (SELECT school_year FROM s))
SELECT school_id, school_year, count(*) AS students, count(*) FILTER (WHERE outcome = 'returned') AS returned,
  count(*) FILTER (WHERE outcome = 'moved') AS moved, count(*) FILTER (WHERE outcome = 'graduated') AS graduated,
  count(*) FILTER (WHERE outcome = 'left') AS left, returned / students AS retention_rate
FROM o GROUP BY school_id, school_year
"""
