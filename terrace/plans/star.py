"""Gold layer jobs: school and student dimensions, the enrollment fact and star reports."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import full_name, normalized
from terrace.operators.history import latest_per_key
from terrace.operators.quality import CountCheck, evaluate_counts, raise_on_failures
from terrace.operators.star import attach_ids, dense_ids, extend_ids
from terrace.plans.vault import STUDENT_ATTRIBUTES, school_hub_from, student_hub_from, student_satellite_from
from terrace.session import scratch_path
from terrace.sources.tables import read_table, write_counted


def school_dimension_from(school_hub: DataFrame, school: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Hub keys with the master-list attributes of each school.

    Keys are numbered densely in key order unless ``ids`` gives them their dim_school_id.
    """
    if ids is None:
        ids, _ = dense_ids(school_hub.select("school_id"), ["school_id"], "dim_school_id")
    attrs = school.select("school_id", "name_of_institution", "school_type", "local_education_agency_id")
    return (ids.join(attrs, "school_id", "left")
            .select("dim_school_id", "school_id", "name_of_institution", "school_type", "local_education_agency_id"))


def student_dimension_from(student_hub: DataFrame, satellite: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Hub keys with the latest satellite attributes and a full name.

    Keys are numbered densely in key order unless ``ids`` gives them their dim_student_id.
    """
    if ids is None:
        ids, _ = dense_ids(student_hub.select("student_usi"), ["student_usi"], "dim_student_id")
    latest = latest_per_key(satellite.select("student_usi", "load_ts", "change_id", *STUDENT_ATTRIBUTES),
                            ["student_usi"], ["load_ts", "change_id"])
    joined = ids.join(latest.select("student_usi", *STUDENT_ATTRIBUTES), "student_usi", "left")
    return joined.select("dim_student_id", "student_usi", *STUDENT_ATTRIBUTES,
                         full_name("first_name", "last_surname").alias("full_name"))


def dim_school_build(spark: SparkSession, base: str) -> DataFrame:
    """The school dimension: one row per school hub key with a dense surrogate id."""
    school = read_table(spark, base, "school")
    return school_dimension_from(school_hub_from(school, read_table(spark, base, "school_change")), school)


def dim_student_build(spark: SparkSession, base: str) -> DataFrame:
    """The stored student dimension: one row per student hub key, latest attributes and full name.

    Raises ``ValueError`` when a written row has no surrogate id.
    """
    change = read_table(spark, base, "student_change")
    hub_rows = student_hub_from(read_table(spark, base, "student"), change)
    path = scratch_path(spark, "dim_student")
    write_counted(student_dimension_from(hub_rows, student_satellite_from(change)), path)
    stored = spark.read.parquet(path)
    raise_on_failures(evaluate_counts(stored, [
        CountCheck("not_null_dim_id", F.count_if(F.col("dim_student_id").isNull()), "==", 0)]), "student dimension")
    return stored


# Extract columns the fact reads; the others are pruned at the scan.
FACT_SOURCE_COLUMNS = ["student_usi", "school_id", "entry_date", "exit_withdraw_date", "enrollment_status", "school_year"]


def latest_enrollments(enrollment: DataFrame) -> DataFrame:
    """The latest version of each enrollment (greatest last_modified, then extracted_at),
    restricted to the columns the fact reads."""
    cols = enrollment.select("enrollment_id", "last_modified", "extracted_at", *FACT_SOURCE_COLUMNS)
    return latest_per_key(cols, ["enrollment_id"], ["last_modified", "extracted_at"])


def enrollment_fact_from(enrollment: DataFrame, dim_student: DataFrame, dim_school: DataFrame) -> DataFrame:
    """One row per enrollment with dimension ids in place of business keys, grain unchanged.

    The student dimension grows with the students and its stored files are far smaller than its
    rows in memory, so it is merged, never broadcast through the driver.
    """
    latest = latest_enrollments(enrollment)
    with_ids = attach_ids(attach_ids(latest, dim_student.hint("merge"), ["student_usi"], "dim_student_id"),
                          dim_school, ["school_id"], "dim_school_id")
    return with_ids.select("enrollment_id", "dim_student_id", "dim_school_id",
                           F.col("entry_date").alias("enrollment_date"),
                           F.col("exit_withdraw_date").alias("graduation_date"),
                           "enrollment_status", "school_year")


def fact_enrollment_build(spark: SparkSession, base: str) -> DataFrame:
    """The stored enrollment fact, built from the extracts and both dimensions.

    Warns when written rows have an enrollment_date after their graduation_date: some extracts
    record an exit before the entry, and reports still need the other rows.
    """
    path = scratch_path(spark, "fact_enrollment")
    write_counted(enrollment_fact_from(read_table(spark, base, "enrollment"), dim_student_build(spark, base),
                                       dim_school_build(spark, base)), path)
    stored = spark.read.parquet(path)
    late = stored.where("enrollment_date > graduation_date").count()
    if late:
        warnings.warn(f"enrollment fact: {late} rows have an enrollment_date after their graduation_date")
    return stored


FACT_COLUMNS = ["enrollment_id", "dim_student_id", "dim_school_id", "enrollment_date", "graduation_date",
                "enrollment_status", "school_year"]
VERSION_COLUMNS = ["version_last_modified", "version_extracted_at"]


def versioned_fact(enrollment: DataFrame, dim_student: DataFrame, dim_school: DataFrame) -> DataFrame:
    """The fact with the version stamps (last_modified, extracted_at) of each row kept."""
    latest = latest_enrollments(enrollment)
    with_ids = attach_ids(attach_ids(latest, dim_student, ["student_usi"], "dim_student_id"),
                          dim_school, ["school_id"], "dim_school_id")
    return with_ids.select(*FACT_COLUMNS[:3], F.col("entry_date").alias("enrollment_date"),
                           F.col("exit_withdraw_date").alias("graduation_date"), "enrollment_status", "school_year",
                           F.col("last_modified").alias("version_last_modified"),
                           F.col("extracted_at").alias("version_extracted_at"))


def refresh_fact(stored: DataFrame, batch_rows: DataFrame, dim_student: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Load one extract batch onto a stored versioned fact: per enrollment the newer version wins.

    Only the batch's rows are reduced and joined to the dimensions; the stored fact (one row per
    enrollment, far smaller than the extract history) is merged by a partially aggregated
    maximum of the version stamps, so a late, older version never replaces a newer one.
    """
    delta = versioned_fact(batch_rows, dim_student, dim_school)
    merged = latest_per_key(stored.select(*FACT_COLUMNS, *VERSION_COLUMNS).unionByName(delta),
                            ["enrollment_id"], VERSION_COLUMNS)
    return merged.select(*FACT_COLUMNS, *VERSION_COLUMNS)


def fact_enrollment_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The fact after loading the latest extract batch onto the fact of all earlier batches."""
    enrollment = read_table(spark, base, "enrollment")
    dim_student, dim_school = dim_student_build(spark, base), dim_school_build(spark, base)
    last = enrollment.agg(F.max("batch_id")).first()[0] or ""
    stored = versioned_fact(enrollment.where(F.col("batch_id") < last), dim_student, dim_school)
    refreshed = refresh_fact(stored, enrollment.where(F.col("batch_id") == last), dim_student, dim_school)
    return refreshed.select(*FACT_COLUMNS)


def enrollment_report(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Enrollments, distinct students, withdrawals and graduations by school type and year."""
    status = normalized("enrollment_status")
    return (fact.join(dim_school.select("dim_school_id", "school_type"), "dim_school_id", "left")
            .groupBy("school_type", "school_year")
            .agg(F.count(F.lit(1)).alias("enrollments"),
                 F.count_distinct("dim_student_id").alias("students"),
                 F.count_if(status == "withdrawn").alias("withdrawn"),
                 F.count_if(status == "graduated").alias("graduated")))


def star_enrollment_report(spark: SparkSession, base: str) -> DataFrame:
    """The star report over the enrollment fact and the school dimension."""
    dim_school = dim_school_build(spark, base)
    fact = enrollment_fact_from(read_table(spark, base, "enrollment"), dim_student_build(spark, base), dim_school)
    return enrollment_report(fact, dim_school)


def surrogate_keys_incremental(spark: SparkSession, base: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Student ids assigned in two loads: keys first loaded before ``cutoff``, then the rest.

    The second load keeps every stored id and numbers unseen keys from the stored maximum plus
    one in key order, even where a new key sorts before stored ones.
    """
    hub_rows = student_hub_from(read_table(spark, base, "student"), read_table(spark, base, "student_change"))
    first_load = hub_rows.where(F.col("load_date") < F.lit(cutoff).cast("date"))
    stored, _ = dense_ids(first_load.select("student_usi"), ["student_usi"], "dim_student_id")
    return extend_ids(stored, hub_rows.select("student_usi"), ["student_usi"], "dim_student_id")


# Reference SQL pieces: hubs, dense dimension ids and the latest version of each enrollment.
DIM_CTES = """
hs AS (SELECT DISTINCT student_usi FROM (SELECT student_usi FROM student UNION ALL SELECT student_usi FROM student_change) WHERE student_usi IS NOT NULL),
ds AS (SELECT student_usi, ROW_NUMBER() OVER (ORDER BY student_usi) AS dim_student_id FROM hs),
hc AS (SELECT DISTINCT school_id FROM (SELECT school_id FROM school UNION ALL SELECT school_id FROM school_change) WHERE school_id IS NOT NULL),
dc AS (SELECT hc.school_id, ROW_NUMBER() OVER (ORDER BY hc.school_id) AS dim_school_id, s.school_type
       FROM hc LEFT JOIN school s ON s.school_id = hc.school_id),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC, extracted_at DESC,
             student_usi DESC NULLS LAST, school_id DESC NULLS LAST, entry_date DESC NULLS LAST, exit_withdraw_date DESC NULLS LAST,
             enrollment_status DESC NULLS LAST, school_year DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1),
fact AS (SELECT l.enrollment_id, ds.dim_student_id, dc.dim_school_id, l.entry_date AS enrollment_date,
                l.exit_withdraw_date AS graduation_date, l.enrollment_status, l.school_year
         FROM latest l LEFT JOIN ds ON ds.student_usi = l.student_usi LEFT JOIN dc ON dc.school_id = l.school_id)
"""

DIM_SCHOOL_SQL = """
WITH hc AS (SELECT school_id FROM school WHERE school_id IS NOT NULL UNION SELECT school_id FROM school_change WHERE school_id IS NOT NULL)
SELECT ROW_NUMBER() OVER (ORDER BY hc.school_id) AS dim_school_id, hc.school_id, s.name_of_institution, s.school_type,
       s.local_education_agency_id
FROM hc LEFT JOIN school s ON s.school_id = hc.school_id
"""

DIM_STUDENT_SQL = """
WITH hs AS (SELECT student_usi FROM student WHERE student_usi IS NOT NULL UNION SELECT student_usi FROM student_change WHERE student_usi IS NOT NULL),
c AS (SELECT DISTINCT change_id, student_usi, changed_at, first_name, last_surname, email, sex, city
      FROM student_change WHERE upper(operation) <> 'D'),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi ORDER BY changed_at DESC, change_id DESC) rn FROM c) WHERE rn = 1)
SELECT ROW_NUMBER() OVER (ORDER BY hs.student_usi) AS dim_student_id, hs.student_usi, l.first_name, l.last_surname, l.email, l.sex,
       l.city,
       CASE WHEN l.first_name IS NULL AND l.last_surname IS NULL THEN NULL
            ELSE concat_ws(' ', trim(l.first_name), trim(l.last_surname)) END AS full_name
FROM hs LEFT JOIN l ON l.student_usi = hs.student_usi
"""

FACT_ENROLLMENT_SQL = "WITH " + DIM_CTES + "SELECT * FROM fact"

STAR_ENROLLMENT_REPORT_SQL = "WITH " + DIM_CTES + """
SELECT dc.school_type, f.school_year, CAST(COUNT(*) AS BIGINT) AS enrollments,
       CAST(COUNT(DISTINCT f.dim_student_id) AS BIGINT) AS students,
       CAST(COUNT(*) FILTER (WHERE lower(trim(f.enrollment_status)) = 'withdrawn') AS BIGINT) AS withdrawn,
       CAST(COUNT(*) FILTER (WHERE lower(trim(f.enrollment_status)) = 'graduated') AS BIGINT) AS graduated
FROM fact f LEFT JOIN dc ON dc.dim_school_id = f.dim_school_id
GROUP BY dc.school_type, f.school_year
"""

SURROGATE_KEYS_INCREMENTAL_SQL = """
WITH k AS (
  SELECT student_usi, CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS d FROM student WHERE student_usi IS NOT NULL
  UNION ALL
  SELECT student_usi, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) FROM student_change WHERE student_usi IS NOT NULL
), h AS (SELECT student_usi, MIN(d) AS load_date FROM k GROUP BY student_usi),
old AS (SELECT student_usi, ROW_NUMBER() OVER (ORDER BY student_usi) AS id FROM h WHERE load_date < DATE '2024-01-01'),
new AS (SELECT student_usi, (SELECT COUNT(*) FROM old) + ROW_NUMBER() OVER (ORDER BY student_usi) AS id
        FROM h WHERE load_date >= DATE '2024-01-01')
SELECT student_usi, CAST(id AS BIGINT) AS dim_student_id, false AS is_new FROM old
UNION ALL
SELECT student_usi, CAST(id AS BIGINT), true FROM new
"""
