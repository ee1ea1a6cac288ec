"""The type 2 student dimension, and facts joined to the version of their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import full_name
from terrace.operators.history import close_ranges, join_as_of, time_segment
from terrace.operators.star import dense_ids
from terrace.plans.star import DIM_CTES, enrollment_fact_from, school_dimension_from, student_dimension_from
from terrace.plans.vault import (
    SAT_STUDENT_DEMOGRAPHICS_SQL,
    STUDENT_ATTRIBUTES,
    school_hub_from,
    student_hub_from,
    student_satellite_from,
)
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_parquet, path_exists, read_table, write_counted

VERSION_COLUMNS = ["student_usi", "change_id", *STUDENT_ATTRIBUTES, "full_name", "start_ts", "end_ts", "current_flag"]


def student_versions(student_hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """One row per satellite row with its validity range, and one for each hub key without any."""
    placed = satellite.withColumn("place", F.struct("load_ts", "change_id"))
    closed = close_ranges(placed, ["student_usi"], "place", "next", segment=time_segment(satellite, "load_ts"))
    versions = closed.select("student_usi", "change_id", *STUDENT_ATTRIBUTES, F.col("load_ts").alias("start_ts"),
                             F.col("next.load_ts").alias("end_ts"), "current_flag")
    bare = student_hub.select("student_usi").join(satellite.select("student_usi").hint("merge"), "student_usi", "left_anti")
    rows = versions.unionByName(bare.withColumn("current_flag", F.lit(1)), allowMissingColumns=True)
    return rows.withColumn("full_name", full_name("first_name", "last_surname")).select(*VERSION_COLUMNS)


def load_student_versions(spark: SparkSession, student_hub: DataFrame, satellite: DataFrame, path: str) -> int:
    """Store the student dimension at ``path``; returns its rows.

    Stored versions keep their ids. New ones are numbered from the largest on, by student, start
    and change. A version's end and current flag follow from the versions after it.
    """
    versions = student_versions(student_hub, satellite)
    order = ["student_usi", "start_ts", "change_id"]
    rest = [c for c in VERSION_COLUMNS if c not in order]
    columns = ["student_version_id", *VERSION_COLUMNS]
    if not path_exists(spark, path):
        return write_counted(dense_ids(versions, order + rest, "student_version_id")[0].select(columns), path)
    ids = spark.read.parquet(path).select("student_version_id", F.col("student_usi").alias("usi"), F.col("change_id").alias("change"))
    same = (F.col("student_usi") == F.col("usi")) & F.col("change_id").eqNullSafe(F.col("change"))
    top = ids.agg(F.max("student_version_id")).first()[0] or 0
    kept = versions.join(ids, same).select(columns)
    new, _ = dense_ids(versions.join(ids, same, "left_anti"), order + rest, "student_version_id", start=top + 1)
    return overwrite_parquet(spark, kept.unionAll(new.select(columns)), path)


def dim_student_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored student dimension with one surrogate id per version of a student."""
    change = read_table(spark, base, "student_change")
    path = scratch_path(spark, "dim_student_history")
    load_student_versions(spark, student_hub_from(read_table(spark, base, "student"), change), student_satellite_from(change), path)
    return spark.read.parquet(path)


def facts_as_enrolled(fact: DataFrame, dim_student: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact rows with student_usi and the student_version_id and city valid when they enrolled."""
    # Tables with a row per student are merged: broadcast, they would have to fit in the driver.
    keyed = fact.join(dim_student.select("dim_student_id", "student_usi").hint("merge"), "dim_student_id", "left")
    timed = keyed.withColumn("enrolled_at", F.col("enrollment_date").cast("timestamp"))
    # A student without changes has one version that is always valid.
    ranges = versions.withColumn("start_ts", F.coalesce("start_ts", F.lit("0001-01-01").cast("timestamp")))
    return join_as_of(timed, ranges, ["student_usi"], "enrolled_at", "start_ts", "end_ts",
                      ["student_version_id", "city"]).drop("enrolled_at")


def city_report(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrollments, students and those who have moved since, by school year and city at enrollment."""
    now = versions.where("current_flag = 1").select("student_usi", F.col("city").alias("city_now"))
    moved = F.col("student_usi").isNotNull() & ~F.col("city").eqNullSafe(F.col("city_now"))
    return facts.join(now.hint("merge"), "student_usi", "left").groupBy("school_year", "city").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("dim_student_id").alias("students"),
        F.count_if(moved).alias("moved_since"))


def enrollment_by_city_as_enrolled(spark: SparkSession, base: str) -> DataFrame:
    """Enrollments by the city students lived in when they enrolled, from stored facts and versions."""
    student, change, school = (read_table(spark, base, t) for t in ("student", "student_change", "school"))
    student_hub, folder = student_hub_from(student, change), scratch_path(spark, "as_enrolled")
    store = lambda df, name: (write_counted(df, f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    satellite = store(student_satellite_from(change), "satellite")
    dim_student = store(student_dimension_from(student_hub, satellite), "dim_student")
    dim_school = school_dimension_from(school_hub_from(school, read_table(spark, base, "school_change")), school)
    load_student_versions(spark, student_hub, satellite, f"{folder}/dim_student_history")
    versions = spark.read.parquet(f"{folder}/dim_student_history")
    fact = enrollment_fact_from(read_table(spark, base, "enrollment"), dim_student, dim_school)
    return city_report(store(facts_as_enrolled(fact, dim_student, versions), "fact_enrollment"), versions)


VERSION_CTES = "sat AS (" + SAT_STUDENT_DEMOGRAPHICS_SQL + """),
v AS (SELECT h.student_usi, s.* EXCLUDE (student_usi) FROM (SELECT student_usi FROM student WHERE student_usi IS NOT NULL
        UNION SELECT student_usi FROM student_change WHERE student_usi IS NOT NULL) h LEFT JOIN sat s ON s.student_usi = h.student_usi),
versions AS (SELECT ROW_NUMBER() OVER (ORDER BY student_usi, load_ts, change_id) AS student_version_id, student_usi, change_id,
  first_name, last_surname, email, sex, city,
  CASE WHEN first_name IS NULL AND last_surname IS NULL THEN NULL ELSE concat_ws(' ', trim(first_name), trim(last_surname)) END AS full_name,
  load_ts AS start_ts, LEAD(load_ts) OVER w AS end_ts,
  CASE WHEN ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY student_usi) THEN 1 ELSE 0 END AS current_flag
  FROM v WINDOW w AS (PARTITION BY student_usi ORDER BY load_ts, change_id))
"""

DIM_STUDENT_HISTORY_SQL = "WITH " + VERSION_CTES + "SELECT * FROM versions"

ENROLLMENT_BY_CITY_AS_ENROLLED_SQL = "WITH " + DIM_CTES.strip() + "," + VERSION_CTES + """,
f AS (SELECT fact.*, ds.student_usi, CAST(enrollment_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS at FROM fact LEFT JOIN ds USING (dim_student_id)),
valid AS (SELECT * FROM versions WHERE end_ts IS NULL OR start_ts IS NULL OR end_ts > start_ts),
first AS (SELECT student_usi, min(start_ts) AS first_ts FROM valid GROUP BY student_usi)
SELECT f.school_year, v.city, count(*) AS enrollments, count(DISTINCT f.dim_student_id) AS students,
  count(*) FILTER (WHERE f.student_usi IS NOT NULL AND v.city IS DISTINCT FROM now.city) AS moved_since
FROM f LEFT JOIN first ON first.student_usi = f.student_usi
LEFT JOIN valid v ON v.student_usi = f.student_usi AND (v.start_ts IS NULL OR (v.start_ts <= greatest(f.at, first.first_ts)
  AND (v.end_ts IS NULL OR v.end_ts > greatest(f.at, first.first_ts))))
LEFT JOIN versions now ON now.student_usi = f.student_usi AND now.current_flag = 1
GROUP BY f.school_year, v.city
"""
