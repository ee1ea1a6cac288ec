"""Silver layer jobs: the student and school hubs, the enrollment link and the student satellite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions import batch_date, utc_date
from terrace.operators.history import time_segment
from terrace.operators.vault import KeySource, hub, link, satellite
from terrace.session import scratch_path
from terrace.sources.tables import path_exists, read_table, write_counted

# Attributes of the student demographics satellite, in stored order.
STUDENT_ATTRIBUTES = ["first_name", "last_surname", "email", "sex", "city"]


def student_hub_from(student: DataFrame, student_change: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Student keys from the student extract (dated by last_modified) and the change feed."""
    return hub([KeySource(student, ["student_usi"], utc_date("last_modified"), "student"),
                KeySource(student_change, ["student_usi"], utc_date("loaded_at"), "student_change")],
               ["student_usi"], existing)


def school_hub_from(school: DataFrame, school_change: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """School keys from the school master list (dated by last_modified) and its change feed."""
    return hub([KeySource(school, ["school_id"], utc_date("last_modified"), "school"),
                KeySource(school_change, ["school_id"], utc_date("received_at"), "school_change")],
               ["school_id"], existing)


def hub_student_build(spark: SparkSession, base: str) -> DataFrame:
    """One row per student business key with its first load date and the source of that date."""
    path = scratch_path(spark, "hub_student")
    load_student_hub(spark, read_table(spark, base, "student"), read_table(spark, base, "student_change"), path)
    return spark.read.parquet(path)


def hub_school_build(spark: SparkSession, base: str) -> DataFrame:
    """One row per school business key with its first load date and the source of that date."""
    path = scratch_path(spark, "hub_school")
    load_school_hub(spark, read_table(spark, base, "school"), read_table(spark, base, "school_change"), path)
    return spark.read.parquet(path)


def enrollment_link_from(enrollment: DataFrame, student_hub: DataFrame, school_hub: DataFrame,
                         existing: DataFrame | None = None) -> DataFrame:
    """Distinct student-school pairs of the extracts whose keys exist in both hubs."""
    return link(enrollment, ["student_usi", "school_id"], utc_date("extracted_at"),
                [(student_hub, ["student_usi"]), (school_hub, ["school_id"])], existing)


def link_enrollment_build(spark: SparkSession, base: str) -> DataFrame:
    """The enrollment link over all extracts, first seen on the earliest extract date."""
    path = scratch_path(spark, "link_enrollment")
    load_enrollment_link(spark, read_table(spark, base, "enrollment"), hub_student_build(spark, base),
                         hub_school_build(spark, base), path)
    return spark.read.parquet(path)


def satellite_changes(student_change: DataFrame) -> DataFrame:
    """Change rows that carry attributes: deletes dropped, delivered copies counted once."""
    return (student_change.where(F.upper("operation") != "D")
            .select("change_id", "student_usi", F.col("changed_at").alias("load_ts"), *STUDENT_ATTRIBUTES)
            .distinct())


def student_satellite_from(student_change: DataFrame) -> DataFrame:
    """Satellite rows: the first state of each student and every change of its attributes."""
    changes = satellite_changes(student_change)
    return satellite(changes, ["student_usi"], ["load_ts", "change_id"], STUDENT_ATTRIBUTES,
                     segment=time_segment(changes, "load_ts"))


def sat_student_demographics_build(spark: SparkSession, base: str) -> DataFrame:
    """The stored student demographics satellite, a new row only when attributes change."""
    path = scratch_path(spark, "sat_student")
    load_student_satellite(spark, read_table(spark, base, "student_change"), path)
    return spark.read.parquet(path)


def hub_incremental_replay(spark: SparkSession, base: str) -> DataFrame:
    """Student keys of the daily extracts loaded batch by batch into an insert-only hub.

    Loading batches in ascending order and inserting only unseen keys leaves each key with the
    first batch that held it, so the final hub is the earliest batch per key; it is computed
    in one aggregate instead of one job per batch, and reloading a batch changes nothing.
    """
    enrollment = read_table(spark, base, "enrollment")
    first = (enrollment.where(F.col("student_usi").isNotNull())
             .groupBy("student_usi").agg(F.min("batch_id").alias("first_batch")))
    return first.select("student_usi", "first_batch", batch_date("first_batch").alias("load_date"))


def satellite_replay_from(student_change: DataFrame) -> DataFrame:
    """The satellite loaded batch by batch, each batch compared with what is already stored.

    Within a batch a key's rows are compared with their predecessor in the batch; the first is
    compared with the stored row of greatest load time. Only that first comparison depends on
    earlier batches, so the work splits in two:

    - every row after a batch's first is kept or not by a window over (key, batch), in parallel;
    - per (key, batch) one summary row holds the first row and the greatest row kept after it,
      and a sequential pass over these summaries (one per batch, not per change) decides the
      first rows, carrying the stored latest row from batch to batch.

    The sequential pass runs as one sorted scan per partition with pandas; its input grows with
    the number of batches of a key, not with its changes.
    """
    attrs = list(STUDENT_ATTRIBUTES)
    rows = (student_change.where(F.upper("operation") != "D")
            .select("change_id", "student_usi", F.col("changed_at").alias("load_ts"), *attrs, "batch_id")
            .distinct())
    values = F.struct(*[F.col(a) for a in attrs])
    w = Window.partitionBy("student_usi", "batch_id").orderBy("load_ts", "change_id")
    marked = rows.withColumn("_pos", F.row_number().over(w)).withColumn("_prev", F.lag(values).over(w))
    inner_kept = marked.where((F.col("_pos") > 1) & ~values.eqNullSafe(F.col("_prev")))
    firsts = marked.where(F.col("_pos") == 1)
    inner_best = inner_kept.groupBy("student_usi", "batch_id").agg(
        F.max(F.struct("load_ts", "change_id", *attrs)).alias("_a"))
    summary = (firsts.select("student_usi", "batch_id", F.col("load_ts").alias("f_ts"), F.col("change_id").alias("f_id"),
                             *[F.col(a).alias(f"f_{a}") for a in attrs])
               .join(inner_best, ["student_usi", "batch_id"], "left")
               .select("student_usi", "batch_id", "f_ts", "f_id", *[f"f_{a}" for a in attrs],
                       F.col("_a.load_ts").alias("a_ts"), F.col("_a.change_id").alias("a_id"),
                       *[F.col(f"_a.{a}").alias(f"a_{a}") for a in attrs]))

    def decide(batches):
        import pandas as pd

        key = stored = None
        for pdf in batches:
            cols = {c: pdf[c].astype(object).where(pdf[c].notna(), None).tolist() for c in pdf.columns}
            keep = []
            for i, k in enumerate(cols["student_usi"]):
                if k != key:
                    key, stored = k, None
                first = (cols["f_ts"][i], cols["f_id"][i], tuple(cols[f"f_{a}"][i] for a in attrs))
                kept = stored is None or first[2] != stored[2]
                keep.append(kept)
                for cand in ([first] if kept else []) + (
                        [(cols["a_ts"][i], cols["a_id"][i], tuple(cols[f"a_{a}"][i] for a in attrs))]
                        if cols["a_id"][i] is not None else []):
                    if stored is None or cand[:2] > stored[:2]:
                        stored = cand
            yield pd.DataFrame({"student_usi": pdf["student_usi"], "batch_id": pdf["batch_id"],
                                "first_kept": pd.Series(keep, index=pdf.index, dtype=bool)})

    ordered = summary.repartition("student_usi").sortWithinPartitions("student_usi", "batch_id")
    decisions = ordered.mapInPandas(decide, "student_usi bigint, batch_id string, first_kept boolean")
    kept_firsts = firsts.join(decisions.where("first_kept"), ["student_usi", "batch_id"], "left_semi")
    out_cols = ["change_id", "student_usi", "load_ts", *attrs]
    return inner_kept.select(*out_cols).unionByName(kept_firsts.select(*out_cols))


def satellite_incremental_replay(spark: SparkSession, base: str) -> DataFrame:
    """The student satellite as loaded batch by batch, in ascending batch order."""
    return satellite_replay_from(read_table(spark, base, "student_change"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_rows(new_rows: DataFrame, path: str) -> int:
    """Append rows to a stored table in one write; returns the rows appended."""
    return write_counted(new_rows, path, mode="append")


def load_student_hub(spark: SparkSession, student: DataFrame, student_change: DataFrame, hub_path: str) -> int:
    """Append student keys not yet in the stored hub, then check each key is stored once.

    Stored rows never change. Raises ``ValueError`` when the written hub holds a key twice.
    """
    stored = _stored(spark, hub_path)
    rows = student_hub_from(student, student_change)
    new_rows = rows if stored is None else rows.join(stored.select("student_usi"), "student_usi", "left_anti")
    appended = append_rows(new_rows, hub_path)
    repeated = (spark.read.parquet(hub_path).groupBy("student_usi").count().where("count > 1").limit(1).count())
    if repeated:
        raise ValueError("student hub holds a key more than once")
    return appended


def load_school_hub(spark: SparkSession, school: DataFrame, school_change: DataFrame, hub_path: str) -> int:
    """Append school keys not yet in the stored hub."""
    stored = _stored(spark, hub_path)
    rows = school_hub_from(school, school_change)
    new_rows = rows if stored is None else rows.join(stored.select("school_id"), "school_id", "left_anti")
    return append_rows(new_rows, hub_path)


def load_enrollment_link(spark: SparkSession, enrollment: DataFrame, student_hub: DataFrame, school_hub: DataFrame,
                         link_path: str) -> int:
    """Append student-school pairs not yet in the stored link."""
    stored = _stored(spark, link_path)
    rows = enrollment_link_from(enrollment, student_hub, school_hub)
    keys = ["student_usi", "school_id"]
    new_rows = rows if stored is None else rows.join(stored.select(*keys), keys, "left_anti")
    return append_rows(new_rows, link_path)


def load_student_satellite(spark: SparkSession, student_change: DataFrame, sat_path: str) -> int:
    """Append only new attribute versions to the stored satellite.

    A change is compared with the state that precedes it in time, so loading the same changes
    again, in whole or in part, appends nothing.
    """
    stored = _stored(spark, sat_path)
    if stored is None:
        return append_rows(student_satellite_from(student_change), sat_path)
    unseen = satellite_changes(student_change).join(stored.select("change_id"), "change_id", "left_anti")
    new_rows = satellite(unseen, ["student_usi"], ["load_ts", "change_id"], STUDENT_ATTRIBUTES, existing=stored,
                         segment=time_segment(unseen, "load_ts"))
    return append_rows(new_rows.select(*stored.columns), sat_path)


HUB_STUDENT_SQL = """
WITH k AS (
  SELECT student_usi, CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS load_date, 0 AS r, 'student' AS record_source
  FROM student WHERE student_usi IS NOT NULL
  UNION ALL
  SELECT student_usi, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), 1, 'student_change'
  FROM student_change WHERE student_usi IS NOT NULL
)
SELECT student_usi, load_date, record_source FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi ORDER BY load_date, r) AS rn FROM k
) WHERE rn = 1
"""

HUB_SCHOOL_SQL = """
WITH k AS (
  SELECT school_id, CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS load_date, 0 AS r, 'school' AS record_source
  FROM school WHERE school_id IS NOT NULL
  UNION ALL
  SELECT school_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE), 1, 'school_change'
  FROM school_change WHERE school_id IS NOT NULL
)
SELECT school_id, load_date, record_source FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id ORDER BY load_date, r) AS rn FROM k
) WHERE rn = 1
"""

LINK_ENROLLMENT_SQL = """
SELECT e.student_usi, e.school_id, MIN(CAST(e.extracted_at AT TIME ZONE 'UTC' AS DATE)) AS load_date
FROM enrollment e
WHERE e.student_usi IS NOT NULL AND e.school_id IS NOT NULL
  AND e.student_usi IN (SELECT student_usi FROM student UNION SELECT student_usi FROM student_change)
  AND e.school_id IN (SELECT school_id FROM school UNION SELECT school_id FROM school_change)
GROUP BY e.student_usi, e.school_id
"""

SAT_STUDENT_DEMOGRAPHICS_SQL = """
WITH c AS (
  SELECT DISTINCT change_id, student_usi, changed_at, first_name, last_surname, email, sex, city
  FROM student_change WHERE upper(operation) <> 'D'
), o AS (
  SELECT *,
    ROW_NUMBER() OVER w AS rn,
    LAG(first_name) OVER w AS p1, LAG(last_surname) OVER w AS p2, LAG(email) OVER w AS p3,
    LAG(sex) OVER w AS p4, LAG(city) OVER w AS p5
  FROM c WINDOW w AS (PARTITION BY student_usi ORDER BY changed_at, change_id)
)
SELECT change_id, student_usi, changed_at AS load_ts, first_name, last_surname, email, sex, city
FROM o
WHERE rn = 1 OR p1 IS DISTINCT FROM first_name OR p2 IS DISTINCT FROM last_surname
   OR p3 IS DISTINCT FROM email OR p4 IS DISTINCT FROM sex OR p5 IS DISTINCT FROM city
"""

HUB_INCREMENTAL_REPLAY_SQL = """
SELECT student_usi, MIN(batch_id) AS first_batch, CAST(strptime(right(MIN(batch_id), 8), '%Y%m%d') AS DATE) AS load_date
FROM enrollment WHERE student_usi IS NOT NULL GROUP BY student_usi
"""
