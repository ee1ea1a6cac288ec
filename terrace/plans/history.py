"""History jobs: type 1 and type 2 merges, backfills from change feeds, as-of reads, replays."""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import batch_date, utc_date
from terrace.operators.history import (
    as_of,
    close_ranges,
    keep_changes,
    latest_per_key,
    scd1_merge,
    scd2_merge,
    versions_from_changes,
)
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_parquet, read_table, write_counted

# Clock used by the merges when the caller gives none, so reruns are reproducible.
DEFAULT_CLOCK = dt.datetime(2024, 8, 1, 0, 0, 0)
DEFAULT_MERGE_DATE = dt.date(2024, 8, 1)
DEFAULT_AS_OF_DATE = dt.date(2022, 1, 1)

SCHOOL_TRACKED = ["name_of_institution", "address"]
STUDENT_TRACKED = ["first_name", "last_surname", "email"]
STUDENT_STATE = ["first_name", "last_surname", "email", "sex", "city"]


def busiest_batch(df: DataFrame) -> str:
    """The batch id with the most rows (the later id on a tie): a representative batch.

    An empty feed gives the empty string, which matches no batch.
    """
    row = (df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("batch_id").desc()).first())
    return "" if row is None or row["batch_id"] is None else row["batch_id"]


def _ts(value: dt.datetime):
    """A clock value as a timestamp literal."""
    return F.lit(value).cast("timestamp")


def distinct_changes(student_change: DataFrame) -> DataFrame:
    """Change rows with each change_id once.

    Rows sharing a change_id are identical delivered copies, so a whole-row distinct keeps one
    of each; Spark runs it as a hash aggregate with map-side combining.
    """
    return student_change.distinct()


# ---------------------------------------------------------------- type 1: students

def student_scd1_from(target: DataFrame, student_change: DataFrame, batch: str, clock) -> DataFrame:
    """The student target after one change batch merged as type 1 history."""
    batch_rows = (distinct_changes(student_change)
                  .where((F.col("batch_id") == batch) & F.upper("operation").isin("I", "U")))
    source = latest_per_key(batch_rows.select("student_usi", "changed_at", "change_id", *STUDENT_TRACKED),
                            ["student_usi"], ["changed_at", "change_id"])
    return scd1_merge(target, source, ["student_usi"], STUDENT_TRACKED, _ts(clock))


def student_scd1_merge(spark: SparkSession, base: str, batch: str | None = None,
                       clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Overwrite student attributes in a stored table from one change batch (the busiest by default)."""
    change = read_table(spark, base, "student_change")
    batch = batch or busiest_batch(change)
    target = read_table(spark, base, "student").select(
        "student_usi", *STUDENT_TRACKED, F.col("last_modified").alias("last_updated"))
    return merge_into_new_table(spark, "student", target, lambda stored: student_scd1_from(stored, change, batch, clock))


# ---------------------------------------------------------------- type 2: schools

def school_open_versions(school: DataFrame) -> DataFrame:
    """The starting history: one open version per school, dated by its last change."""
    return school.select("school_id", *SCHOOL_TRACKED, utc_date("last_modified").alias("start_date"),
                         F.lit(None).cast("date").alias("end_date"), F.lit(1).alias("current_flag"))


def school_batch_source(school_change: DataFrame, batch: str) -> DataFrame:
    """One row per school of a change batch: greatest effective_date, then change_id."""
    rows = school_change.where(F.col("batch_id") == batch).select("school_id", "effective_date", "change_id", *SCHOOL_TRACKED)
    return latest_per_key(rows, ["school_id"], ["effective_date", "change_id"])


def school_scd2_merge(spark: SparkSession, base: str, batch: str | None = None,
                      merge_date: dt.date = DEFAULT_MERGE_DATE) -> DataFrame:
    """One school change batch applied to a stored type 2 history on ``merge_date``."""
    change = read_table(spark, base, "school_change")
    history = school_open_versions(read_table(spark, base, "school"))
    source = school_batch_source(change, batch or busiest_batch(change))
    return merge_into_new_table(spark, "school_history", history, lambda stored: scd2_merge(
        stored, source, ["school_id"], SCHOOL_TRACKED, F.lit(merge_date).cast("date")))


def school_history_from(school_change: DataFrame) -> DataFrame:
    """Type 2 versions of school name and address rebuilt from the dated change feed."""
    versions = versions_from_changes(school_change, ["school_id"], "effective_date", ["change_id"], SCHOOL_TRACKED,
                                     start="start_date", end="end_date")
    return versions.select("school_id", *SCHOOL_TRACKED, "start_date", "end_date", "current_flag")


def school_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """All versions of each school's name and address, with ranges from effective dates."""
    return school_history_from(read_table(spark, base, "school_change"))


def school_history_as_of(spark: SparkSession, base: str, when: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Each school's name and address as they were on ``when``."""
    history = school_history_from(read_table(spark, base, "school_change"))
    return as_of(history, F.lit(when).cast("date")).select("school_id", *SCHOOL_TRACKED, "start_date")


def school_daily_replay_from(school_change: DataFrame) -> DataFrame:
    """The history left by merging every change batch in order, dated by batch day.

    A sequential replay keeps a batch's row for a school exactly when its values differ from
    the school's previous batch row, opens it on the batch day, and lets a later batch of the
    same day replace that day's version. That closed form needs one aggregate per
    (school, batch) and key-partitioned windows, instead of one merge job per batch.
    """
    per_batch = latest_per_key(
        school_change.select("school_id", "batch_id", "effective_date", "change_id", *SCHOOL_TRACKED),
        ["school_id", "batch_id"], ["effective_date", "change_id"])
    changed = keep_changes(per_batch, ["school_id"], ["batch_id"], SCHOOL_TRACKED)
    dated = changed.withColumn("start_date", batch_date("batch_id"))
    per_day = latest_per_key(dated.select("school_id", "start_date", "batch_id", *SCHOOL_TRACKED),
                             ["school_id", "start_date"], ["batch_id"])
    versions = close_ranges(per_day.select("school_id", *SCHOOL_TRACKED, "start_date"), ["school_id"],
                            "start_date", "end_date")
    return versions.select("school_id", *SCHOOL_TRACKED, "start_date", "end_date", "current_flag")


def school_scd2_daily_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every school change batch replayed through the type 2 merge, in batch order."""
    return school_daily_replay_from(read_table(spark, base, "school_change"))


# ---------------------------------------------------------------- students from the change feed

def student_history_from(student_change: DataFrame) -> DataFrame:
    """Type 2 versions of each student's name and e-mail from the change feed."""
    rows = distinct_changes(student_change).where(F.upper("operation") != "D")
    versions = versions_from_changes(rows, ["student_usi"], "changed_at", ["change_id"], STUDENT_TRACKED)
    return versions.select("student_usi", *STUDENT_TRACKED, "start_ts", "end_ts", "current_flag")


def student_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """All versions of each student's name and e-mail, ranges from change times."""
    return student_history_from(read_table(spark, base, "student_change"))


def student_state_from(student_change: DataFrame) -> DataFrame:
    """Current attributes after replaying every change of each key, deletes included.

    An insert or update sets all attributes and a delete removes the key, so the state after
    the last change depends only on that change: the latest change per key (by changed_at,
    then change_id) decides, found with one partially aggregated max per key.
    """
    rows = distinct_changes(student_change).select("student_usi", "changed_at", "change_id", "operation", *STUDENT_STATE)
    last = latest_per_key(rows, ["student_usi"], ["changed_at", "change_id"])
    return (last.where(F.upper("operation") != "D")
            .select("student_usi", *STUDENT_STATE, F.col("changed_at").alias("last_changed_at")))


def student_state_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """The current state of every student present after its last change."""
    return student_state_from(read_table(spark, base, "student_change"))


# ---------------------------------------------------------------- enrollments

ENROLLMENT_ORDER = ["last_modified", "extracted_at"]


# Extract columns an upsert reads; the others are pruned at the scan.
UPSERT_COLUMNS = ["student_usi", "school_id", "enrollment_status", "entry_date", "school_year"]


def enrollment_target(rows: DataFrame) -> DataFrame:
    """Upsert target: the latest version of each key, stamped with its extract time."""
    latest = latest_per_key(rows.select("enrollment_id", *ENROLLMENT_ORDER, *UPSERT_COLUMNS), ["enrollment_id"],
                            ENROLLMENT_ORDER)
    return latest.select("enrollment_id", "student_usi", "school_id", "enrollment_status",
                         F.col("entry_date").alias("enrollment_date"), F.col("extracted_at").alias("last_updated"),
                         "school_year")


def enrollment_upsert_from(enrollment: DataFrame, batch: str, clock, with_year: bool = False) -> DataFrame:
    """The enrollment target after upserting one extract batch (status and date only).

    The target is the latest version per key of all batches before ``batch``; the source is
    the latest version per key within ``batch``. With ``with_year`` the school year is carried
    and a matched key also takes the source's school year.
    """
    return upsert_enrollments(enrollment_before(enrollment, batch, with_year), enrollment, batch, clock)


def enrollment_before(enrollment: DataFrame, batch: str, with_year: bool = False) -> DataFrame:
    """The enrollment target as the batches before ``batch`` left it."""
    return enrollment_target(enrollment.where(F.col("batch_id") < batch)).select(
        "enrollment_id", "student_usi", "school_id", "enrollment_status", "enrollment_date",
        *(["school_year"] if with_year else []), "last_updated")


def upsert_enrollments(target: DataFrame, enrollment: DataFrame, batch: str, clock) -> DataFrame:
    """``target`` after upserting the latest version of each key in ``batch``."""
    source = enrollment_target(enrollment.where(F.col("batch_id") == batch)).select(*target.columns)
    update = [c for c in ("enrollment_status", "enrollment_date", "school_year") if c in target.columns]
    return scd1_merge(target, source, ["enrollment_id"], update, _ts(clock)).select(*target.columns)


def enrollment_incremental_upsert(spark: SparkSession, base: str, batch: str | None = None,
                                  clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """One daily extract batch upserted into the stored enrollment target (the busiest by default)."""
    enrollment = read_table(spark, base, "enrollment")
    batch = batch or busiest_batch(enrollment)
    return merge_into_new_table(spark, "enrollment", enrollment_before(enrollment, batch),
                                lambda stored: upsert_enrollments(stored, enrollment, batch, clock))


def enrollment_history_from(enrollment: DataFrame) -> DataFrame:
    """Type 2 versions of each enrollment's status and entry date from every extract row."""
    versions = versions_from_changes(enrollment, ["enrollment_id"], "last_modified", ["extracted_at"],
                                     ["enrollment_status", "entry_date"], carry=["student_usi", "school_id"])
    return versions.select("enrollment_id", "student_usi", "school_id", "enrollment_status",
                           F.col("entry_date").alias("enrollment_date"), "start_ts", "end_ts", "current_flag")


def enrollment_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """All versions of each enrollment, ranges taken from last_modified."""
    return enrollment_history_from(read_table(spark, base, "enrollment"))


def enrollment_replay_from(enrollment: DataFrame) -> DataFrame:
    """The target left by upserting every batch in ascending order, each at its own clock.

    The first batch holding a key inserts it, so its student and school come from that batch's
    latest version; every later batch overwrites status and date, so those come from the last
    batch holding the key, stamped with that batch's clock (its greatest extract time). This
    closed form is a few partially aggregated group-bys instead of one merge per batch.
    """
    per_batch = latest_per_key(
        enrollment.select("enrollment_id", "batch_id", "last_modified", "extracted_at", "student_usi", "school_id",
                          "enrollment_status", "entry_date"),
        ["enrollment_id", "batch_id"], ENROLLMENT_ORDER)
    per_key = per_batch.groupBy("enrollment_id").agg(
        F.min(F.struct("batch_id", "student_usi", "school_id")).alias("_first"),
        F.max(F.struct("batch_id", "enrollment_status", "entry_date")).alias("_last"))
    # One row per batch: bounded by the number of batches, so Spark may broadcast it.
    clocks = enrollment.groupBy("batch_id").agg(F.max("extracted_at").alias("last_updated"))
    return (per_key.join(clocks, F.col("_last.batch_id") == clocks["batch_id"], "left")
            .select("enrollment_id", F.col("_first.student_usi").alias("student_usi"),
                    F.col("_first.school_id").alias("school_id"),
                    F.col("_last.enrollment_status").alias("enrollment_status"),
                    F.col("_last.entry_date").alias("enrollment_date"), "last_updated"))


def enrollment_state_replay(spark: SparkSession, base: str) -> DataFrame:
    """The final enrollment state after replaying every daily batch in order."""
    return enrollment_replay_from(read_table(spark, base, "enrollment"))


# ---------------------------------------------------------------- stored tables

def publish_merge(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Merge into a stored table: read it, apply ``merge``, stage the new state, replace it.

    The new full state is written to a staged copy first, so the stored table is never the
    source of its own overwrite and stays whole when the merge fails. Returns the rows stored.
    """
    return overwrite_parquet(spark, merge(spark.read.parquet(path)), path)


def merge_into_new_table(spark: SparkSession, name: str, target: DataFrame,
                         merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store ``target`` in the session's shared folder, merge into it there and return the stored rows."""
    path = scratch_path(spark, name)
    write_counted(target, path)
    publish_merge(spark, path, merge)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL

_LATEST_TIEBREAK = """student_usi DESC NULLS LAST, school_id DESC NULLS LAST, enrollment_status DESC NULLS LAST,
  entry_date DESC NULLS LAST, school_year DESC NULLS LAST"""

STUDENT_SCD1_MERGE_SQL = """
WITH b AS (SELECT batch_id FROM student_change GROUP BY batch_id ORDER BY COUNT(*) DESC, batch_id DESC LIMIT 1),
src AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM student_change WHERE batch_id = (SELECT batch_id FROM b) AND upper(operation) IN ('I', 'U'))
) WHERE rn = 1)
SELECT COALESCE(t.student_usi, s.student_usi) AS student_usi,
       CASE WHEN s.student_usi IS NOT NULL THEN s.first_name ELSE t.first_name END AS first_name,
       CASE WHEN s.student_usi IS NOT NULL THEN s.last_surname ELSE t.last_surname END AS last_surname,
       CASE WHEN s.student_usi IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.student_usi IS NOT NULL THEN TIMESTAMP '2024-08-01 00:00:00' ELSE t.last_modified AT TIME ZONE 'UTC' END AS last_updated
FROM student t FULL OUTER JOIN src s ON t.student_usi = s.student_usi
"""

SCHOOL_SCD2_MERGE_SQL = """
WITH b AS (SELECT batch_id FROM school_change GROUP BY batch_id ORDER BY COUNT(*) DESC, batch_id DESC LIMIT 1),
t AS (SELECT school_id, name_of_institution, address, CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS start_date FROM school),
s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id ORDER BY effective_date DESC, change_id DESC) AS rn
      FROM school_change WHERE batch_id = (SELECT batch_id FROM b)) WHERE rn = 1),
j AS (SELECT t.school_id AS t_id, s.school_id AS s_id, t.name_of_institution AS tn, t.address AS ta, t.start_date AS ts,
             s.name_of_institution AS sn, s.address AS sa,
             (t.school_id IS NOT NULL AND s.school_id IS NOT NULL AND (t.name_of_institution IS DISTINCT FROM s.name_of_institution
              OR t.address IS DISTINCT FROM s.address)) AS changed
      FROM t FULL OUTER JOIN s ON t.school_id = s.school_id)
SELECT t_id AS school_id, tn AS name_of_institution, ta AS address, ts AS start_date, NULL::DATE AS end_date,
       1 AS current_flag FROM j WHERE t_id IS NOT NULL AND NOT changed
UNION ALL SELECT t_id, tn, ta, ts, DATE '2024-08-01', 0 FROM j WHERE changed AND ts < DATE '2024-08-01'
UNION ALL SELECT COALESCE(t_id, s_id), sn, sa, DATE '2024-08-01', NULL::DATE, 1 FROM j WHERE changed OR t_id IS NULL
"""

SCHOOL_HISTORY_BACKFILL_SQL = """
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id, effective_date ORDER BY change_id DESC) AS rn
           FROM school_change) WHERE rn = 1),
o AS (SELECT *, ROW_NUMBER() OVER w AS k, LAG(name_of_institution) OVER w AS pn, LAG(address) OVER w AS pa
      FROM c WINDOW w AS (PARTITION BY school_id ORDER BY effective_date)),
v AS (SELECT school_id, name_of_institution, address, effective_date AS start_date FROM o
      WHERE k = 1 OR pn IS DISTINCT FROM name_of_institution OR pa IS DISTINCT FROM address)
SELECT school_id, name_of_institution, address, start_date,
       LEAD(start_date) OVER (PARTITION BY school_id ORDER BY start_date) AS end_date,
       CASE WHEN LEAD(start_date) OVER (PARTITION BY school_id ORDER BY start_date) IS NULL THEN 1 ELSE 0 END AS current_flag
FROM v
"""

SCHOOL_HISTORY_AS_OF_SQL = """
SELECT school_id, name_of_institution, address, start_date FROM (""" + SCHOOL_HISTORY_BACKFILL_SQL + """)
WHERE start_date <= DATE '2022-01-01' AND (end_date IS NULL OR DATE '2022-01-01' < end_date)
"""

STUDENT_HISTORY_BACKFILL_SQL = """
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi, changed_at ORDER BY change_id DESC) AS rn
           FROM (SELECT DISTINCT * FROM student_change WHERE upper(operation) <> 'D')) WHERE rn = 1),
o AS (SELECT *, ROW_NUMBER() OVER w AS k, LAG(first_name) OVER w AS p1, LAG(last_surname) OVER w AS p2, LAG(email) OVER w AS p3
      FROM c WINDOW w AS (PARTITION BY student_usi ORDER BY changed_at)),
v AS (SELECT student_usi, first_name, last_surname, email, changed_at AS start_ts FROM o
      WHERE k = 1 OR p1 IS DISTINCT FROM first_name OR p2 IS DISTINCT FROM last_surname OR p3 IS DISTINCT FROM email)
SELECT student_usi, first_name, last_surname, email, start_ts,
       LEAD(start_ts) OVER (PARTITION BY student_usi ORDER BY start_ts) AS end_ts,
       CASE WHEN LEAD(start_ts) OVER (PARTITION BY student_usi ORDER BY start_ts) IS NULL THEN 1 ELSE 0 END AS current_flag
FROM v
"""

STUDENT_STATE_FROM_CHANGES_SQL = """
SELECT student_usi, first_name, last_surname, email, sex, city, changed_at AS last_changed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM student_change)
) WHERE rn = 1 AND upper(operation) <> 'D'
"""

ENROLLMENT_INCREMENTAL_UPSERT_SQL = """
WITH b AS (SELECT batch_id FROM enrollment GROUP BY batch_id ORDER BY COUNT(*) DESC, batch_id DESC LIMIT 1),
t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC, extracted_at DESC,
      """ + _LATEST_TIEBREAK + """) AS rn FROM enrollment WHERE batch_id < (SELECT batch_id FROM b)) WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY last_modified DESC, extracted_at DESC,
      """ + _LATEST_TIEBREAK + """) AS rn FROM enrollment WHERE batch_id = (SELECT batch_id FROM b)) WHERE rn = 1)
SELECT COALESCE(t.enrollment_id, s.enrollment_id) AS enrollment_id,
       CASE WHEN t.enrollment_id IS NOT NULL THEN t.student_usi ELSE s.student_usi END AS student_usi,
       CASE WHEN t.enrollment_id IS NOT NULL THEN t.school_id ELSE s.school_id END AS school_id,
       CASE WHEN s.enrollment_id IS NOT NULL THEN s.enrollment_status ELSE t.enrollment_status END AS enrollment_status,
       CASE WHEN s.enrollment_id IS NOT NULL THEN s.entry_date ELSE t.entry_date END AS enrollment_date,
       CASE WHEN s.enrollment_id IS NOT NULL THEN TIMESTAMP '2024-08-01 00:00:00' ELSE t.extracted_at AT TIME ZONE 'UTC' END
         AS last_updated
FROM t FULL OUTER JOIN s ON t.enrollment_id = s.enrollment_id
"""

ENROLLMENT_HISTORY_BACKFILL_SQL = """
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id, last_modified ORDER BY extracted_at DESC,
             enrollment_status DESC NULLS LAST, entry_date DESC NULLS LAST, student_usi DESC NULLS LAST,
             school_id DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1),
o AS (SELECT *, ROW_NUMBER() OVER w AS k, LAG(enrollment_status) OVER w AS p1, LAG(entry_date) OVER w AS p2
      FROM c WINDOW w AS (PARTITION BY enrollment_id ORDER BY last_modified)),
v AS (SELECT enrollment_id, student_usi, school_id, enrollment_status, entry_date AS enrollment_date, last_modified AS start_ts
      FROM o WHERE k = 1 OR p1 IS DISTINCT FROM enrollment_status OR p2 IS DISTINCT FROM entry_date)
SELECT *, LEAD(start_ts) OVER (PARTITION BY enrollment_id ORDER BY start_ts) AS end_ts,
       CASE WHEN LEAD(start_ts) OVER (PARTITION BY enrollment_id ORDER BY start_ts) IS NULL THEN 1 ELSE 0 END AS current_flag
FROM v
"""

SCHOOL_SCD2_DAILY_REPLAY_SQL = """
WITH pb AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id, batch_id ORDER BY effective_date DESC,
             change_id DESC) AS rn FROM school_change) WHERE rn = 1),
o AS (SELECT *, ROW_NUMBER() OVER w AS k, LAG(name_of_institution) OVER w AS pn, LAG(address) OVER w AS pa
      FROM pb WINDOW w AS (PARTITION BY school_id ORDER BY batch_id)),
kept AS (SELECT *, CAST(strptime(right(batch_id, 8), '%Y%m%d') AS DATE) AS start_date FROM o
         WHERE k = 1 OR pn IS DISTINCT FROM name_of_institution OR pa IS DISTINCT FROM address),
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id, start_date ORDER BY batch_id DESC) AS r2 FROM kept)
      WHERE r2 = 1)
SELECT school_id, name_of_institution, address, start_date,
       LEAD(start_date) OVER (PARTITION BY school_id ORDER BY start_date) AS end_date,
       CASE WHEN LEAD(start_date) OVER (PARTITION BY school_id ORDER BY start_date) IS NULL THEN 1 ELSE 0 END AS current_flag
FROM d
"""

ENROLLMENT_STATE_REPLAY_SQL = """
WITH pb AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id, batch_id ORDER BY last_modified DESC,
             extracted_at DESC, student_usi DESC NULLS LAST, school_id DESC NULLS LAST, enrollment_status DESC NULLS LAST,
             entry_date DESC NULLS LAST) AS rn FROM enrollment) WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY batch_id) AS r FROM pb) WHERE r = 1),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrollment_id ORDER BY batch_id DESC) AS r FROM pb) WHERE r = 1),
clk AS (SELECT batch_id, MAX(extracted_at) AS t FROM enrollment GROUP BY batch_id)
SELECT f.enrollment_id, f.student_usi, f.school_id, l.enrollment_status, l.entry_date AS enrollment_date,
       clk.t AS last_updated
FROM f JOIN l ON l.enrollment_id = f.enrollment_id JOIN clk ON clk.batch_id = l.batch_id
"""
