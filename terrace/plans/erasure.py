"""Erase students from the stored layered tables once their source has deleted them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.audit import PIPELINE_END, PIPELINE_START, STEP_END, STEP_FAIL, STEP_START, RunLog
from terrace.operators.history import latest_per_key
from terrace.plans.flows import SOURCE_TABLES, build_medallion
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_table, read_table

# Tables with personal rows, and the column that names the student. The fact goes first: it is found
# through the student dimension, so a run that stops in between can be repeated.
PERSONAL_TABLES = {
    "fact_enrollment": ("gold", "dim_student_id"),
    "dim_student": ("gold", "student_usi"),
    "sat_student_demographics": ("silver", "student_usi"),
    "link_enrollment": ("silver", "student_usi"),
    "hub_student": ("silver", "student_usi"),
    "bronze_students": ("bronze", "student_usi"),
}


def deleted_students(student_change: DataFrame) -> DataFrame:
    """Students whose last change, by time and change id, is a delete."""
    changes = student_change.select("student_usi", "changed_at", "change_id", "operation")
    last = latest_per_key(changes, ["student_usi"], ["changed_at", "change_id"])
    return last.where(F.upper("operation") == "D").select("student_usi")


def erase_students(spark: SparkSession, students: DataFrame, lake: str, audit_path: str | None, batch_id: str,
                   fmt: str = "parquet") -> list[tuple]:
    """Remove all rows of ``students`` (student_usi) from the tables under ``lake``.

    Returns (table, rows before, removed, rows after). A table without such rows is not written; the
    others are replaced, and the files that held the rows go with the old version. Other rows, NULL
    keys and stored ids stay as they are. The audit log gets counts, never a student's key.
    """
    log = RunLog(spark, audit_path, batch_id, "student_erasure")
    log.log(PIPELINE_START)
    started, results = time.monotonic(), []
    try:
        for table, (layer, key) in PERSONAL_TABLES.items():
            log.log(STEP_START, table)
            begun, path = time.monotonic(), f"{lake}/{layer}/{table}"
            rows, gone = spark.read.format(fmt).load(path), students.distinct()
            if key == "dim_student_id":
                gone = spark.read.format(fmt).load(f"{lake}/gold/dim_student").join(gone, "student_usi").select(key)
            try:
                before, removed = rows.count(), rows.select(key).join(gone, key, "left_semi").count()
                if removed:
                    overwrite_table(spark, rows.join(gone, key, "left_anti").select(rows.columns), path, fmt=fmt)
            except Exception:
                # An error's text may quote a row.
                log.log(STEP_FAIL, table, time.monotonic() - begun, "the table could not be replaced")
                raise
            log.log(STEP_END, table, time.monotonic() - begun, f"{removed} rows removed")
            results.append((table, before, removed, before - removed))
    finally:
        log.log(PIPELINE_END, None, time.monotonic() - started)
        log.flush()
    return results


def deleted_student_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Rows that go from each layered table when students deleted at the source are erased."""
    folder = scratch_path(spark, "erasure")
    build_medallion(spark, {name: read_table(spark, base, name) for name in SOURCE_TABLES}, f"{folder}/lake", f"{folder}/audit")
    results = erase_students(spark, deleted_students(read_table(spark, base, "student_change")), f"{folder}/lake",
                             f"{folder}/audit", folder.rsplit("-", 1)[-1])
    return spark.createDataFrame(results, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
