"""Loads into stored tables: once-per-batch loads, partition refreshes and the daily run.

These jobs write. Each takes the folder it writes to; the ``(spark, base)`` forms put their
stores in a fresh folder under the session's checkpoint directory and return what was stored.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.audit import PIPELINE_END, PIPELINE_START, STEP_END, STEP_FAIL, STEP_START, RunLog
from terrace.operators.history import latest_per_key, scd1_merge
from terrace.plans.enrollment import validate_enrollments
from terrace.plans.history import DEFAULT_CLOCK, UPSERT_COLUMNS, busiest_batch
from terrace.session import scratch_path
from terrace.sources.tables import path_exists, read_table, write_counted

STORE_COLUMNS = ["enrollment_id", "student_usi", "school_id", "enrollment_status", "enrollment_date", "school_year",
                 "last_updated"]


def representative_batches(enrollment: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` busiest batch ids, the first listed again: a load list with a repeat."""
    rows = (enrollment.groupBy("batch_id").agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.col("c").desc(), F.col("batch_id").desc()).limit(n).collect())
    ids = [r["batch_id"] for r in rows]
    return ids + ids[:1]


# ---------------------------------------------------------------- once-per-batch loads

def load_batch_once(spark: SparkSession, rows: DataFrame, store: str, batch_id: str,
                    log: RunLog | None = None) -> int:
    """Store a batch's rows in its own ``load_batch`` partition, replacing any earlier load.

    Dynamic partition overwrite rewrites only that partition, so repeating a batch adds no
    rows and leaves other batches untouched. Returns the rows stored.
    """
    stamped = rows.withColumn("load_batch", F.lit(batch_id))
    n = write_counted(stamped, store, mode="overwrite", partition_by=["load_batch"],
                      options={"partitionOverwriteMode": "dynamic"})
    if log:
        log.log("BATCH_LOADED", "load", None, f"{batch_id}: {n} rows")
    return n


def load_batches(spark: SparkSession, enrollment: DataFrame, batches: list[str], store: str,
                 audit_path: str | None = None) -> DataFrame:
    """Load each listed batch in order with ``load_batch_once``; return the store."""
    log = RunLog(spark, audit_path, "batch_load", "enrollment_batch_load")
    for b in batches:
        load_batch_once(spark, enrollment.where(F.col("batch_id") == b), store, b, log)
    log.flush()
    if not batches:
        return enrollment.limit(0).withColumn("load_batch", F.lit(None).cast("string"))
    return spark.read.parquet(store)


def batch_load_once(spark: SparkSession, base: str, batches: list[str] | None = None) -> DataFrame:
    """Enrollment batches loaded into a batch-partitioned store; repeats add no rows."""
    enrollment = read_table(spark, base, "enrollment")
    batches = batches or representative_batches(enrollment)
    folder = scratch_path(spark, "batch_load_once")
    return load_batches(spark, enrollment, batches, f"{folder}/store", f"{folder}/audit")


# ---------------------------------------------------------------- partition refresh

def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest version per enrollment in upsert form, with its school year."""
    needed = rows.select("enrollment_id", "last_modified", "extracted_at", *UPSERT_COLUMNS)
    latest = latest_per_key(needed, ["enrollment_id"], ["last_modified", "extracted_at"])
    return latest.select("enrollment_id", "student_usi", "school_id", "enrollment_status",
                         F.col("entry_date").alias("enrollment_date"), "school_year",
                         F.col("extracted_at").alias("last_updated"))


def write_store(df: DataFrame, store: str) -> int:
    """Write the enrollment store partitioned by school year, replacing it."""
    return write_counted(df.select(*STORE_COLUMNS), store, mode="overwrite", partition_by=["school_year"])


def refresh_partitions(spark: SparkSession, store: str, source: DataFrame, clock, only_years: list[int] | None = None,
                       log_path: str | None = None, batch_id: str | None = None) -> list[int]:
    """Upsert ``source`` (one row per key) into the store, rewriting only touched partitions.

    Touched school years are those of the source rows and the stored years of matched keys,
    so a key whose year changes is removed from its old partition and written to its new one.
    Only touched partitions are read in full and rewritten; a touched partition left without
    rows is replaced by an empty one. The new rows are stored under ``<store>_refresh`` before any
    partition is replaced, so ``only_years`` redoes failed partitions of the same batch from them,
    whatever was replaced since. Each partition's outcome, ``rewritten`` or ``failed``, is appended to
    ``log_path``; partitions are replaced together, so when the write fails all of them have failed.
    """
    pending = f"{store}_refresh/{batch_id or 'unnamed'}"
    years: list[int] = []

    def record(status: str, counts: dict) -> None:
        if log_path and years:
            outcomes = [(batch_id, int(y), status, int(counts.get(y, 0))) for y in years]
            spark.createDataFrame(outcomes, "batch_id string, school_year int, status string, rows bigint") \
                .coalesce(1).write.mode("append").parquet(log_path)

    try:
        if only_years is None or batch_id is None or not path_exists(spark, f"{pending}/years"):
            _prepare_refresh(spark, spark.read.parquet(store), source, clock, pending, years)
        years[:] = sorted(r[0] for r in spark.read.parquet(f"{pending}/years").collect()
                          if only_years is None or r[0] in only_years)
        if not years:
            return []
        new_rows = spark.read.parquet(f"{pending}/rows").where(F.col("school_year").isin(years))
        counts = {r["school_year"]: r["count"] for r in new_rows.groupBy("school_year").count().collect()}
        new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("school_year") \
            .parquet(store)
        for y in [y for y in years if y not in counts]:
            spark.createDataFrame([], new_rows.drop("school_year").schema).write.mode("overwrite") \
                .parquet(f"{store}/school_year={y}")
    except Exception:
        record("failed", {})
        raise
    record("rewritten", counts)
    return list(years)


def _prepare_refresh(spark: SparkSession, stored: DataFrame, source: DataFrame, clock, pending: str, years: list[int]) -> None:
    """Store the new rows of all touched partitions, then the list of those, in ``pending``."""
    keys = source.select("enrollment_id")
    # Matched keys may sit in any partition: find their years from two narrow columns only.
    matched_years = stored.select("enrollment_id", "school_year").join(keys, "enrollment_id", "left_semi")
    touched = source.select("school_year").union(matched_years.select("school_year")).distinct().collect()
    years[:] = sorted(r[0] for r in touched if r[0] is not None)
    # Whole rows are read from the touched partitions only (partition pruning on school_year).
    old = stored.where(F.col("school_year").isin(years)).select(*STORE_COLUMNS)
    merged = scd1_merge(old.join(keys, "enrollment_id", "left_semi").select(*STORE_COLUMNS), source.select(*STORE_COLUMNS),
                        ["enrollment_id"], ["enrollment_status", "enrollment_date", "school_year"], F.lit(clock).cast("timestamp"))
    kept = old.join(keys, "enrollment_id", "left_anti").select(*STORE_COLUMNS)
    kept.unionByName(merged.select(*STORE_COLUMNS)).write.mode("overwrite").partitionBy("school_year").parquet(f"{pending}/rows")
    spark.createDataFrame([(y,) for y in years], "school_year int").coalesce(1).write.mode("overwrite").parquet(f"{pending}/years")


def partition_refresh_run(spark: SparkSession, enrollment: DataFrame, batch: str, clock, store: str) -> tuple[DataFrame, list[int]]:
    """Build the store from batches before ``batch``, then refresh it with ``batch``."""
    write_store(latest_versions(enrollment.where(F.col("batch_id") < batch)), store)
    source = latest_versions(enrollment.where(F.col("batch_id") == batch))
    touched = refresh_partitions(spark, store, source, clock, log_path=store + "_refresh_log", batch_id=batch)
    return spark.read.parquet(store).select(*STORE_COLUMNS), touched


def enrollment_partition_refresh(spark: SparkSession, base: str, batch: str | None = None,
                                 clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """The school-year partitioned enrollment store after a daily batch refresh."""
    enrollment = read_table(spark, base, "enrollment")
    batch = batch or busiest_batch(enrollment)
    store = f"{scratch_path(spark, 'partition_refresh')}/enrollment_current"
    result, _ = partition_refresh_run(spark, enrollment, batch, clock, store)
    return result


# ---------------------------------------------------------------- the daily run

def daily_run(spark: SparkSession, enrollment: DataFrame, student: DataFrame, school: DataFrame, batch: str, clock,
              folder: str, audit_path: str | None = None) -> list[tuple]:
    """Load a batch once, validate it, refresh touched partitions; one result per step.

    The batch store, the quarantine and the partitioned current store all live under
    ``folder``; a rerun of the same batch rewrites the same partitions with the same rows, so
    only the audit table changes. The current store is created from earlier batches when it
    does not exist yet.
    """
    log = RunLog(spark, audit_path, batch, "enrollment_daily")
    log.log(PIPELINE_START)
    results = []

    def step(name, fn):
        log.log(STEP_START, name)
        t0 = time.monotonic()
        try:
            rows = fn()
        except Exception as exc:
            log.log(STEP_FAIL, name, time.monotonic() - t0, str(exc))
            log.log(PIPELINE_END)
            log.flush()
            raise
        log.log(STEP_END, name, time.monotonic() - t0)
        results.append((name, "success", int(rows)))

    batch_rows = enrollment.where(F.col("batch_id") == batch)
    step("load", lambda: load_batch_once(spark, batch_rows, f"{folder}/enrollment_batches", batch))
    loaded = spark.read.parquet(f"{folder}/enrollment_batches").where(F.col("load_batch") == batch).drop("load_batch")
    step("validate", lambda: write_counted(
        validate_enrollments(loaded, student, school).where(F.col("reasons").isNotNull()),
        f"{folder}/enrollment_quarantine/batch={batch}"))
    store = f"{folder}/enrollment_current"
    if not path_exists(spark, store):
        write_store(latest_versions(enrollment.where(F.col("batch_id") < batch)), store)
    touched: list[int] = []

    def refresh():
        touched.extend(refresh_partitions(spark, store, latest_versions(loaded), clock,
                                          log_path=store + "_refresh_log", batch_id=batch))
        return spark.read.parquet(store).count()

    step("refresh", refresh)
    results.append(("partitions", "success", len(touched)))
    log.log(PIPELINE_END)
    log.flush()
    return results


def daily_enrollment_run(spark: SparkSession, base: str, batch: str | None = None,
                         clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """One daily run for an enrollment batch (the busiest by default), reported per step."""
    enrollment = read_table(spark, base, "enrollment")
    batch = batch or busiest_batch(enrollment)
    folder = scratch_path(spark, "daily_run")
    results = daily_run(spark, enrollment, read_table(spark, base, "student"), read_table(spark, base, "school"), batch,
                        clock, folder, f"{folder}/audit")
    return spark.createDataFrame(results, "step string, status string, rows bigint")
