"""Composed flows: the flat bronze flow and the nine-table medallion build, with audit.

A flow is a list of steps in dependency order. Each step writes its table as Parquet under
``<base_path>/<layer>/<table>`` through a staged copy, runs its checks on the staged copy,
and only then publishes. Later steps read the published tables, so every table is computed
once. A failed step marks the steps that depend on it as skipped.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.audit import PIPELINE_END, PIPELINE_START, STEP_END, STEP_FAIL, STEP_START, RunLog
from terrace.operators.bronze import bronze_entity
from terrace.operators.quality import CountCheck, evaluate_counts
from terrace.plans.bronze import checked_bronze_load
from terrace.plans.star import enrollment_fact_from, school_dimension_from, student_dimension_from
from terrace.plans.vault import enrollment_link_from, school_hub_from, student_hub_from, student_satellite_from
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_parquet, path_exists, read_table

SOURCE_TABLES = ["landing_file", "student", "student_change", "school", "school_change", "enrollment"]


@dataclass
class Step:
    """One table of a flow: how to build it from the published tables, and its checks.

    A table that fails ``checks`` is not published. ``late_checks`` run on the published table: when
    one fails, so does the step, but the table stays and steps that read it go on.
    """

    table: str
    layer: str
    build: Callable[[dict], DataFrame]
    depends_on: list[str] = field(default_factory=list)
    checks: list[CountCheck] = field(default_factory=list)
    late_checks: list[CountCheck] = field(default_factory=list)
    step_name: str | None = None

    @property
    def audit_name(self) -> str:
        """The step's name in the audit log (the table name unless declared otherwise)."""
        return self.step_name or self.table


def _count_rows() -> CountCheck:
    return CountCheck("row_count", F.count(F.lit(1)), ">", 0)


def medallion_steps() -> list[Step]:
    """The nine tables of the medallion flow in dependency order, with their checks.

    Extracts may hold exits recorded before entries. The fact keeps such rows for its readers, but
    its date check then fails the step.
    """
    return [
        Step("bronze_students", "bronze", lambda t: bronze_entity(t["landing_file"], "student"), [],
             [_count_rows(), CountCheck("not_null_student_usi", F.count_if(F.col("student_usi").isNull()), "==", 0)],
             step_name="students"),
        Step("bronze_schools", "bronze", lambda t: bronze_entity(t["landing_file"], "school"), [], [_count_rows()],
             step_name="schools"),
        Step("hub_student", "silver", lambda t: student_hub_from(t["student"], t["student_change"]), [],
             [CountCheck("unique_keys", F.count(F.lit(1)) - F.count_distinct("student_usi"), "==", 0)]),
        Step("hub_school", "silver", lambda t: school_hub_from(t["school"], t["school_change"])),
        Step("link_enrollment", "silver", lambda t: enrollment_link_from(t["enrollment"], t["hub_student"], t["hub_school"]),
             ["hub_student", "hub_school"]),
        Step("sat_student_demographics", "silver", lambda t: student_satellite_from(t["student_change"])),
        Step("dim_student", "gold", lambda t: student_dimension_from(t["hub_student"], t["sat_student_demographics"]),
             ["hub_student", "sat_student_demographics"],
             [CountCheck("not_null_dim_id", F.count_if(F.col("dim_student_id").isNull()), "==", 0)]),
        Step("dim_school", "gold", lambda t: school_dimension_from(t["hub_school"], t["school"]), ["hub_school"]),
        Step("fact_enrollment", "gold", lambda t: enrollment_fact_from(t["enrollment"], t["dim_student"], t["dim_school"]),
             ["dim_student", "dim_school"], [],
             [CountCheck("enrollment_before_graduation", F.count_if(F.col("enrollment_date") > F.col("graduation_date")),
                         "==", 0)]),
    ]


def finished_steps(spark: SparkSession, audit_path: str | None, batch_id: str, pipeline_name: str) -> set[str]:
    """Steps that logged STEP_END for this batch and flow in an earlier run."""
    if audit_path is None or not path_exists(spark, audit_path):
        return set()
    done = (spark.read.parquet(audit_path)
            .where((F.col("batch_id") == batch_id) & (F.col("pipeline_name") == pipeline_name)
                   & (F.col("event") == STEP_END))
            .select("step_name").distinct().collect())
    return {r[0] for r in done}


def run_steps(spark: SparkSession, steps: list[Step], sources: dict[str, DataFrame], base_path: str, log: RunLog,
              skip: set[str] | None = None) -> list[tuple]:
    """Run steps in order; returns (table, layer, status, rows written) per step.

    Steps in ``skip`` finished in an earlier run of the same batch: they are not rebuilt, and
    their published tables are read so later steps can use them.
    """
    tables = dict(sources)
    failed: set[str] = set()
    results = []
    for step in steps:
        if skip and step.audit_name in skip:
            tables[step.table] = spark.read.parquet(f"{base_path}/{step.layer}/{step.table}")
            results.append((step.table, step.layer, "finished", None))
            continue
        if any(d in failed for d in step.depends_on):
            failed.add(step.table)
            results.append((step.table, step.layer, "skipped", None))
            continue
        log.log(STEP_START, step.audit_name)
        t0 = time.monotonic()
        target = f"{base_path}/{step.layer}/{step.table}"

        def check(staged: DataFrame, step=step) -> None:
            if step.checks:
                bad = evaluate_counts(staged, step.checks).where(~F.col("passed")).collect()
                if bad:
                    raise ValueError("checks failed: " + ", ".join(f"{r['check']}={r['observed']}" for r in bad))

        try:
            rows = overwrite_parquet(spark, step.build(tables), target, check=check)
        except Exception as exc:
            log.log(STEP_FAIL, step.audit_name, time.monotonic() - t0, str(exc))
            log.flush()
            failed.add(step.table)
            results.append((step.table, step.layer, "failed", None))
            continue
        tables[step.table] = spark.read.parquet(target)
        late = evaluate_counts(tables[step.table], step.late_checks).where(~F.col("passed")).collect() if step.late_checks else []
        error = "checks failed: " + ", ".join(f"{r['check']}={r['observed']}" for r in late) if late else None
        log.log(STEP_FAIL if late else STEP_END, step.audit_name, time.monotonic() - t0, error)
        log.flush()  # a run that stops here resumes after this step
        results.append((step.table, step.layer, "failed" if late else "success", rows))
    return results


def build_medallion(spark: SparkSession, sources: dict[str, DataFrame], base_path: str, audit_path: str | None,
                    batch_id: str | None = None, pipeline_name: str = "sis_medallion", resume: bool = False,
                    steps: list[Step] | None = None) -> list[tuple]:
    """Build the nine layered tables under ``base_path`` with checks and audit events.

    With ``resume`` and an earlier run's ``batch_id``, steps that already finished (per the
    audit log) are skipped and their published tables read instead, so a restart runs only
    the remaining steps, in declared order, under the same batch id.
    """
    batch_id = batch_id or dt.datetime.now(dt.timezone.utc).strftime("auto_%Y%m%d_%H%M%S")
    skip = finished_steps(spark, audit_path, batch_id, pipeline_name) if resume else set()
    log = RunLog(spark, audit_path, batch_id, pipeline_name)
    log.log(PIPELINE_START)
    t0 = time.monotonic()
    results = run_steps(spark, steps or medallion_steps(), sources, base_path, log, skip)
    log.log(PIPELINE_END, None, time.monotonic() - t0)
    log.flush()
    return results


def medallion_build(spark: SparkSession, base: str) -> DataFrame:
    """The medallion flow over the stored tables; one row per built table with its rows."""
    folder = scratch_path(spark, "medallion")
    sources = {name: read_table(spark, base, name) for name in SOURCE_TABLES}
    results = build_medallion(spark, sources, f"{folder}/lake", f"{folder}/audit")
    return spark.createDataFrame([(t, layer, rows) for t, layer, _, rows in results],
                                 "table_name string, layer string, rows bigint")


FLOWS = ("bronze", "medallion")


def run_flow(spark: SparkSession, flow: str, sources: dict[str, DataFrame], base_path: str, audit_path: str | None,
             batch_id: str | None = None, resume: bool = False) -> list[tuple]:
    """Run a named flow and return (flow, step, step_order, status, rows) per declared step.

    With ``resume``, steps that the same batch already finished are not run again. Failed and
    skipped steps are reported too, without rows. Raises ``ValueError`` for an unknown flow before
    any step runs.
    """
    if flow not in FLOWS:
        raise ValueError(f"unknown flow {flow!r}; expected one of {', '.join(FLOWS)}")
    batch_id = batch_id or dt.datetime.now(dt.timezone.utc).strftime("auto_%Y%m%d_%H%M%S")
    if flow == "bronze" and resume and "bronze_load" in finished_steps(spark, audit_path, batch_id, "sis_bronze_only"):
        out = [(flow, "bronze_load", 1, "finished", None)]
    elif flow == "bronze":
        try:
            r = checked_bronze_load(spark, sources["landing_file"], f"{base_path}/bronze", audit_path, batch_id,
                                    pipeline_name="sis_bronze_only")
            out = [(flow, "bronze_load", 1, "success", r["rows"])]
        except RuntimeError:
            out = [(flow, "bronze_load", 1, "failed", None)]
    else:
        results = build_medallion(spark, sources, base_path, audit_path, batch_id, resume=resume)
        out = [(flow, t, i + 1, status, rows if status == "success" else None) for i, (t, _, status, rows) in enumerate(results)]
    return out


def run_named_flow(spark: SparkSession, base: str, flow: str = "bronze") -> DataFrame:
    """Run a named flow ('bronze' by default, or 'medallion') and report each step."""
    folder = scratch_path(spark, f"flow_{flow}")
    sources = {name: read_table(spark, base, name) for name in SOURCE_TABLES}
    rows = run_flow(spark, flow, sources, f"{folder}/lake", f"{folder}/audit")
    return spark.createDataFrame(rows, "flow string, step string, step_order int, status string, rows bigint")


def bronze_checked_load(spark: SparkSession, base: str) -> DataFrame:
    """The flat bronze flow with its write-check-retry step; one result row."""
    folder = scratch_path(spark, "bronze_flow")
    batch_id = dt.datetime.now(dt.timezone.utc).strftime("auto_%Y%m%d_%H%M%S")
    r = checked_bronze_load(spark, read_table(spark, base, "landing_file"), f"{folder}/bronze", f"{folder}/audit",
                            batch_id, pipeline_name="sis_bronze_only")
    return spark.createDataFrame([(r["step"], r["status"], r["attempts"], r["rows"], r["error"], r["duration_sec"])],
                                 "step string, status string, attempts int, rows bigint, error string, duration_sec double")
