"""Keep the stored layered tables up to date with each day's arrivals, without rebuilding them.

For every table a day's run works out the keys whose rows may change, computes those rows alone and
compares them with the stored ones. The differences are written down first and then applied, so a
run that stops half-way applies the same differences when it resumes. What changed in one table
decides which keys the tables that read it look at.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.audit import PIPELINE_END, PIPELINE_START, STEP_END, STEP_FAIL, STEP_START, RunLog
from terrace.operators.bronze import bronze_entity
from terrace.operators.quality import evaluate_counts, raise_on_failures
from terrace.operators.star import dense_ids
from terrace.plans.flows import SOURCE_TABLES, Step, medallion_steps
from terrace.plans.star import enrollment_fact_from, school_dimension_from, student_dimension_from
from terrace.plans.vault import enrollment_link_from, school_hub_from, student_hub_from, student_satellite_from
from terrace.session import scratch_path
from terrace.sources.tables import overwrite_table, path_exists, read_table, write_counted

# When a source row arrives.
ARRIVAL = {"student": "last_modified", "school": "last_modified", "student_change": "loaded_at", "school_change": "received_at",
           "landing_file": "received_at", "enrollment": "extracted_at"}
DEFAULT_DAY = dt.date(2024, 3, 18)
KEYS = {"bronze_students": ["file_id", "record_no"], "bronze_schools": ["file_id", "record_no"], "hub_student": ["student_usi"],
        "hub_school": ["school_id"], "link_enrollment": ["student_usi", "school_id"], "sat_student_demographics": ["change_id"],
        "dim_student": ["student_usi"], "dim_school": ["school_id"], "fact_enrollment": ["enrollment_id"]}
RESULT = "table_name string, layer string, status string, added bigint, changed bigint, removed bigint, rows_after bigint"


def arrived(sources: dict[str, DataFrame], first: dt.date | None, last: dt.date) -> dict[str, DataFrame]:
    """Source rows that arrived from day ``first`` (None: ever) to day ``last``, by UTC dates."""
    start = lambda day: F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))
    out = {}
    for name, rows in sources.items():
        at = F.col(ARRIVAL[name])
        until = at < start(last + dt.timedelta(days=1))
        out[name] = rows.where(until if first is None else until & (at >= start(first)))
    return out


@dataclass
class Day:
    """A day's arrivals, everything that has arrived by then, and the stored tables."""

    date: dt.date
    new: dict[str, DataFrame]
    all: dict[str, DataFrame]
    stored: dict[str, DataFrame]

    def new_keys(self, hub: str) -> DataFrame:
        """Keys that a hub has gained on this day."""
        return self.stored[hub].where(F.col("load_date") == self.date).select(*KEYS[hub])


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys.distinct(), keys.columns, "left_semi").select(rows.columns)


# Each of these gives the stored rows that may change, and what they should be now.

def _files(entity: str, table: str) -> Callable[[Day], tuple[DataFrame, DataFrame]]:
    def rows(day: Day) -> tuple[DataFrame, DataFrame]:
        files = day.new["landing_file"]
        return _only(day.stored[table], files.select("file_id")), bronze_entity(files, entity)
    return rows


def _hub(table: str, build: Callable, *sources: str) -> Callable[[Day], tuple[DataFrame, DataFrame]]:
    def rows(day: Day) -> tuple[DataFrame, DataFrame]:
        # A stored key keeps its first date.
        old = day.stored[table].where(F.col("load_date") < day.date).select(*KEYS[table])
        today = build(*[day.new[s] for s in sources]).join(old, KEYS[table], "left_anti")
        return day.stored[table].where(F.col("load_date") == day.date), today
    return rows


def _link(day: Day) -> tuple[DataFrame, DataFrame]:
    students, schools = day.new_keys("hub_student"), day.new_keys("hub_school")
    link, everything = day.stored["link_enrollment"], day.all["enrollment"].select("student_usi", "school_id", "extracted_at")
    # Pairs seen earlier wait for both keys to reach their hubs.
    waited = _only(everything, students).unionAll(_only(everything, schools))
    first_seen = day.new["enrollment"].select(everything.columns).join(
        link.where(F.col("load_date") < day.date).select(*KEYS["link_enrollment"]), KEYS["link_enrollment"], "left_anti")
    today = enrollment_link_from(waited.unionAll(first_seen.select(everything.columns)), day.stored["hub_student"], day.stored["hub_school"])
    return _only(link, today.select(*KEYS["link_enrollment"])), today


def _satellite(day: Day) -> tuple[DataFrame, DataFrame]:
    # A late change can make its successor a change, or a repetition, so histories are compared whole.
    students = day.new["student_change"].select("student_usi")
    return (_only(day.stored["sat_student_demographics"], students),
            student_satellite_from(_only(day.all["student_change"], students)))


def _ids(stored: DataFrame, keys: DataFrame, id_col: str) -> DataFrame:
    """Stored ids of ``keys``; keys without one continue from the largest."""
    known = _only(stored, keys).select(*keys.columns, id_col)
    top = stored.agg(F.max(id_col)).first()[0] or 0
    return known.unionAll(dense_ids(keys.join(known, keys.columns, "left_anti"), keys.columns, id_col, top + 1)[0])


def _dim_student(day: Day) -> tuple[DataFrame, DataFrame]:
    touched = day.new_keys("hub_student").union(day.new["student_change"].select("student_usi"))
    keys = _only(day.stored["hub_student"].select("student_usi"), touched)
    stored = day.stored["dim_student"]
    return _only(stored, keys), student_dimension_from(
        keys, _only(day.stored["sat_student_demographics"], keys), _ids(stored, keys, "dim_student_id"))


def _dim_school(day: Day) -> tuple[DataFrame, DataFrame]:
    touched = day.new_keys("hub_school").union(day.new["school"].select("school_id"))
    keys = _only(day.stored["hub_school"].select("school_id"), touched)
    stored = day.stored["dim_school"]
    return _only(stored, keys), school_dimension_from(keys, _only(day.all["school"], keys), _ids(stored, keys, "dim_school_id"))


def _fact(day: Day) -> tuple[DataFrame, DataFrame]:
    everything = day.all["enrollment"]
    ids = day.new["enrollment"].select("enrollment_id")
    for hub in ("hub_student", "hub_school"):  # facts that had no dimension row to refer to
        ids = ids.union(_only(everything.select("enrollment_id", *KEYS[hub]), day.new_keys(hub)).select("enrollment_id"))
    return _only(day.stored["fact_enrollment"], ids), enrollment_fact_from(
        _only(everything, ids), day.stored["dim_student"], day.stored["dim_school"])


UPDATES: dict[str, Callable[[Day], tuple[DataFrame, DataFrame]]] = {
    "bronze_students": _files("student", "bronze_students"),
    "bronze_schools": _files("school", "bronze_schools"),
    "hub_student": _hub("hub_student", student_hub_from, "student", "student_change"),
    "hub_school": _hub("hub_school", school_hub_from, "school", "school_change"),
    "link_enrollment": _link,
    "sat_student_demographics": _satellite,
    "dim_student": _dim_student,
    "dim_school": _dim_school,
    "fact_enrollment": _fact,
}


def differences(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that were added, changed or removed between two tables with unique keys.

    Returns ``change`` and ``row``: the new row, or the old one of a removed key.
    """
    side = lambda df, name: df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                                      F.struct(*[F.col(c) for c in before.columns]).alias(name))
    same = reduce(and_, (F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys))
    joined = side(before, "old").join(side(after, "new"), same, "full_outer")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return joined.select(change.alias("change"), F.coalesce("new", "old").alias("row")).where("change IS NOT NULL")


def _applied(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` after ``changes``; applying them again changes nothing."""
    touched = changes.select(*[F.col("row")[k].alias(k) for k in keys])
    return stored.join(touched, keys, "left_anti").select(stored.columns).unionAll(
        changes.where("change <> 'removed'").select("row.*").select(stored.columns))


def build_layers(spark: SparkSession, sources: dict[str, DataFrame], lake: str, fmt: str = "parquet") -> None:
    """Build all layered tables from scratch under ``<lake>/<layer>/<table>``."""
    tables = dict(sources)
    for step in medallion_steps():
        path = f"{lake}/{step.layer}/{step.table}"
        overwrite_table(spark, step.build(tables), path, fmt=fmt)
        tables[step.table] = spark.read.format(fmt).load(path)


def _update(spark: SparkSession, step: Step, day: Day, path: str, run: str, fmt: str, resume: bool) -> tuple:
    """Bring one table up to date; returns (added, changed, removed, rows after) and failed late checks."""
    keys, pending = KEYS[step.table], f"{run}/{step.table}"
    if not (resume and path_exists(spark, f"{pending}/_SUCCESS")):
        write_counted(differences(*UPDATES[step.table](day), keys), pending)
    changes, stored = spark.read.parquet(pending), day.stored[step.table]
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    if counts:
        after = _applied(stored, changes, keys)
        if step.checks:
            raise_on_failures(evaluate_counts(after, step.checks), step.table)
        if set(counts) == {"added"}:
            new = changes.select("row.*").join(stored.select(*keys), keys, "left_anti").select(stored.columns)
            write_counted(new, path, "append", fmt)
        else:
            overwrite_table(spark, after, path, fmt=fmt)
    now = spark.read.format(fmt).load(path)
    late = evaluate_counts(now, step.late_checks).where("not passed").collect() if step.late_checks else []
    error = "; ".join(f"{r['check']}: {r['observed']} {r['operator']} {r['expected']}" for r in late)
    return tuple(counts.get(c, 0) for c in ("added", "changed", "removed")) + (now.count(),), error


def update_layers(spark: SparkSession, sources: dict[str, DataFrame], lake: str, date: dt.date, audit_path: str | None,
                  fmt: str = "parquet", resume: bool = False, pipeline_name: str = "sis_daily") -> list[tuple]:
    """Load the arrivals of ``date`` into the tables stored under ``lake``.

    Afterwards each table equals a full build from all rows that arrived by then, except that stored
    dimension ids stay and new keys continue from the largest. Running a day again changes nothing.
    Days must be loaded in order. Returns (table, layer, status, added, changed, removed, rows after)
    per table; the numbers are None where a check or a step before it failed. With ``resume``, tables
    that a stopped run of the day finished are not touched again.
    """
    batch = f"day_{date:%Y%m%d}"
    run = f"{lake}/_daily/{batch}"
    log = RunLog(spark, audit_path, batch, pipeline_name)
    log.log(PIPELINE_START)
    started, results, failed = time.monotonic(), [], set()
    day = Day(date, arrived(sources, date, date), arrived(sources, None, date), {})
    steps = medallion_steps()
    for step in steps:
        day.stored[step.table] = spark.read.format(fmt).load(f"{lake}/{step.layer}/{step.table}")
    for step in steps:
        path, report = f"{lake}/{step.layer}/{step.table}", f"{run}/{step.table}-report"
        if resume and path_exists(spark, f"{report}/_SUCCESS"):
            results.append(tuple(spark.read.parquet(report).first()))
            continue
        if failed.intersection(step.depends_on):
            failed.add(step.table)
            results.append((step.table, step.layer, "skipped", None, None, None, None))
            continue
        log.log(STEP_START, step.audit_name)
        begun = time.monotonic()
        try:
            numbers, error = _update(spark, step, day, path, run, fmt, resume)
        except Exception as exc:
            numbers, error = (None,) * 4, str(exc)
            failed.add(step.table)
        log.log(STEP_FAIL if error else STEP_END, step.audit_name, time.monotonic() - begun, error or None)
        log.flush()
        results.append((step.table, step.layer, "failed" if error else "success", *numbers))
        if step.table not in failed:
            spark.createDataFrame(results[-1:], RESULT).coalesce(1).write.mode("overwrite").parquet(report)
            # The differences are settled; emptied, they keep no row that a table drops later.
            pending = f"{run}/{step.table}"
            spark.createDataFrame([], spark.read.parquet(pending).schema).write.mode("overwrite").parquet(pending)
            day.stored[step.table] = spark.read.format(fmt).load(path)
    log.log(PIPELINE_END, None, time.monotonic() - started)
    log.flush()
    return results


def layered_daily_run(spark: SparkSession, base: str, date: dt.date = DEFAULT_DAY) -> DataFrame:
    """What one day's arrivals change in each of the nine layered tables."""
    folder = scratch_path(spark, "daily_layers")
    sources = {name: read_table(spark, base, name) for name in SOURCE_TABLES}
    build_layers(spark, arrived(sources, None, date - dt.timedelta(days=1)), f"{folder}/lake")
    results = update_layers(spark, sources, f"{folder}/lake", date, f"{folder}/audit")
    return spark.createDataFrame(results, RESULT).drop("status")
