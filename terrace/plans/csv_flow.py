"""A configured flow step: land a folder of CSV files, transform it with SQL, check it, publish it."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.audit import PIPELINE_END, PIPELINE_START, STEP_END, STEP_FAIL, STEP_START, RunLog
from terrace.operators.quality import evaluate_rules
from terrace.session import scratch_path
from terrace.sources.csv_folder import read_csv_folder
from terrace.sources.tables import remove_scratch, write_counted


@dataclass
class SqlCheck:
    """A query with one value, read from the view ``written``, compared with a literal in SQL syntax."""

    query: str
    operator: str
    expected: str


@dataclass
class CsvStep:
    """What a step does with the rows of its folder.

    ``sql`` reads them from the view ``source``. ``schema`` gives the columns their types.
    """

    folder: str
    target: str
    schema: str | None = None
    sql: str = "SELECT * FROM source"
    fmt: str = "parquet"
    mode: str = "overwrite"
    checks: list[SqlCheck] = field(default_factory=lambda: [SqlCheck("SELECT count(*) FROM written", ">", "0")])
    name: str = "csv_load"

    def __post_init__(self):
        if self.fmt not in ("parquet", "json") or self.mode not in ("overwrite", "append"):
            raise ValueError("fmt must be parquet or json, and mode overwrite or append")


def failed_checks(spark: SparkSession, written: DataFrame, checks: list[SqlCheck]) -> list[str]:
    """The checks that do not hold on ``written``; NULL, no row and broken SQL fail."""
    if not checks:
        return []
    written.createOrReplaceTempView("written")
    rules = [{"rule_id": i, "target_table": "written", "check_kind": "sql", "ref_column_or_arg": c.query,
              "operator": c.operator, "expected": c.expected, "severity": "error"} for i, c in enumerate(checks)]
    bad = evaluate_rules(spark, rules, {"written": written}).where("status <> 'pass'").collect()
    return [f"{checks[r.rule_id].query} is {r.observed}, not {checks[r.rule_id].operator} {checks[r.rule_id].expected}"
            for r in sorted(bad, key=lambda r: r.rule_id)]


def _attempt(spark: SparkSession, step: CsvStep) -> int:
    read_csv_folder(spark, step.folder, step.schema).createOrReplaceTempView("source")
    rows = spark.sql(step.sql)
    staged = scratch_path(spark, "csv")
    # JSON leaves NULL fields out, so the copy is read with the types that were written.
    copy = lambda: spark.read.schema(rows.schema).format(step.fmt).load(staged)
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if step.fmt == "json" else {}
    try:
        written = write_counted(rows, staged, fmt=step.fmt, options=options)
        bad = failed_checks(spark, copy(), step.checks)
        if bad:
            raise ValueError("checks failed: " + "; ".join(bad))
        copy().write.mode(step.mode).format(step.fmt).options(**options).save(step.target)
    finally:
        remove_scratch(spark, staged)
    return written


def run_csv_step(spark: SparkSession, step: CsvStep, audit_path: str | None, batch_id: str, retries: int = 3,
                 pipeline_name: str = "csv_folder") -> int:
    """Run the step and return the rows written; a failed attempt is retried up to ``retries`` times.

    Rows go to a copy first. Only if all checks pass on it is the target replaced or appended to;
    otherwise it stays as it was. Every attempt is logged. When all fail, ``RuntimeError`` is raised.
    """
    log = RunLog(spark, audit_path, batch_id, pipeline_name)
    log.log(PIPELINE_START)
    started, error, rows = time.monotonic(), None, None
    for _ in range(retries + 1):
        log.log(STEP_START, step.name)
        begun = time.monotonic()
        try:
            rows = _attempt(spark, step)
            log.log(STEP_END, step.name, time.monotonic() - begun)
            break
        except Exception as exc:
            error = exc
            log.log(STEP_FAIL, step.name, time.monotonic() - begun, str(exc))
    log.log(PIPELINE_END, None, time.monotonic() - started)
    log.flush()
    if rows is None:
        raise RuntimeError(f"{step.name} failed {retries + 1} times: {error}") from error
    return rows
