"""Jobs over the audit log of the ETL flows: runs, steps, restarts and appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.audit import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    append_events,
    flow_runs,
    pending_steps,
    step_durations,
    step_summary,
)
from terrace.session import scratch_path
from terrace.sources.tables import read_table

# Steps each kind of flow declares, in order; a flow's name ends with its kind.
MEDALLION_STEPS = ["students", "schools", "hub_student", "hub_school", "link_enrollment", "sat_student_demographics",
                   "dim_student", "dim_school", "fact_enrollment"]
BRONZE_ONLY_STEPS = ["bronze_load"]
DECLARED_STEPS = {"_medallion": MEDALLION_STEPS, "_bronze_only": BRONZE_ONLY_STEPS}

# Events appended by the audit-append job when the caller gives none: one small run.
SAMPLE_EVENTS = [
    ("manual_20240801", "manual_bronze_only", None, "PIPELINE_START", None, None),
    ("manual_20240801", "manual_bronze_only", "bronze_load", "STEP_START", None, None),
    ("manual_20240801", "manual_bronze_only", "bronze_load", "STEP_END", 1.5, None),
    ("manual_20240801", "manual_bronze_only", None, "PIPELINE_END", 2.0, None),
]
DEFAULT_CLOCK = dt.datetime(2024, 8, 1, 12, 0, 0)


def declared_steps(spark: SparkSession) -> DataFrame:
    """The declared steps as a small table (pipeline_suffix, step_name, step_order)."""
    rows = [(suffix, step, i + 1) for suffix, steps in DECLARED_STEPS.items() for i, step in enumerate(steps)]
    return spark.createDataFrame(rows, "pipeline_suffix string, step_name string, step_order int")


def audit_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, failures, final status, duration and last error of each step of each batch."""
    return step_summary(read_table(spark, base, "audit_event"))


def audit_flow_runs(spark: SparkSession, base: str) -> DataFrame:
    """Start, end, steps started and succeeded, and status of each run of each flow."""
    return flow_runs(read_table(spark, base, "audit_event"))


def restart_pending_steps(spark: SparkSession, base: str) -> DataFrame:
    """For each batch of each flow, the declared steps a restart must still run."""
    return pending_steps(read_table(spark, base, "audit_event"), declared_steps(spark))


def step_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Successes, failures and durations of successful attempts per flow step."""
    return step_durations(read_table(spark, base, "audit_event"))


def audit_event_append(spark: SparkSession, base: str, events: list[tuple] | None = None,
                       clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """A copy of the audit table after a run's events, stamped with ``clock``, were appended to it."""
    path = scratch_path(spark, "audit")
    read_table(spark, base, "audit_event").select(*AUDIT_COLUMNS).write.parquet(path)
    append_events(spark, path, SAMPLE_EVENTS if events is None else events, clock)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


AUDIT_RUN_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_event WHERE step_name IS NOT NULL),
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, pipeline_name, step_name
        ORDER BY timestamp DESC, CASE WHEN event = 'STEP_END' THEN 1 ELSE 0 END DESC, duration_sec DESC NULLS LAST) AS rn
      FROM e WHERE event IN ('STEP_END', 'STEP_FAIL')) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, pipeline_name, step_name
        ORDER BY timestamp DESC, error_message DESC NULLS LAST) AS rn FROM e WHERE event = 'STEP_FAIL') WHERE rn = 1),
g AS (SELECT batch_id, pipeline_name, step_name, CAST(COUNT(*) FILTER (WHERE event = 'STEP_START') AS BIGINT) AS attempts,
             CAST(COUNT(*) FILTER (WHERE event = 'STEP_FAIL') AS BIGINT) AS failures
      FROM e GROUP BY batch_id, pipeline_name, step_name)
SELECT g.batch_id, g.pipeline_name, g.step_name, g.attempts, g.failures,
       CASE WHEN f.event IS NULL THEN 'running' WHEN f.event = 'STEP_END' THEN 'success' ELSE 'failed' END AS status,
       f.duration_sec, l.error_message AS last_error
FROM g LEFT JOIN f USING (batch_id, pipeline_name, step_name) LEFT JOIN l USING (batch_id, pipeline_name, step_name)
"""

AUDIT_FLOW_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_event),
r AS (SELECT batch_id, pipeline_name, MIN(timestamp) FILTER (WHERE event = 'PIPELINE_START') AS started_at,
             MAX(timestamp) FILTER (WHERE event = 'PIPELINE_END') AS ended_at FROM e GROUP BY batch_id, pipeline_name),
s AS (SELECT DISTINCT batch_id, pipeline_name, step_name FROM e WHERE event = 'STEP_START' AND step_name IS NOT NULL),
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, pipeline_name, step_name
        ORDER BY timestamp DESC, CASE WHEN event = 'STEP_END' THEN 1 ELSE 0 END DESC) AS rn
      FROM e WHERE event IN ('STEP_END', 'STEP_FAIL')) WHERE rn = 1),
c AS (SELECT s.batch_id, s.pipeline_name, COUNT(*) AS started, COUNT(*) FILTER (WHERE f.event = 'STEP_END') AS succeeded
      FROM s LEFT JOIN f USING (batch_id, pipeline_name, step_name) GROUP BY s.batch_id, s.pipeline_name)
SELECT r.batch_id, r.pipeline_name, r.started_at, r.ended_at, CAST(COALESCE(c.started, 0) AS BIGINT) AS steps_started,
       CAST(COALESCE(c.succeeded, 0) AS BIGINT) AS steps_succeeded,
       CASE WHEN r.ended_at IS NULL THEN 'incomplete' WHEN COALESCE(c.succeeded, 0) < COALESCE(c.started, 0) THEN 'failed'
            ELSE 'success' END AS status
FROM r LEFT JOIN c USING (batch_id, pipeline_name)
"""

RESTART_PENDING_STEPS_SQL = """
WITH d(suffix, step_name, step_order) AS (VALUES
  ('_medallion', 'students', 1), ('_medallion', 'schools', 2), ('_medallion', 'hub_student', 3),
  ('_medallion', 'hub_school', 4), ('_medallion', 'link_enrollment', 5), ('_medallion', 'sat_student_demographics', 6),
  ('_medallion', 'dim_student', 7), ('_medallion', 'dim_school', 8), ('_medallion', 'fact_enrollment', 9),
  ('_bronze_only', 'bronze_load', 1)),
r AS (SELECT DISTINCT batch_id, pipeline_name FROM audit_event)
SELECT r.batch_id, r.pipeline_name, d.step_name, CAST(d.step_order AS INTEGER) AS step_order
FROM r JOIN d ON r.pipeline_name LIKE '%' || d.suffix
WHERE NOT EXISTS (SELECT 1 FROM audit_event a WHERE a.batch_id = r.batch_id AND a.pipeline_name = r.pipeline_name
                  AND a.step_name = d.step_name AND a.event = 'STEP_END')
"""

STEP_DURATION_STATS_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_event WHERE step_name IS NOT NULL AND event IN ('STEP_END', 'STEP_FAIL'))
SELECT pipeline_name, step_name, CAST(COUNT(*) FILTER (WHERE event = 'STEP_END') AS BIGINT) AS successes,
       CAST(COUNT(*) FILTER (WHERE event = 'STEP_FAIL') AS BIGINT) AS failures,
       AVG(duration_sec) FILTER (WHERE event = 'STEP_END') AS mean_duration_sec,
       MAX(duration_sec) FILTER (WHERE event = 'STEP_END') AS max_duration_sec,
       COUNT(*) FILTER (WHERE event = 'STEP_FAIL') / COUNT(*) AS failure_rate
FROM e GROUP BY pipeline_name, step_name
"""

AUDIT_EVENT_APPEND_SQL = """
SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, batch_id, pipeline_name, step_name, event, duration_sec, error_message
FROM audit_event
UNION ALL
SELECT * FROM (VALUES
  (TIMESTAMP '2024-08-01 12:00:00', 'manual_20240801', 'manual_bronze_only', NULL, 'PIPELINE_START', NULL::DOUBLE, NULL),
  (TIMESTAMP '2024-08-01 12:00:00', 'manual_20240801', 'manual_bronze_only', 'bronze_load', 'STEP_START', NULL, NULL),
  (TIMESTAMP '2024-08-01 12:00:00', 'manual_20240801', 'manual_bronze_only', 'bronze_load', 'STEP_END', 1.5, NULL),
  (TIMESTAMP '2024-08-01 12:00:00', 'manual_20240801', 'manual_bronze_only', NULL, 'PIPELINE_END', 2.0, NULL))
"""
