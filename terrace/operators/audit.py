"""The audit log: appending run events and reading runs, steps and failures back.

Events are rows ``(timestamp, batch_id, pipeline_name, step_name, event, duration_sec,
error_message)``. A flow writes each step's events in one append, and a failed append only
warns, so logging never fails the job that logs.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("timestamp timestamp, batch_id string, pipeline_name string, step_name string, event string, "
                "duration_sec double, error_message string")
AUDIT_COLUMNS = ["timestamp", "batch_id", "pipeline_name", "step_name", "event", "duration_sec", "error_message"]
EVENT_FIELDS = ["batch_id", "pipeline_name", "step_name", "event", "duration_sec", "error_message"]

PIPELINE_START, PIPELINE_END = "PIPELINE_START", "PIPELINE_END"
STEP_START, STEP_END, STEP_FAIL = "STEP_START", "STEP_END", "STEP_FAIL"


def events_frame(spark: SparkSession, events: list[tuple], clock: dt.datetime | None = None) -> DataFrame:
    """New events as rows stamped with ``clock`` (or each event's own time when it has one).

    ``events`` holds tuples ``(batch_id, pipeline_name, step_name, event, duration_sec,
    error_message)``, optionally with a seventh element: the event's time.
    """
    rows = []
    now = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for e in events:
        ts = e[6] if len(e) > 6 and e[6] is not None else now
        duration = None if e[4] is None else float(e[4])
        rows.append((ts, e[0], e[1], e[2], e[3], duration, e[5]))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append_events(spark: SparkSession, audit_path: str, events: list[tuple], clock: dt.datetime | None = None) -> bool:
    """Append a run's events to the audit table in one write; warn and return False on failure."""
    if not events:
        return True
    try:
        events_frame(spark, events, clock).coalesce(1).write.mode("append").parquet(audit_path)
        return True
    except Exception as exc:  # logging must never fail the job that logs
        warnings.warn(f"audit events could not be written to {audit_path}: {exc}", RuntimeWarning)
        return False


class RunLog:
    """Collects the events of a run and appends those since the last flush together."""

    def __init__(self, spark: SparkSession, audit_path: str | None, batch_id: str, pipeline_name: str):
        self.spark, self.audit_path = spark, audit_path
        self.batch_id, self.pipeline_name = batch_id, pipeline_name
        self.events: list[tuple] = []

    def log(self, event: str, step_name: str | None = None, duration_sec: float | None = None,
            error_message: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.events.append((self.batch_id, self.pipeline_name, step_name, event, duration_sec, error_message, now))

    def flush(self) -> bool:
        if self.audit_path is None:
            return True
        ok = append_events(self.spark, self.audit_path, self.events)
        if ok:
            self.events = []
        return ok


def _final_event(event: Column, ts: Column) -> Column:
    """Latest STEP_END or STEP_FAIL of a group (STEP_END wins an exact tie), as a struct."""
    is_final = event.isin(STEP_END, STEP_FAIL)
    return F.max(F.when(is_final, F.struct(ts.alias("ts"), (event == STEP_END).alias("is_end"),
                                           F.col("duration_sec").alias("duration_sec"))))


def step_summary(events: DataFrame) -> DataFrame:
    """Per (batch, pipeline, step): attempts, failures, final status, duration, last error.

    Exact repeated events count once. Aggregated per group, so the work spreads over batches.
    """
    e = events.distinct().where(F.col("step_name").isNotNull())
    agg = e.groupBy("batch_id", "pipeline_name", "step_name").agg(
        F.count_if(F.col("event") == STEP_START).alias("attempts"),
        F.count_if(F.col("event") == STEP_FAIL).alias("failures"),
        _final_event(F.col("event"), F.col("timestamp")).alias("_final"),
        F.max(F.when(F.col("event") == STEP_FAIL, F.struct("timestamp", "error_message"))).alias("_fail"))
    status = (F.when(F.col("_final").isNull(), F.lit("running"))
              .when(F.col("_final.is_end"), F.lit("success")).otherwise(F.lit("failed")))
    return agg.select("batch_id", "pipeline_name", "step_name", "attempts", "failures", status.alias("status"),
                      F.col("_final.duration_sec").alias("duration_sec"),
                      F.col("_fail.error_message").alias("last_error"))


def flow_runs(events: DataFrame) -> DataFrame:
    """Per (batch, pipeline): start, end, steps started and succeeded, and overall status."""
    e = events.distinct()
    per_step = e.groupBy("batch_id", "pipeline_name", "step_name").agg(
        F.min(F.when(F.col("event") == PIPELINE_START, F.col("timestamp"))).alias("_start"),
        F.max(F.when(F.col("event") == PIPELINE_END, F.col("timestamp"))).alias("_end"),
        F.count_if(F.col("event") == STEP_START).alias("_starts"),
        _final_event(F.col("event"), F.col("timestamp")).alias("_final"))
    is_step = F.col("step_name").isNotNull() & (F.col("_starts") > 0)
    runs = per_step.groupBy("batch_id", "pipeline_name").agg(
        F.min("_start").alias("started_at"), F.max("_end").alias("ended_at"),
        F.count_if(is_step).alias("steps_started"),
        F.count_if(is_step & F.coalesce(F.col("_final.is_end"), F.lit(False))).alias("steps_succeeded"))
    status = (F.when(F.col("ended_at").isNull(), F.lit("incomplete"))
              .when(F.col("steps_succeeded") < F.col("steps_started"), F.lit("failed")).otherwise(F.lit("success")))
    return runs.withColumn("status", status)


def pending_steps(events: DataFrame, declared: DataFrame) -> DataFrame:
    """Declared steps without a STEP_END for each (batch, pipeline) seen in the log.

    ``declared`` lists ``(pipeline_suffix, step_name, step_order)``; a pipeline matches the
    steps of the suffix its name ends with. A step that finished once is never listed again.
    """
    runs = events.select("batch_id", "pipeline_name").distinct()
    suffixes = [r["pipeline_suffix"] for r in declared.select("pipeline_suffix").distinct().collect()]
    suffix = F.lit(None).cast("string")
    for s in sorted(suffixes, key=len, reverse=True):
        suffix = F.when(F.col("pipeline_name").endswith(s), F.lit(s)).otherwise(suffix)
    candidates = runs.withColumn("pipeline_suffix", suffix).join(F.broadcast(declared), "pipeline_suffix")
    finished = events.where(F.col("event") == STEP_END).select("batch_id", "pipeline_name", "step_name").distinct()
    return (candidates.join(finished, ["batch_id", "pipeline_name", "step_name"], "left_anti")
            .select("batch_id", "pipeline_name", "step_name", F.col("step_order").cast("int")))


def step_durations(events: DataFrame) -> DataFrame:
    """Per (pipeline, step): successes, failures, mean and max successful duration, failure rate."""
    e = events.distinct().where(F.col("step_name").isNotNull() & F.col("event").isin(STEP_END, STEP_FAIL))
    ok_duration = F.when(F.col("event") == STEP_END, F.col("duration_sec"))
    agg = e.groupBy("pipeline_name", "step_name").agg(
        F.count_if(F.col("event") == STEP_END).alias("successes"),
        F.count_if(F.col("event") == STEP_FAIL).alias("failures"),
        F.avg(ok_duration).alias("mean_duration_sec"), F.max(ok_duration).alias("max_duration_sec"))
    return agg.withColumn("failure_rate", F.col("failures") / (F.col("failures") + F.col("successes")))
