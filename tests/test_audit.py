import datetime as dt
import os
import warnings

import pytest
from oracle import assert_same_bag, spark_rows
from pyspark.sql import functions as F

from terrace.operators.audit import append_events, step_summary
from terrace.plans import audit


@pytest.mark.parametrize("job,sql", [
    (audit.audit_run_summary, audit.AUDIT_RUN_SUMMARY_SQL),
    (audit.audit_flow_runs, audit.AUDIT_FLOW_RUNS_SQL),
    (audit.restart_pending_steps, audit.RESTART_PENDING_STEPS_SQL),
    (audit.step_duration_stats, audit.STEP_DURATION_STATS_SQL),
    (audit.audit_event_append, audit.AUDIT_EVENT_APPEND_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def _ev(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, batch_id string, pipeline_name string, step_name string, "
                                       "event string, duration_sec double, error_message string")


def test_step_summary_failure_then_success_and_failure_only(spark):
    t = [dt.datetime(2024, 1, 1, 0, 0, i) for i in range(10)]
    events = _ev(spark, [
        (t[0], "b", "p", "s1", "STEP_START", None, None), (t[1], "b", "p", "s1", "STEP_FAIL", 1.0, "boom"),
        (t[2], "b", "p", "s1", "STEP_START", None, None), (t[3], "b", "p", "s1", "STEP_END", 2.0, None),
        (t[3], "b", "p", "s1", "STEP_END", 2.0, None),
        (t[4], "b", "p", "s2", "STEP_START", None, None), (t[5], "b", "p", "s2", "STEP_FAIL", 3.0, "bad"),
        (t[6], "b", "p", "s3", "STEP_START", None, None),
    ])
    got = sorted(spark_rows(step_summary(events)), key=lambda r: r[2])
    assert got == [("b", "p", "s1", 2, 1, "success", 2.0, "boom"), ("b", "p", "s2", 1, 1, "failed", 3.0, "bad"),
                   ("b", "p", "s3", 1, 0, "running", None, None)]


def test_append_is_one_write_and_failure_only_warns(spark, tmp_dir):
    path = os.path.join(tmp_dir, "audit")
    events = [("b", "p", None, "PIPELINE_START", None, None), ("b", "p", None, "PIPELINE_END", 1, None)]
    assert append_events(spark, path, events, dt.datetime(2024, 1, 1))
    assert append_events(spark, path, events, dt.datetime(2024, 1, 2))
    assert spark.read.parquet(path).count() == 4
    blocker = os.path.join(tmp_dir, "not_a_dir")
    with open(blocker, "w") as f:
        f.write("x")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert not append_events(spark, os.path.join(blocker, "audit"), events)
    assert any("audit events could not be written" in str(w.message) for w in caught)


def test_a_killed_flow_resumes_after_its_last_finished_step(spark, tmp_dir):
    from terrace.plans.flows import Step, build_medallion

    ran = []

    def build(name, stop=False):
        def run(tables):
            ran.append(name)
            if stop:
                raise KeyboardInterrupt  # ends the run without any handler of the flow
            return spark.range(3)
        return run

    audit_path = tmp_dir + "/audit"
    with pytest.raises(KeyboardInterrupt):
        build_medallion(spark, {}, tmp_dir + "/lake", audit_path, "b1",
                        steps=[Step("one", "silver", build("one")), Step("two", "silver", build("two", stop=True))])
    results = build_medallion(spark, {}, tmp_dir + "/lake", audit_path, "b1", resume=True,
                              steps=[Step("one", "silver", build("one")), Step("two", "silver", build("two"))])
    assert ran == ["one", "two", "two"]
    assert [r[2] for r in results] == ["finished", "success"]


@pytest.mark.parametrize("literal", ["1e3", "1000L", "1000", "1000.", "+1.0E3", "1000BD"])
def test_rules_accept_every_numeric_literal(spark, literal):
    from terrace.operators.quality import rule_status

    assert spark.range(1).select(rule_status(F.lit(1000), "==", literal)).first()[0] == "pass"


def test_a_finished_bronze_flow_is_not_run_again(spark, sf001, tmp_dir):
    from terrace.plans.flows import run_flow
    from terrace.sources.tables import read_table

    sources = {"landing_file": read_table(spark, sf001, "landing_file")}
    first = run_flow(spark, "bronze", sources, tmp_dir + "/lake", tmp_dir + "/audit", "b1", resume=True)
    second = run_flow(spark, "bronze", sources, tmp_dir + "/lake", tmp_dir + "/audit", "b1", resume=True)
    assert [first[0][3], second[0][3]] == ["success", "finished"]
