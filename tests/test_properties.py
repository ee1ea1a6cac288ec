"""Properties: closed-form replays equal sequential merges; plans stay in the JVM."""

import datetime as dt
from collections import Counter

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from terrace.functions import batch_date
from terrace.operators.history import scd1_merge, scd2_merge
from terrace.plans import audit, enrollment, exploration, history, star, storage
from terrace.sources.tables import read_table


def _freeze(spark, df):
    """Cut lineage between loop iterations (small test data only)."""
    return spark.createDataFrame(df.collect(), df.schema)


def test_daily_school_replay_equals_one_merge_per_batch(spark, sf001):
    change = read_table(spark, sf001, "school_change")
    batches = sorted(r[0] for r in change.select("batch_id").distinct().collect())
    hist = spark.createDataFrame([], "school_id bigint, name_of_institution string, address string, start_date date, "
                                     "end_date date, current_flag int")
    for b in batches:
        source = history.school_batch_source(change, b)
        hist = _freeze(spark, scd2_merge(hist, source, ["school_id"], history.SCHOOL_TRACKED,
                                         batch_date(F.lit(b))))
    closed_form = history.school_daily_replay_from(change)
    assert Counter(spark_rows(hist)) == Counter(spark_rows(closed_form.select(*hist.columns)))


def test_enrollment_replay_equals_one_upsert_per_batch(spark, sf001):
    enrollment_rows = read_table(spark, sf001, "enrollment")
    batches = sorted(r[0] for r in enrollment_rows.select("batch_id").distinct().collect())[:12]
    subset = enrollment_rows.where(F.col("batch_id").isin(batches))
    target = spark.createDataFrame([], "enrollment_id bigint, student_usi bigint, school_id bigint, "
                                       "enrollment_status string, enrollment_date date, last_updated timestamp")
    for b in batches:
        rows = subset.where(F.col("batch_id") == b)
        clock = rows.agg(F.max("extracted_at")).first()[0]
        source = history.enrollment_target(rows).select(*target.columns)
        target = _freeze(spark, scd1_merge(target, source, ["enrollment_id"], ["enrollment_status", "enrollment_date"],
                                           F.lit(clock).cast("timestamp")))
    closed_form = history.enrollment_replay_from(subset)
    assert Counter(spark_rows(target)) == Counter(spark_rows(closed_form.select(*target.columns)))


def test_type2_merges_are_idempotent_for_a_fixed_date(spark, sf001):
    change = read_table(spark, sf001, "school_change")
    hist = history.school_open_versions(read_table(spark, sf001, "school"))
    source = history.school_batch_source(change, history.busiest_batch(change))
    day = F.lit(dt.date(2024, 8, 1))
    once = _freeze(spark, scd2_merge(hist, source, ["school_id"], history.SCHOOL_TRACKED, day))
    twice = scd2_merge(once, source, ["school_id"], history.SCHOOL_TRACKED, day)
    assert Counter(spark_rows(once)) == Counter(spark_rows(twice))


def test_each_history_key_has_one_current_version(spark, sf01):
    hist = history.student_history_backfill(spark, sf01)
    assert hist.groupBy("student_usi").agg(F.sum("current_flag").alias("c")).where("c != 1").count() == 0


def _nodes(plan):
    """All nodes of a physical plan tree (through the JVM objects)."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    windows = [n for n in _nodes(df._jdf.queryExecution().sparkPlan()) if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().isEmpty()


def _scans(df):
    return [n for n in _nodes(df._jdf.queryExecution().sparkPlan()) if n.nodeName().startswith("Scan")]


def _read_columns(df, table):
    cols = set()
    for n in _scans(df):
        if f"{table}.parquet" in n.toString():
            cols |= set(n.requiredSchema().fieldNames())
    return cols


def test_scans_read_only_the_columns_a_job_needs(spark, sf01):
    assert _read_columns(exploration.students_by_surname(spark, sf01), "student") == {"last_surname"}
    assert _read_columns(enrollment.school_enrollment_report(spark, sf01), "enrollment") == {
        "enrollment_id", "last_modified", "extracted_at", "student_usi", "school_id", "school_year", "enrollment_status"}
    assert "batch_id" not in _read_columns(star.fact_enrollment_build(spark, sf01), "enrollment")


def test_filters_reach_the_parquet_scan(spark, sf01):
    df = storage.sql_parameterized_filter(spark, sf01, batch="daily_20240101")
    pushed = " ".join(n.toString() for n in _scans(df))
    assert "batch_id" in pushed and "PushedFilters" in pushed and "EqualTo(batch_id" in pushed
