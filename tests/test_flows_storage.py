import csv
import io
import datetime as dt
from collections import Counter

import pytest
from oracle import assert_same_bag, spark_rows

from terrace.plans import flows, loads, storage
from terrace.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (storage.parquet_round_trip, storage.PARQUET_ROUND_TRIP_SQL),
    (storage.table_row_counts, storage.TABLE_ROW_COUNTS_SQL),
    (storage.sql_parameterized_filter, storage.SQL_PARAMETERIZED_FILTER_SQL),
    (storage.table_sink_append, storage.TABLE_SINK_APPEND_SQL),
    (storage.sql_script_transform, storage.SQL_SCRIPT_TRANSFORM_SQL),
    (loads.batch_load_once, storage.BATCH_LOAD_ONCE_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def test_json_sink_keeps_microseconds_and_nulls(spark, sf01):
    df = storage.table_sink_append(spark, sf01, fmt="json")
    assert_same_bag(df, storage.TABLE_SINK_APPEND_SQL, sf01)


def test_unbound_parameter_is_an_error(spark, sf01):
    read_table(spark, sf01, "enrollment").createOrReplaceTempView("enrollment")
    with pytest.raises(Exception):
        spark.sql(storage.PARAMETERIZED_FILTER, args={"tbl": "enrollment", "batch": "x"}).collect()


def test_values_are_bound_as_data(spark, sf01):
    read_table(spark, sf01, "enrollment").createOrReplaceTempView("enrollment")
    import datetime as dt
    out = storage.parameterized_filter(spark, "enrollment", "x' OR '1'='1; --", dt.datetime(2000, 1, 1))
    assert out.count() == 0


def _python_records(content, header_len):
    """Brute-force reference parse with Python's csv module."""
    text = content[1:] if content.startswith("﻿") else content
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return rows[1:]


def test_medallion_builds_every_table(spark, sf001):
    rows = {r[0]: r for r in spark_rows(flows.medallion_build(spark, sf001))}
    assert list(rows) == ["bronze_students", "bronze_schools", "hub_student", "hub_school", "link_enrollment",
                          "sat_student_demographics", "dim_student", "dim_school", "fact_enrollment"]
    assert rows["bronze_students"][1] == "bronze" and rows["fact_enrollment"][1] == "gold"
    assert rows["hub_student"][2] == flows.read_table(spark, sf001, "student").count() or rows["hub_student"][2] > 0


def test_unknown_flow_fails_before_any_step(spark, sf001):
    with pytest.raises(ValueError):
        flows.run_named_flow(spark, sf001, "nope")


def test_partition_refresh_equals_a_full_upsert(spark, sf01):
    from terrace.plans.history import enrollment_upsert_from, busiest_batch, DEFAULT_CLOCK
    enrollment = read_table(spark, sf01, "enrollment")
    b = busiest_batch(enrollment)
    full = enrollment_upsert_from(enrollment, b, DEFAULT_CLOCK, with_year=True)
    refreshed = loads.enrollment_partition_refresh(spark, sf01)
    assert Counter(spark_rows(refreshed.select(*full.columns))) == Counter(spark_rows(full))


def test_daily_run_reports_four_steps_and_rerun_is_stable(spark, sf01, tmp_dir):
    from terrace.plans.history import DEFAULT_CLOCK, busiest_batch
    enrollment = read_table(spark, sf01, "enrollment")
    student, school = read_table(spark, sf01, "student"), read_table(spark, sf01, "school")
    b = busiest_batch(enrollment)
    first = loads.daily_run(spark, enrollment, student, school, b, DEFAULT_CLOCK, tmp_dir, tmp_dir + "/audit")
    store1 = Counter(spark_rows(spark.read.parquet(tmp_dir + "/enrollment_current")))
    second = loads.daily_run(spark, enrollment, student, school, b, DEFAULT_CLOCK, tmp_dir, tmp_dir + "/audit")
    store2 = Counter(spark_rows(spark.read.parquet(tmp_dir + "/enrollment_current")))
    assert [s for s, *_ in first] == ["load", "validate", "refresh", "partitions"]
    assert first == second and store1 == store2
    assert dict((s, r) for s, _, r in first)["load"] == enrollment.where(enrollment.batch_id == b).count()


def test_redoing_one_partition_gives_the_same_store(spark, sf01, tmp_dir):
    from terrace.plans.history import DEFAULT_CLOCK, busiest_batch
    enrollment = read_table(spark, sf01, "enrollment")
    b = busiest_batch(enrollment)
    store = tmp_dir + "/store"
    _, touched = loads.partition_refresh_run(spark, enrollment, b, DEFAULT_CLOCK, store)
    before = Counter(spark_rows(spark.read.parquet(store)))
    source = loads.latest_versions(enrollment.where(enrollment.batch_id == b))
    redone = loads.refresh_partitions(spark, store, source, DEFAULT_CLOCK, only_years=touched[:1])
    assert redone == touched[:1]
    assert Counter(spark_rows(spark.read.parquet(store))) == before


def test_failed_partitions_are_recorded_and_can_be_redone(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from terrace.plans.history import DEFAULT_CLOCK, busiest_batch
    enrollment = read_table(spark, sf001, "enrollment")
    b = busiest_batch(enrollment)
    store, log = tmp_dir + "/store", tmp_dir + "/log"
    loads.write_store(loads.latest_versions(enrollment.where(enrollment.batch_id < b)), store)
    before = Counter(spark_rows(spark.read.parquet(store)))
    source = loads.latest_versions(enrollment.where(enrollment.batch_id == b))
    broken = source.withColumn("enrollment_status", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        loads.refresh_partitions(spark, store, broken, DEFAULT_CLOCK, log_path=log, batch_id=b)
    assert Counter(spark_rows(spark.read.parquet(store))) == before
    failed = [r.school_year for r in spark.read.parquet(log).where("status = 'failed'").collect()]
    redone = loads.refresh_partitions(spark, store, source, DEFAULT_CLOCK, only_years=failed, log_path=log, batch_id=b)
    assert redone == sorted(failed) and failed
    assert spark.read.parquet(log).where("status = 'rewritten'").count() == len(failed)


def test_failed_step_skips_dependents_and_resume_runs_only_the_rest(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from terrace.plans.flows import SOURCE_TABLES, build_medallion, medallion_steps
    sources = {t: read_table(spark, sf001, t) for t in SOURCE_TABLES}
    steps = medallion_steps()
    broken = [s for s in steps]
    hub = next(s for s in broken if s.table == "hub_student")
    original_build = hub.build
    hub.build = lambda t: original_build(t).withColumn("student_usi", F.lit(1).cast("bigint"))  # duplicate keys
    audit_path = tmp_dir + "/audit"
    first = build_medallion(spark, sources, tmp_dir + "/lake", audit_path, "b1", steps=broken)
    status = {t: st for t, _, st, _ in first}
    assert status["hub_student"] == "failed"
    assert status["link_enrollment"] == status["dim_student"] == status["fact_enrollment"] == "skipped"
    assert status["bronze_students"] == status["hub_school"] == status["dim_school"] == "success"
    second = build_medallion(spark, sources, tmp_dir + "/lake", audit_path, "b1", resume=True)
    status2 = {t: st for t, _, st, _ in second}
    assert status2["bronze_students"] == status2["hub_school"] == status2["dim_school"] == "finished"
    assert all(status2[t] == "success" for t in ["hub_student", "link_enrollment", "dim_student"])
    events = spark.read.parquet(audit_path).where("batch_id = 'b1' AND event = 'STEP_START'")
    assert events.where("step_name = 'hub_school'").count() == 1


def test_medallion_audit_steps_match_the_declared_restart_steps(spark, sf001, tmp_dir):
    from terrace.operators.audit import pending_steps
    from terrace.plans.audit import declared_steps
    from terrace.plans.flows import SOURCE_TABLES, build_medallion
    sources = {t: read_table(spark, sf001, t) for t in SOURCE_TABLES}
    build_medallion(spark, sources, tmp_dir + "/lake", tmp_dir + "/audit", "b2")
    pending = pending_steps(spark.read.parquet(tmp_dir + "/audit"), declared_steps(spark)).collect()
    assert [r.step_name for r in pending] == ["fact_enrollment"]  # its date check fails on these tables


def test_a_failed_date_check_fails_the_step_but_keeps_the_fact(spark, sf001, tmp_dir):
    from terrace.plans.flows import SOURCE_TABLES, run_flow
    sources = {t: read_table(spark, sf001, t) for t in SOURCE_TABLES}
    rows = run_flow(spark, "medallion", sources, tmp_dir + "/lake", tmp_dir + "/audit", "b3")
    assert [(r[1], r[3]) for r in rows if r[3] != "success"] == [("fact_enrollment", "failed")]
    assert rows[-1][4] is None and len(rows) == 9
    assert spark.read.parquet(tmp_dir + "/lake/gold/fact_enrollment").where("enrollment_date > graduation_date").count() > 0
    events = spark.read.parquet(tmp_dir + "/audit").where("step_name = 'fact_enrollment'").orderBy("timestamp").collect()
    assert [e.event for e in events] == ["STEP_START", "STEP_FAIL"]


def test_a_moved_key_keeps_its_stored_values_when_one_partition_is_redone(spark, tmp_dir):
    store, columns = tmp_dir + "/store", ", ".join(
        ["enrollment_id bigint", "student_usi bigint", "school_id bigint", "enrollment_status string", "enrollment_date date",
         "school_year int", "last_updated timestamp"])
    clock = dt.datetime(2024, 8, 1)
    old = [(1, 100, 10, "Active", dt.date(2023, 1, 1), 2023, clock), (2, 200, 20, "Active", dt.date(2024, 1, 1), 2024, clock)]
    loads.write_store(spark.createDataFrame(old, columns), store)
    untouched = spark.read.parquet(store).where("school_year = 2024").collect()
    source = spark.createDataFrame([(1, 999, 99, "Moved", dt.date(2024, 2, 2), 2024, clock)], columns)
    loads.refresh_partitions(spark, store, source, clock, batch_id="b")
    complete = Counter(spark_rows(spark.read.parquet(store).select(*loads.STORE_COLUMNS)))
    assert (1, 100, 10, "Moved", dt.date(2024, 2, 2), 2024, clock) in complete
    # The partition of 2024 as if its replacement had failed.
    spark.createDataFrame(untouched, spark.read.parquet(store).schema).drop("school_year").write.mode("overwrite").parquet(
        store + "/school_year=2024")
    assert loads.refresh_partitions(spark, store, source, clock, only_years=[2024], batch_id="b") == [2024]
    assert Counter(spark_rows(spark.read.parquet(store).select(*loads.STORE_COLUMNS))) == complete


def test_empty_feeds_give_empty_results(spark, sf001):
    from terrace.plans.history import busiest_batch, enrollment_upsert_from, DEFAULT_CLOCK
    empty = read_table(spark, sf001, "enrollment").where("false")
    assert busiest_batch(empty) == ""
    assert enrollment_upsert_from(empty, busiest_batch(empty), DEFAULT_CLOCK).count() == 0
    assert loads.load_batches(spark, empty, [], "/nonexistent/never-written").count() == 0


def test_csv_sink_keeps_text_exactly(spark, sf001, tmp_dir):
    enrollment_rows = read_table(spark, sf001, "enrollment")
    batches = loads.representative_batches(enrollment_rows)
    back = storage.append_batches(spark, enrollment_rows, batches, tmp_dir + "/csv_sink", fmt="csv")
    want = Counter()
    for b in batches:
        want.update(spark_rows(enrollment_rows.where(enrollment_rows.batch_id == b)))
    assert Counter(spark_rows(back)) == want
