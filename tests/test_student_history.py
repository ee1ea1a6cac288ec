"""Versions valid at a time, overlaps, lineage and retention against reference SQL and brute force."""

import datetime as dt
import os
import random
import re

import pytest
from oracle import assert_same_bag

from terrace.operators.history import join_as_of
from terrace.plans import enrollment_reports, star, student_history

JOBS = [
    (student_history.dim_student_history, student_history.DIM_STUDENT_HISTORY_SQL),
    (student_history.enrollment_by_city_as_enrolled, student_history.ENROLLMENT_BY_CITY_AS_ENROLLED_SQL),
    (enrollment_reports.concurrent_enrollments, enrollment_reports.CONCURRENT_ENROLLMENTS_SQL),
    (enrollment_reports.enrollment_batch_lineage, enrollment_reports.ENROLLMENT_BATCH_LINEAGE_SQL),
    (enrollment_reports.school_retention_by_year, enrollment_reports.SCHOOL_RETENTION_BY_YEAR_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_dir, job, sql, size):
    base = os.path.join(data_dir, size)
    assert_same_bag(job(spark, base), sql, base)


def test_each_row_finds_the_version_of_its_time(spark):
    r = random.Random(2)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * n)
    versions = []
    for key in range(12):
        starts = sorted(r.randint(50, 400) for _ in range(r.randint(0, 12)))
        versions += [(key, i, day(s), day(e) if e else None) for i, (s, e) in enumerate(zip(starts, [*starts[1:], None]))]
    rows = [(n, r.choice([None, *range(13)]), day(r.randint(0, 450))) for n in range(300)]

    def expected(key, at):
        own = [v for v in versions if v[0] == key and v[2] != v[3]]
        valid = [v[1] for v in own if v[2] <= at and (v[3] is None or at < v[3])]
        return (valid or [v[1] for v in own[:1]] or [None])[0]

    got = join_as_of(spark.createDataFrame(rows, "n int, key int, at timestamp"),
                     spark.createDataFrame(versions, "key int, version int, start timestamp, end timestamp"),
                     ["key"], "at", "start", "end", ["version"])
    assert sorted((x.n, x.version) for x in got.collect()) == [(n, expected(key, at)) for n, key, at in rows]


def test_stored_versions_keep_their_ids(spark, tmp_dir):
    path = f"{tmp_dir}/versions"
    columns = "change_id bigint, student_usi bigint, load_ts timestamp, first_name string, last_surname string, email string, sex string, city string"
    row = lambda change, student, month, city: (change, student, dt.datetime(2024, month, 1), None, None, None, None, city)
    hub = lambda *keys: spark.createDataFrame([(k,) for k in keys], "student_usi bigint")
    load = lambda keys, rows: student_history.load_student_versions(spark, hub(*keys), spark.createDataFrame(rows, columns), path)
    stored = lambda: {(r.student_usi, r.change_id): (r.student_version_id, r.end_ts and r.end_ts.month, r.current_flag)
                      for r in spark.read.parquet(path).collect()}
    first = [row(7, 2, 3, "a"), row(8, 5, 1, "b")]
    load([2, 3, 5], first)
    assert stored() == {(2, 7): (1, None, 1), (3, None): (2, None, 1), (5, 8): (3, None, 1)}
    for _ in range(2):
        assert load([1, 2, 3, 5], [*first, row(9, 2, 2, "c"), row(10, 5, 6, "d")]) == 6
        assert stored() == {(2, 7): (1, None, 1), (3, None): (2, None, 1), (5, 8): (3, 6, 0), (1, None): (4, None, 1),
                            (2, 9): (5, 3, 0), (5, 10): (6, None, 1)}


def test_tables_with_a_row_per_student_are_not_broadcast(spark, tmp_dir):
    def made(rows, schema):  # stored, as Spark knows the size of files only
        path = f"{tmp_dir}/{schema.split()[0]}-{len(schema)}"
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)

    day = dt.date(2024, 5, 1)
    satellite = made([(7, 2, dt.datetime(2024, 3, 1), None, None, None, None, "a")], "change_id bigint, student_usi bigint, "
                     "load_ts timestamp, first_name string, last_surname string, email string, sex string, city string")
    enrollment = made([(1, dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), 2, 9, day, None, "active", 2024)],
                      "enrollment_id bigint, last_modified timestamp, extracted_at timestamp, student_usi bigint, school_id bigint, "
                      "entry_date date, exit_withdraw_date date, enrollment_status string, school_year int")
    dim_student = made([(1, 2)], "dim_student_id bigint, student_usi bigint")
    versions = student_history.student_versions(made([(2,), (3,)], "student_usi bigint"), satellite)
    stored = versions.selectExpr("1L AS student_version_id", "*")
    fact = star.enrollment_fact_from(enrollment, dim_student, made([(1, 9)], "dim_school_id bigint, school_id bigint"))
    facts = student_history.facts_as_enrolled(fact, dim_student, stored)
    report = student_history.city_report(facts, stored)
    for df in (versions, fact, facts, report):
        joins = re.findall(r"(\w+Join) \[(?:student_usi|dim_student_id)#\d+L\],", df._jdf.queryExecution().executedPlan().toString())
        assert set(joins) == {"SortMergeJoin"}
    assert [tuple(r) for r in report.collect()] == [(2024, "a", 1, 1, 0)]
