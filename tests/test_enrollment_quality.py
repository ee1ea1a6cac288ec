import pytest
from oracle import assert_same_bag, spark_rows

from terrace.operators.quality import duplicate_keys, orphans, rule_status
from terrace.plans import enrollment


@pytest.mark.parametrize("job,sql", [
    (enrollment.enrollment_distinct_rows, enrollment.ENROLLMENT_DISTINCT_ROWS_SQL),
    (enrollment.enrollment_current_state, enrollment.ENROLLMENT_CURRENT_STATE_SQL),
    (enrollment.enrollment_validation_quarantine, enrollment.ENROLLMENT_VALIDATION_QUARANTINE_SQL),
    (enrollment.school_enrollment_report, enrollment.SCHOOL_ENROLLMENT_REPORT_SQL),
    (enrollment.student_mobility_by_year, enrollment.STUDENT_MOBILITY_BY_YEAR_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def test_duplicate_keys_tell_replays_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", "x"), (2, "a", None), (3, "b", "y")],
                               "k bigint, v string, w string")
    assert sorted(spark_rows(duplicate_keys(df, ["k"]))) == [(1, 2, True), (2, 2, False)]


def test_orphans_count_rows_keys_and_nulls(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (9,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert spark_rows(orphans(child, "k", parent, "k")) == [(3, 1, 1)]


def test_rule_status_errors(spark):
    df = spark.range(1).selectExpr("CAST(5 AS BIGINT) AS v", "CAST(NULL AS BIGINT) AS n")
    got = df.select(rule_status(df.v, "=>", "1"), rule_status(df.v, ">", None), rule_status(df.n, "==", "0"),
                    rule_status(df.v, ">", "4"), rule_status(df.v, "<", "4"), rule_status(df.v, "==", "1; DROP")).first()
    assert tuple(got) == ("error", "error", "error", "pass", "fail", "error")


def test_a_rule_that_fails_on_a_value_leaves_the_others_their_results(spark):
    from terrace.operators.quality import settled_rules
    t = spark.createDataFrame([(1, "7"), (None, "seven")], "k bigint, v string")
    base = dict(target_table="t", ref_table=None, ref_column_or_arg=None, operator="==", expected="1", severity="error")
    rules = [dict(base, rule_id=1, check_kind="not_null", column_name="k"),
             dict(base, rule_id=2, check_kind="row_count", column_name="CAST(v AS INT) > 1"),
             dict(base, rule_id=3, check_kind="row_count", column_name="v = 'seven'"),
             dict(base, rule_id=4, check_kind="row_count", column_name="1 / (k - 1) > 0")]
    got = {r.rule_id: (r.observed, r.status) for r in settled_rules(spark, rules, {"t": t}).collect()}
    assert got == {1: ("1", "pass"), 2: (None, "error"), 3: ("1", "pass"), 4: (None, "error")}


def test_malformed_rules_report_errors_without_breaking_the_suite(spark):
    from terrace.operators.quality import evaluate_rules
    t = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, v string")
    base = dict(target_table="t", ref_table=None, ref_column_or_arg=None, operator="==", expected="0", severity="error")
    rules = [
        dict(base, rule_id=1, check_kind="not_null", column_name="k"),
        dict(base, rule_id=2, check_kind="not_null", column_name=None),
        dict(base, rule_id=3, check_kind="not_null", column_name="missing"),
        dict(base, rule_id=4, check_kind="referential", column_name=None, ref_table="t", ref_column_or_arg="k"),
        dict(base, rule_id=5, check_kind="sql", column_name=None, ref_column_or_arg="SELECT FROM nowhere"),
        dict(base, rule_id=6, check_kind="mystery", column_name="k"),
        dict(base, rule_id=7, target_table="absent", check_kind="row_count", column_name=None),
    ]
    got = {r[0]: (r[3], r[4]) for r in spark_rows(evaluate_rules(spark, rules, {"t": t}))}
    assert got == {1: ("1", "fail"), 2: (None, "error"), 3: (None, "error"), 4: (None, "error"),
                   5: (None, "error"), 6: (None, "error"), 7: (None, "error")}


@pytest.mark.parametrize("job,sql", [
    (enrollment.enrollment_status_transitions, enrollment.ENROLLMENT_STATUS_TRANSITIONS_SQL),
    (enrollment.school_roster_as_of, enrollment.SCHOOL_ROSTER_AS_OF_SQL),
])
def test_added_queries_match_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def test_text_against_numbers_reports_errors_not_failures(spark):
    from terrace.operators.quality import evaluate_rules
    t = spark.createDataFrame([(1, "a")], "k bigint, v string")
    t.createOrReplaceTempView("typed_rules_t")
    base = dict(target_table="t", ref_table=None, column_name=None, severity="warn")
    rules = [
        dict(base, rule_id=1, check_kind="sql", ref_column_or_arg="SELECT v FROM typed_rules_t", operator="==", expected="5"),
        dict(base, rule_id=2, check_kind="row_count", ref_column_or_arg=None, operator="==", expected="'abc'"),
        dict(base, rule_id=3, check_kind="row_count", ref_column_or_arg=None, operator="==", expected="'1'"),
        dict(base, rule_id=4, check_kind="sql", ref_column_or_arg="SELECT CAST(k AS STRING) FROM typed_rules_t",
             operator=">=", expected="1"),
    ]
    got = {r[0]: r[4] for r in spark_rows(evaluate_rules(spark, rules, {"t": t}))}
    assert got == {1: "error", 2: "error", 3: "pass", 4: "pass"}


def test_validation_publishes_clean_and_quarantined_rows(spark, sf001, tmp_dir):
    from terrace.sources.tables import read_table
    e = read_table(spark, sf001, "enrollment")
    clean, failed = enrollment.publish_validation(e, read_table(spark, sf001, "student"), read_table(spark, sf001, "school"),
                                                  tmp_dir + "/validated", tmp_dir + "/quarantine")
    assert clean + failed == e.count()
    assert spark.read.parquet(tmp_dir + "/validated").columns == e.columns
    assert spark.read.parquet(tmp_dir + "/quarantine").where("reasons IS NULL").count() == 0
