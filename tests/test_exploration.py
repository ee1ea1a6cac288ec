from collections import Counter

from oracle import assert_same_bag, spark_rows

from terrace.plans import exploration


def test_students_by_surname_matches_sql(spark, sf01):
    assert_same_bag(exploration.students_by_surname(spark, sf01), exploration.STUDENTS_BY_SURNAME_SQL, sf01)


def test_surname_groups_are_exact(spark):
    df = spark.createDataFrame([(1, " Abc"), (2, "ABC"), (3, "Abc"), (4, None), (5, None), (6, "Abc")],
                               "student_usi bigint, last_surname string")
    got = dict(spark_rows(df.groupBy("last_surname").count()))
    assert got == {" Abc": 1, "ABC": 1, "Abc": 2, None: 2}


def test_student_school_pairs_matches_sql(spark, sf01):
    assert_same_bag(exploration.student_school_pairs(spark, sf01), exploration.STUDENT_SCHOOL_PAIRS_SQL, sf01)


def test_preview_is_a_sub_bag(spark, sf01):
    preview = Counter(spark_rows(exploration.student_school_preview(spark, sf01)))
    pairs = Counter(r[:2] for r in spark_rows(exploration.student_school_pairs(spark, sf01)))
    assert sum(preview.values()) == 100
    assert not (preview - pairs)
