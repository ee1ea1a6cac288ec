import datetime as dt

import pytest
from oracle import assert_same_bag, spark_rows
from pyspark.sql import functions as F

from terrace.operators.history import scd1_merge, scd2_merge, versions_from_changes
from terrace.plans import history


@pytest.mark.parametrize("job,sql", [
    (history.student_scd1_merge, history.STUDENT_SCD1_MERGE_SQL),
    (history.school_scd2_merge, history.SCHOOL_SCD2_MERGE_SQL),
    (history.school_history_backfill, history.SCHOOL_HISTORY_BACKFILL_SQL),
    (history.school_history_as_of, history.SCHOOL_HISTORY_AS_OF_SQL),
    (history.student_history_backfill, history.STUDENT_HISTORY_BACKFILL_SQL),
    (history.student_state_from_changes, history.STUDENT_STATE_FROM_CHANGES_SQL),
    (history.enrollment_incremental_upsert, history.ENROLLMENT_INCREMENTAL_UPSERT_SQL),
    (history.enrollment_history_backfill, history.ENROLLMENT_HISTORY_BACKFILL_SQL),
    (history.school_scd2_daily_replay, history.SCHOOL_SCD2_DAILY_REPLAY_SQL),
    (history.enrollment_state_replay, history.ENROLLMENT_STATE_REPLAY_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def test_scd1_null_overwrites_and_unchanged_match_is_restamped(spark):
    target = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1)), (2, "b", dt.datetime(2020, 1, 1)),
                                    (3, "c", dt.datetime(2020, 1, 1))], "k bigint, v string, last_updated timestamp")
    source = spark.createDataFrame([(1, None), (2, "b"), (4, "d"), (None, "n")], "k bigint, v string")
    t = dt.datetime(2024, 1, 1)
    out = sorted(spark_rows(scd1_merge(target, source, ["k"], ["v"], F.lit(t))), key=lambda r: (r[0] is None, r[0]))
    assert out == [(1, None, t), (2, "b", t), (3, "c", dt.datetime(2020, 1, 1)), (4, "d", t), (None, "n", t)]


def test_scd2_changes_to_and_from_null_and_same_day(spark):
    schema = "k bigint, v string, start_date date, end_date date, current_flag int"
    hist = spark.createDataFrame([
        (1, "a", _d("2020-01-01"), _d("2021-01-01"), 0), (1, "b", _d("2021-01-01"), None, 1),
        (2, None, _d("2021-01-01"), None, 1), (3, "c", _d("2024-01-01"), None, 1), (4, "x", _d("2021-01-01"), None, 1),
    ], schema)
    source = spark.createDataFrame([(1, None), (2, "z"), (3, "cc"), (4, "x"), (5, "n")], "k bigint, v string")
    out = sorted(spark_rows(scd2_merge(hist, source, ["k"], ["v"], F.lit(_d("2024-01-01")))),
                 key=lambda r: (r[0], r[2]))
    assert out == [
        (1, "a", _d("2020-01-01"), _d("2021-01-01"), 0), (1, "b", _d("2021-01-01"), _d("2024-01-01"), 0),
        (1, None, _d("2024-01-01"), None, 1),
        (2, None, _d("2021-01-01"), _d("2024-01-01"), 0), (2, "z", _d("2024-01-01"), None, 1),
        (3, "cc", _d("2024-01-01"), None, 1),
        (4, "x", _d("2021-01-01"), None, 1),
        (5, "n", _d("2024-01-01"), None, 1),
    ]


def test_scd2_refuses_a_date_before_the_current_start(spark):
    hist = spark.createDataFrame([(1, "a", _d("2024-02-01"), None, 1)],
                                 "k bigint, v string, start_date date, end_date date, current_flag int")
    source = spark.createDataFrame([(1, "b")], "k bigint, v string")
    with pytest.raises(Exception):
        scd2_merge(hist, source, ["k"], ["v"], F.lit(_d("2024-01-01"))).collect()


def test_backfill_ignores_arrival_order_and_keeps_a_b_a(spark):
    rows = [(1, _d("2020-01-01"), 1, "A"), (1, _d("2020-03-01"), 3, "A"), (1, _d("2020-02-01"), 2, "B"),
            (1, _d("2020-04-01"), 4, "B"), (1, _d("2020-04-01"), 5, "A")]
    df = spark.createDataFrame(rows, "k bigint, eff date, id bigint, v string")
    out = sorted(spark_rows(versions_from_changes(df.repartition(3), ["k"], "eff", ["id"], ["v"],
                                                  start="s", end="e")), key=lambda r: r[2])
    assert [(r[1], r[2], r[3], r[4]) for r in out] == [
        ("A", _d("2020-01-01"), _d("2020-02-01"), 0), ("B", _d("2020-02-01"), _d("2020-03-01"), 0),
        ("A", _d("2020-03-01"), None, 1)]


def test_segmented_windows_equal_plain_windows_on_a_hot_key(spark):
    import random

    from terrace.operators.history import close_ranges, time_segment, keep_changes
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rnd.randint(2, 20)  # key 1 holds two thirds of the rows
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((key, ts, i, rnd.choice(["A", "B", None])))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, id bigint, v string").repartition(5)
    plain = keep_changes(df, ["k"], ["ts", "id"], ["v"])
    split = keep_changes(df, ["k"], ["ts", "id"], ["v"], time_segment(df, "ts"))
    assert sorted(spark_rows(plain)) == sorted(spark_rows(split))
    versions = plain.select("k", F.col("ts").alias("s"), "id")
    a = close_ranges(versions, ["k"], "s", "e")
    b = close_ranges(versions, ["k"], "s", "e", segment=time_segment(versions, "s"))
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))



def test_scd2_refuses_a_date_before_any_current_start_even_unchanged(spark):
    hist = spark.createDataFrame([(1, "a", _d("2024-02-01"), None, 1), (2, "b", _d("2023-01-01"), None, 1)],
                                 "k bigint, v string, start_date date, end_date date, current_flag int")
    source = spark.createDataFrame([(2, "c")], "k bigint, v string")
    with pytest.raises(Exception):
        scd2_merge(hist, source, ["k"], ["v"], F.lit(_d("2024-01-01"))).collect()


def test_scd1_repeated_source_keys_fail_unless_ordered(spark):
    target = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1))], "k bigint, v string, last_updated timestamp")
    source = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (2, "z", 1)], "k bigint, v string, seq int")
    t = dt.datetime(2024, 1, 1)
    with pytest.raises(Exception):
        scd1_merge(target, source, ["k"], ["v"], F.lit(t)).collect()
    out = sorted(spark_rows(scd1_merge(target, source, ["k"], ["v"], F.lit(t), order=["seq"])))
    assert out == [(1, "y", t), (2, "z", t)]


def test_stored_type2_merge_replaces_the_table_and_replays_idempotently(spark, sf001, tmp_dir):
    from terrace.sources.tables import read_table
    path = tmp_dir + "/school_history"
    history.school_open_versions(read_table(spark, sf001, "school")).write.parquet(path)
    change = read_table(spark, sf001, "school_change")
    source = history.school_batch_source(change, history.busiest_batch(change))
    day = F.lit(_d("2024-08-01"))

    def merge(h):
        return scd2_merge(h, source, ["school_id"], history.SCHOOL_TRACKED, day)

    first = history.publish_merge(spark, path, merge)
    after_first = sorted(spark_rows(spark.read.parquet(path)), key=repr)
    second = history.publish_merge(spark, path, merge)
    assert first == second == len(after_first)
    assert sorted(spark_rows(spark.read.parquet(path)), key=repr) == after_first
