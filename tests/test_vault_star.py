import pytest
from oracle import assert_same_bag, spark_rows

from terrace.operators.star import dense_ids
from terrace.plans import star, vault


@pytest.mark.parametrize("job,sql", [
    (vault.hub_student_build, vault.HUB_STUDENT_SQL),
    (vault.hub_school_build, vault.HUB_SCHOOL_SQL),
    (vault.link_enrollment_build, vault.LINK_ENROLLMENT_SQL),
    (vault.sat_student_demographics_build, vault.SAT_STUDENT_DEMOGRAPHICS_SQL),
    (vault.hub_incremental_replay, vault.HUB_INCREMENTAL_REPLAY_SQL),
    (star.dim_school_build, star.DIM_SCHOOL_SQL),
    (star.dim_student_build, star.DIM_STUDENT_SQL),
    (star.fact_enrollment_build, star.FACT_ENROLLMENT_SQL),
    (star.star_enrollment_report, star.STAR_ENROLLMENT_REPORT_SQL),
    (star.surrogate_keys_incremental, star.SURROGATE_KEYS_INCREMENTAL_SQL),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sql, sf01)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 1000).selectExpr("(id * 7919) % 100003 AS k")
    a, nxt_a = dense_ids(keys.repartition(13), ["k"], "id", partitions=5)
    b, nxt_b = dense_ids(keys.repartition(3), ["k"], "id", partitions=11)
    assert nxt_a == nxt_b == 1001
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    rows = sorted(spark_rows(a))
    assert [r[1] for r in rows] == list(range(1, 1001))


def test_hub_with_stored_rows_only_adds_unseen_keys(spark):
    from terrace.operators.vault import KeySource, hub
    from pyspark.sql import functions as F
    stored = spark.createDataFrame([(1, "2020-01-01", "a")], "k bigint, load_date string, record_source string") \
        .withColumn("load_date", F.to_date("load_date"))
    new = spark.createDataFrame([(1, "2019-01-01"), (2, "2021-01-01"), (None, "2021-01-01"), (2, "2021-01-01")],
                                "k bigint, d string")
    out = hub([KeySource(new, ["k"], F.to_date("d"), "b")], ["k"], stored)
    rows = sorted(spark_rows(out), key=lambda r: r[0])
    assert [(r[0], str(r[1]), r[2]) for r in rows] == [(1, "2020-01-01", "a"), (2, "2021-01-01", "b")]


def test_satellite_keeps_a_b_a_and_null_changes(spark):
    from terrace.operators.vault import satellite
    df = spark.createDataFrame([(1, 1, "A"), (1, 2, "B"), (1, 3, "A"), (1, 4, "A"), (1, 5, None), (1, 6, None),
                                (2, 1, None)], "k bigint, t bigint, v string")
    kept = sorted(spark_rows(satellite(df, ["k"], ["t"], ["v"])))
    assert kept == [(1, 1, "A"), (1, 2, "B"), (1, 3, "A"), (1, 5, None), (2, 1, None)]


def test_satellite_replay_compares_late_rows_with_the_stored_latest(spark):
    import datetime as dt

    from terrace.plans.vault import satellite_replay_from
    def t(d):
        return dt.datetime(2024, 1, d)
    rows = [
        # batch 1: A at day 5; batch 2: B at day 10; batch 3: a late A at day 7, then B at day 11
        (1, 1, "U", t(5), "A", "b1"), (2, 1, "U", t(10), "B", "b2"), (3, 1, "U", t(7), "A", "b3"),
        (4, 1, "U", t(11), "B", "b3"), (4, 1, "U", t(11), "B", "b3"), (5, 1, "D", t(12), None, "b3"),
        (6, 2, "I", t(1), None, "b1"), (7, 2, "u", t(2), None, "b2"),
    ]
    df = spark.createDataFrame(rows, "change_id bigint, student_usi bigint, operation string, changed_at timestamp, "
                                     "first_name string, batch_id string")
    for c in ["last_surname", "email", "sex", "city"]:
        df = df.withColumn(c, df.first_name.substr(1, 0))
    kept = sorted(r[0] for r in satellite_replay_from(df).collect())
    assert kept == [1, 2, 3, 4, 6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_satellite_replay_matches_a_batch_by_batch_simulation(spark, data_dir, folder):
    """Brute force: load each batch in order against a Python store of kept rows."""
    import os

    from terrace.plans.vault import STUDENT_ATTRIBUTES, satellite_incremental_replay
    from terrace.sources.tables import read_table
    sf01 = os.path.join(data_dir, folder)
    rows = read_table(spark, sf01, "student_change").collect()
    seen, by_batch = set(), {}
    for r in rows:
        if r["operation"].upper() == "D" or r["change_id"] in seen:
            continue
        seen.add(r["change_id"])
        by_batch.setdefault(r["batch_id"], []).append(r)
    stored = {}
    kept = []
    for b in sorted(by_batch):
        per_key = {}
        for r in sorted(by_batch[b], key=lambda r: (r["student_usi"], r["changed_at"], r["change_id"])):
            per_key.setdefault(r["student_usi"], []).append(r)
        new_rows = []
        for k, rs in per_key.items():
            latest = max(stored.get(k, []), default=None, key=lambda r: (r["changed_at"], r["change_id"]))
            prev = tuple(latest[a] for a in STUDENT_ATTRIBUTES) if latest is not None else None
            for i, r in enumerate(rs):
                vals = tuple(r[a] for a in STUDENT_ATTRIBUTES)
                if prev is None or vals != prev:
                    new_rows.append(r)
                prev = vals
        for r in new_rows:
            stored.setdefault(r["student_usi"], []).append(r)
            kept.append(r["change_id"])
    got = sorted(r[0] for r in satellite_incremental_replay(spark, sf01).select("change_id").collect())
    assert got == sorted(kept)


def test_a_satellite_reload_adds_no_versions(spark, tmp_dir):
    from terrace.plans.vault import load_student_satellite
    # Made-up changes of one student: city A, A, B, then a later delivery with B, A.
    rows = [(i, 1, "U", f"2024-01-0{i} 00:00:00", "n", "s", "e", "x", city) for i, city in enumerate("AABBA", 1)]
    feed = spark.createDataFrame(rows, "change_id bigint, student_usi bigint, operation string, changed_at string, "
                                 "first_name string, last_surname string, email string, sex string, city string")
    feed = feed.withColumn("changed_at", feed.changed_at.cast("timestamp"))
    path = tmp_dir + "/sat_reload"
    early = feed.where("change_id <= 3")
    assert [load_student_satellite(spark, part, path) for part in (early, early, feed, feed, early)] == [2, 0, 1, 0, 0]
    assert sorted(r.change_id for r in spark.read.parquet(path).collect()) == [1, 3, 5]


def test_stored_vault_loads_append_only_what_is_new(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from terrace.plans.vault import load_enrollment_link, load_school_hub, load_student_hub, load_student_satellite
    from terrace.sources.tables import read_table
    student, change = read_table(spark, sf001, "student"), read_table(spark, sf001, "student_change")
    school, school_change = read_table(spark, sf001, "school"), read_table(spark, sf001, "school_change")
    enrollment = read_table(spark, sf001, "enrollment")
    early = change.where(F.col("batch_id") < "cdc_20230101")
    first = load_student_hub(spark, student, early, tmp_dir + "/hub_student")
    more = load_student_hub(spark, student, change, tmp_dir + "/hub_student")
    again = load_student_hub(spark, student, change, tmp_dir + "/hub_student")
    assert first > 0 and again == 0
    assert first + more == vault.hub_student_build(spark, sf001).count()
    assert load_school_hub(spark, school, school_change, tmp_dir + "/hub_school") > 0
    assert load_school_hub(spark, school, school_change, tmp_dir + "/hub_school") == 0
    hubs = spark.read.parquet(tmp_dir + "/hub_student"), spark.read.parquet(tmp_dir + "/hub_school")
    assert load_enrollment_link(spark, enrollment, *hubs, tmp_dir + "/link") > 0
    assert load_enrollment_link(spark, enrollment, *hubs, tmp_dir + "/link") == 0
    load_student_satellite(spark, early, tmp_dir + "/sat")
    load_student_satellite(spark, change.where(F.col("batch_id") >= "cdc_20230101"), tmp_dir + "/sat")
    assert load_student_satellite(spark, change, tmp_dir + "/sat") == 0
    stored = spark.read.parquet(tmp_dir + "/sat")
    assert stored.count() == stored.select("change_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_fact_equals_the_full_build(spark, data_dir, folder):
    import os
    base = os.path.join(data_dir, folder)
    assert_same_bag(star.fact_enrollment_incremental(spark, base), star.FACT_ENROLLMENT_SQL, base)
