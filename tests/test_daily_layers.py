"""The daily run of the layered tables against full builds."""

import datetime as dt

from oracle import spark_rows

from terrace.plans import daily_layers
from terrace.plans.daily_layers import KEYS, arrived, build_layers, update_layers
from terrace.plans.flows import SOURCE_TABLES, medallion_steps
from terrace.sources.tables import read_table

IDS = ("dim_student_id", "dim_school_id")


def sources(spark, base):
    return {t: read_table(spark, base, t).distinct() for t in SOURCE_TABLES}


def contents(spark, lake, fmt="parquet", ids=True):
    """Each table as {key: row}; without ids, facts refer to business keys."""
    layer = {s.table: s.layer for s in medallion_steps()}
    read = lambda t: spark.read.format(fmt).load(f"{lake}/{layer[t]}/{t}")
    out = {}
    for table, keys in KEYS.items():
        df = read(table)
        if table == "fact_enrollment" and not ids:
            df = (df.join(read("dim_student").select("dim_student_id", "student_usi"), "dim_student_id", "left")
                  .join(read("dim_school").select("dim_school_id", "school_id"), "dim_school_id", "left"))
        df = df if ids else df.drop(*IDS)
        rows = {tuple(r[df.columns.index(k)] for k in keys): r for r in spark_rows(df)}
        assert len(rows) == df.count()
        out[table] = rows
    return out


def test_days_equal_a_full_build(spark, sf01, tmp_dir):
    rows, date, fmt = sources(spark, sf01), dt.date(2024, 3, 18), "orc"
    lake, full = tmp_dir + "/lake", tmp_dir + "/full"
    build_layers(spark, arrived(rows, None, date - dt.timedelta(days=2)), lake, fmt)
    build_layers(spark, arrived(rows, None, date), full)
    for days in (1, 0):
        before = contents(spark, lake, fmt)
        report = update_layers(spark, rows, lake, date - dt.timedelta(days=days), tmp_dir + "/audit", fmt)
        after = contents(spark, lake, fmt)
        for table, _, _, added, changed, removed, count in report:
            old, new = before[table], after[table]
            assert (added, removed, count) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()), len(new)), table
            assert changed == sum(old[k] != new[k] for k in new.keys() & old.keys()), table
        for table, name in (("dim_student", "student_usi"), ("dim_school", "school_id")):
            stored = spark.read.format(fmt).load(f"{lake}/gold/{table}")
            ids = {r[name]: r[table + "_id"] for r in stored.collect()}
            assert sorted(ids.values()) == list(range(1, len(ids) + 1))
            assert all(ids[r[0]] == old[stored.columns.index(table + "_id")] for r, old in before[table].items())
    assert contents(spark, lake, fmt, ids=False) == contents(spark, full, ids=False)
    again = update_layers(spark, rows, lake, date, tmp_dir + "/audit", fmt)
    assert all(r[3:6] == (0, 0, 0) for r in again)


def test_a_stopped_run_resumes_with_its_unfinished_steps(spark, sf001, tmp_dir, monkeypatch):
    rows, date = sources(spark, sf001), dt.date(2024, 3, 18)
    lakes = [tmp_dir + "/one", tmp_dir + "/two"]
    for lake in lakes:
        build_layers(spark, arrived(rows, None, date - dt.timedelta(days=9)), lake)
    expected = update_layers(spark, rows, lakes[0], date, None)
    write = daily_layers.overwrite_table

    def stop(spark, df, target, *args, **more):
        write(spark, df, target, *args, **more)
        if target.endswith("sat_student_demographics") or target.endswith("fact_enrollment"):
            raise KeyboardInterrupt  # ends the run after the table was replaced

    monkeypatch.setattr(daily_layers, "overwrite_table", stop)
    for _ in range(2):
        try:
            update_layers(spark, rows, lakes[1], date, tmp_dir + "/audit", resume=True)
        except KeyboardInterrupt:
            pass
    monkeypatch.undo()
    assert update_layers(spark, rows, lakes[1], date, tmp_dir + "/audit", resume=True) == expected
    assert contents(spark, lakes[0]) == contents(spark, lakes[1])
    starts = spark.read.parquet(tmp_dir + "/audit").where("event = 'STEP_START'").groupBy("step_name").count().collect()
    assert {r.step_name for r in starts if r["count"] == 1} >= {"students", "schools", "hub_student"}
