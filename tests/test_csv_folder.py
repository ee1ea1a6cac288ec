"""CSV folders against Python's csv module on invented files, and the flow step around them."""

import csv
import io
import random

import pytest

from terrace.plans.csv_flow import CsvStep, SqlCheck, run_csv_step
from terrace.sources.csv_folder import read_csv_folder


@pytest.fixture()
def small_blocks(spark):
    """Blocks of 97 bytes, so that records and quoted fields cross their ends."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "97b")
    spark.conf.set(names[1], "1b")
    yield
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def write(path, rows, quoting=csv.QUOTE_MINIMAL, end="\n", start=""):
    text = io.StringIO()
    csv.writer(text, quoting=quoting, lineterminator=end).writerows(rows)
    path.write_bytes((start + text.getvalue()).encode())


def test_large_files_are_cut_into_records_by_many_tasks(spark, tmp_path, small_blocks):
    r = random.Random(7)
    odd = ['"', '""', "a\nb", "\r\n", ",", " x ", "", "é́", "0012", 'say "no",\n\n"yes"', "line\n" * 60, "\r"]
    rows = [[str(i), r.choice(odd), "".join(r.choices(odd[:10], k=3))] for i in range(400)]
    (tmp_path / "in").mkdir()
    write(tmp_path / "in" / "a.csv", [["id", "a,b", "c"], *rows[:300]])
    write(tmp_path / "in" / "b.csv", [["id", "a,b", "c"], *rows[300:]], csv.QUOTE_ALL, "\r\n", "﻿")
    write(tmp_path / "in" / "c.csv", [["id", "a,b", "c"]])
    read = read_csv_folder(spark, str(tmp_path / "in"))
    assert read.columns == ["id", "a,b", "c"]
    assert read.rdd.getNumPartitions() > 100
    assert sorted(map(tuple, read.collect()), key=lambda x: int(x[0])) == [tuple(v or None for v in row) for row in rows]


def test_headers_must_agree(spark, tmp_path):
    write(tmp_path / "a.csv", [["x", "y"], ["1", "2"]])
    assert read_csv_folder(spark, str(tmp_path), "y int, x bigint").collect() == [(2, 1)]
    write(tmp_path / "b.csv", [["y", "x"], ["1", "2"]])
    with pytest.raises(ValueError, match="different headers"):
        read_csv_folder(spark, str(tmp_path))


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_only_checked_copies_are_published(spark, tmp_path, fmt):
    (tmp_path / "in").mkdir()
    write(tmp_path / "in" / "a.csv", [["id", "at"], ["1", "2024-01-02 03:04:05.000006"], ["2", ""]])
    step = lambda **more: CsvStep(str(tmp_path / "in"), str(tmp_path / "out"), "id bigint, at timestamp", fmt=fmt, **more)
    audit = str(tmp_path / "audit")
    stored = lambda: sorted(r.id for r in spark.read.format(fmt).load(str(tmp_path / "out")).collect())
    assert run_csv_step(spark, step(), audit, "one") == 2
    micros = spark.read.schema("id bigint, at timestamp").format(fmt).load(str(tmp_path / "out")).selectExpr("max(unix_micros(at))")
    assert micros.first()[0] == 1704164645000006
    for check in [SqlCheck("SELECT count(*) FROM written", ">", "5"), SqlCheck("SELECT max(at) FROM written WHERE id = 2", ">", "0"),
                  SqlCheck("SELECT id FROM written WHERE id = 9", "==", "9"), SqlCheck("SELECT nothing", "==", "1")]:
        with pytest.raises(RuntimeError, match="checks failed"):
            run_csv_step(spark, step(checks=[check], sql="SELECT id + 10 AS id, at FROM source"), audit, "two", retries=0)
    assert stored() == [1, 2]
    run_csv_step(spark, step(mode="append", sql="SELECT id + 10 AS id, at FROM source WHERE id > 1"), audit, "three")
    assert stored() == [1, 2, 12]
    with pytest.raises(RuntimeError):
        run_csv_step(spark, step(sql="SELECT * FROM source WHERE false"), audit, "four")
    events = spark.read.parquet(audit).where("batch_id = 'four'").groupBy("event").count().collect()
    assert dict(map(tuple, events)) == {"PIPELINE_START": 1, "STEP_START": 4, "STEP_FAIL": 4, "PIPELINE_END": 1}
