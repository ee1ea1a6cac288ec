"""Erased students leave every layered table and every file."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from oracle import duck_rows, spark_rows

from terrace.plans.erasure import PERSONAL_TABLES, deleted_students, erase_students
from terrace.plans.flows import SOURCE_TABLES, build_medallion
from terrace.sources.tables import read_table


def test_deleted_students_are_erased_everywhere(spark, sf001, tmp_dir):
    lake = tmp_dir + "/lake"
    build_medallion(spark, {t: read_table(spark, sf001, t) for t in SOURCE_TABLES}, lake, None)
    students = deleted_students(read_table(spark, sf001, "student_change"))
    gone = {r[0] for r in duck_rows("""SELECT student_usi FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_usi
        ORDER BY changed_at DESC, change_id DESC) AS n FROM student_change) WHERE n = 1 AND upper(operation) = 'D'""", sf001)}
    assert gone and {r[0] for r in students.collect()} == gone
    read = lambda t: spark.read.parquet(f"{lake}/{PERSONAL_TABLES[t][0]}/{t}")
    ids = {r.dim_student_id for r in read("dim_student").collect() if r.student_usi in gone}
    before = {t: spark_rows(read(t)) for t in PERSONAL_TABLES}
    report = erase_students(spark, students, lake, tmp_dir + "/audit", "b")
    assert sum(removed for _, _, removed, _ in report) > 0
    for table, rows_before, removed, rows_after in report:
        layer, key = PERSONAL_TABLES[table]
        at = read(table).columns.index(key)
        kept = [r for r in before[table] if r[at] not in (ids if key == "dim_student_id" else gone)]
        assert Counter(spark_rows(read(table))) == Counter(kept)
        assert (rows_before, removed, rows_after) == (len(before[table]), len(before[table]) - len(kept), len(kept))
        files = [pq.read_table(f, columns=[key]) for f in Path(lake, layer, table).rglob("*.parquet")]
        assert sum(len(f) for f in files) == len(kept)
    assert all(removed == 0 for _, _, removed, _ in erase_students(spark, students, lake, tmp_dir + "/audit", "b"))
    notes = [r.error_message for r in spark.read.parquet(tmp_dir + "/audit").where("event = 'STEP_END'").collect()]
    assert len(notes) == 12 and all(n.endswith("rows removed") for n in notes)
