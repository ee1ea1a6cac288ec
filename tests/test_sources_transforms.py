import datetime as dt
import os

from oracle import spark_rows
from pyspark.sql import functions as F

from terrace.operators.transforms import derive, rename, stamp
from terrace.plans.storage import run_sql_script, source_view
from terrace.sources.tables import overwrite_parquet


def test_rename_stamp_derive(spark):
    # A made-up student row for the test.
    df = spark.createDataFrame([(1, " Ann ", "Lee")], "StudentUSI bigint, FirstName string, LastSurname string")
    out = derive(stamp(rename(df, {"StudentUSI": "student_usi"}), "b1", dt.datetime(2024, 1, 1)),
                 {"full": "concat_ws(' ', trim(FirstName), LastSurname)", "twice": F.col("student_usi") * 2})
    assert out.columns == ["student_usi", "FirstName", "LastSurname", "batch_id", "loaded_at", "full", "twice"]
    assert spark_rows(out)[0][3:] == ("b1", dt.datetime(2024, 1, 1), "Ann Lee", 2)


def test_source_view_reads_csv_with_a_schema_keeping_leading_zeros(spark, tmp_dir):
    # Made-up rows for the test: a quoted comma, a quoted line break and a leading-zero id.
    path = os.path.join(tmp_dir, "s.csv")
    with open(path, "w", newline="") as f:
        f.write('id,name\r\n007,"Lee, Jr."\r\n010,"two\nlines"\r\n')
    df = source_view(spark, "landed", path, "csv", {"header": "true", "multiLine": "true", "escape": '"'},
                     schema="id string, name string")
    assert sorted(spark_rows(spark.table("landed"))) == [("007", "Lee, Jr."), ("010", "two\nlines")]
    assert df.columns == ["id", "name"]


def test_overwrite_from_itself_never_leaves_the_folder_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(10).write.parquet(path)
    rows = overwrite_parquet(spark, spark.read.parquet(path).where("id < 5"), path)
    assert rows == 5 and spark.read.parquet(path).count() == 5


def test_failed_check_keeps_the_previous_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(3).write.parquet(path)

    def refuse(staged):
        raise ValueError("no")

    try:
        overwrite_parquet(spark, spark.range(100), path, check=refuse)
    except ValueError:
        pass
    assert spark.read.parquet(path).count() == 3


def test_sql_script_with_literals_and_parameters(spark):
    spark.range(5).createOrReplaceTempView("nums")
    out = run_sql_script(spark, """BEGIN
      -- a comment; with a semicolon
      CREATE OR REPLACE TEMPORARY VIEW picked AS SELECT id, 'a;--b' AS s FROM nums WHERE id >= :lo;
      CREATE OR REPLACE TEMPORARY VIEW counted AS SELECT COUNT(*) AS n, MIN(s) AS s FROM picked;
    END""", "counted", args={"lo": 3})
    assert spark_rows(out) == [(2, "a;--b")]
