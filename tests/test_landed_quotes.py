"""Unpaired quotes in landed files: made-up rows whose every character must reach the records."""

from pyspark.sql import functions as F

from terrace.functions.columns import parse_int64
from terrace.operators.history import scd1_merge


def test_integers_end_with_their_digits(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1 ",)], "t string")
    assert [r[0] for r in df.select(parse_int64("t")).collect()] == [12, None, -3, None]


def test_null_keys_are_inserted_each(spark):
    target = spark.createDataFrame([(1, "a", None)], "k int, v string, last_updated timestamp")
    source = spark.createDataFrame([(None, "b"), (None, "c"), (1, "d")], "k int, v string")
    merged = scd1_merge(target, source, ["k"], ["v"], F.lit("2024-08-01").cast("timestamp"))
    assert sorted((r.k or 0, r.v) for r in merged.collect()) == [(0, "b"), (0, "c"), (1, "d")]
