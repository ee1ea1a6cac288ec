"""Data-quality checks as DataFrames.

Row-level checks on one table are evaluated together in a single aggregate, so a table is
scanned once however many checks it has. A check result is a row
``(check, observed, operator, expected, passed)``; only ``raise_on_failures`` acts on it.
Comparison operators are a fixed list; nothing from a rule is evaluated as Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import (
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NullType, StringType

from terrace.functions import parse_date_iso, parse_int64
from terrace.session import ensure_checkpoint_dir

# The comparison operators a check may use.
OPERATORS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}

# What an expression raises for a value that it cannot take; a failing cluster raises other errors.
VALUE_ERRORS = (ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException, NumberFormatException,
                SparkRuntimeException)

CHECK_SCHEMA = "check string, observed bigint, operator string, expected bigint, passed boolean"


@dataclass
class CountCheck:
    """A named count over a table's rows compared with an expected value."""

    name: str
    count: Column
    operator: str
    expected: int


def evaluate_counts(df: DataFrame, checks: list[CountCheck]) -> DataFrame:
    """Evaluate count checks on ``df`` in one aggregate; one result row per check."""
    agg = df.agg(*[c.count.alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = [F.struct(F.lit(c.name).alias("check"), F.col(f"_c{i}").cast("bigint").alias("observed"),
                     F.lit(c.operator).alias("operator"), F.lit(c.expected).cast("bigint").alias("expected"),
                     F.coalesce(OPERATORS[c.operator](F.col(f"_c{i}"), F.lit(c.expected)), F.lit(False)).alias("passed"))
            for i, c in enumerate(checks)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def raise_on_failures(results: DataFrame, label: str = "data-quality") -> None:
    """Raise ``ValueError`` listing every failed check (all checks are evaluated first)."""
    failed = results.where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"{label} checks failed: " + "; ".join(
            f"{r['check']}: {r['observed']} {r['operator']} {r['expected']}" for r in failed))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULLs per column with the table's row count, from one aggregate: one row per column."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                      for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"), F.col("_total").alias("total_rows"))
            for i, c in enumerate(columns)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "row_count",
                   identical_col: str = "all_identical") -> DataFrame:
    """Key values held by more than one row, with whether those rows are all identical.

    Identity is tested as ``min(row) <=> max(row)`` over the key's rows, which aggregates
    partially before the shuffle instead of counting distinct rows.
    """
    rest = [c for c in df.columns if c not in keys]
    whole = F.struct(*[F.col(c) for c in rest])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    return (grouped.where(F.col(count_col) > 1)
            .select(*keys, count_col, F.col("_lo").eqNullSafe(F.col("_hi")).alias(identical_col)))


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows whose non-NULL key has no parent, their distinct keys, NULL keys.

    Child keys are counted per key before the anti-join, so a key held by many rows (a large
    school, say) becomes one row before it meets the parent.
    """
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_p", F.lit(True))
    marked = per_key.join(parents, "_k", "left")
    missing = F.col("_k").isNotNull() & F.col("_p").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(missing).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"))


def convertible(value: Column, type_name: str) -> Column:
    """Whether non-NULL text converts exactly to ``type_name``.

    ``bigint`` and ``int`` take an optional sign and digits in range, ``date`` a valid
    yyyy-MM-dd date; other types use Spark's checked cast.
    """
    t = type_name.strip().lower()
    if t in ("bigint", "long"):
        return parse_int64(value).isNotNull()
    if t in ("int", "integer"):
        return parse_int64(value).isNotNull() & parse_int64(value).between(-2**31, 2**31 - 1)
    if t == "date":
        return parse_date_iso(value).isNotNull()
    return value.try_cast(t).isNotNull()


# A literal in SQL syntax: a number, a quoted string, a typed date or timestamp, a boolean or NULL.
LITERAL_PATTERN = re.compile(
    r"^\s*(NULL|TRUE|FALSE|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(E[+-]?[0-9]+)?(L|S|Y|D|F|BD)?|'(?:[^']|'')*'|(DATE|TIMESTAMP)\s*'[^']*')\s*$", re.IGNORECASE)


def rule_status(observed: Column, operator: str | None, expected: str | None, observed_type=None,
                expected_type=None) -> Column:
    """'pass', 'fail', or 'error' (unknown operator, NULL or non-literal expected, NULL observed).

    When exactly one side is text, it is read as the other side's type with ``try_cast``, so
    text that is no number or date gives 'error' instead of failing the whole report.
    """
    if operator not in OPERATORS or expected is None or not LITERAL_PATTERN.match(expected):
        return F.lit("error")
    exp = F.expr(expected)
    obs = observed
    if observed_type is not None and expected_type is not None:
        obs_text = isinstance(observed_type, StringType)
        exp_text = isinstance(expected_type, StringType)
        if obs_text and not exp_text and not isinstance(expected_type, NullType):
            obs = observed.try_cast(expected_type)
        elif exp_text and not obs_text:
            exp = exp.try_cast(observed_type)
    result = OPERATORS[operator](obs, exp)
    return (F.when(obs.isNull() | exp.isNull(), F.lit("error"))
            .when(result, F.lit("pass")).otherwise(F.lit("fail")))


def _literal_type(spark, expected: str | None):
    """The type of an expected literal, or None when it is missing or not a literal."""
    if expected is None or not LITERAL_PATTERN.match(expected):
        return None
    return spark.range(1).select(F.expr(expected)).schema[0].dataType


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _report(df: DataFrame, rule: dict, observed: Column, status: Column) -> DataFrame:
    return df.select(F.lit(rule["rule_id"]).cast("bigint").alias("rule_id"),
                     F.lit(rule["target_table"]).alias("target_table"), F.lit(rule["check_kind"]).alias("check_kind"),
                     observed.cast("string").alias("observed"), status.alias("status"),
                     F.lit(rule["severity"]).alias("severity"))


def _error_row(spark, rule: dict) -> DataFrame:
    return _report(spark.range(1), rule, F.lit(None), F.lit("error"))


def _rule_part(spark, rule: dict, tables: dict[str, DataFrame]):
    """A row-level count Column for the table's shared aggregate, or a one-row report DataFrame.

    Raises when the rule cannot be analysed; every expression is resolved here, so a bad rule
    never reaches the shared aggregate.
    """
    kind, target = rule["check_kind"], rule["target_table"]
    df = tables[target]
    col = rule.get("column_name")
    if kind in ("row_count", "not_null", "valid_type", "date_order"):
        if kind == "row_count":
            count = F.count_if(F.expr(col)) if col else F.count(F.lit(1))
        elif kind == "not_null":
            count = F.count_if(F.col(col).isNull())
        elif kind == "valid_type":
            c = F.col(col)
            count = F.count_if(c.isNotNull() & ~convertible(c.cast("string"), rule["ref_column_or_arg"]))
        else:
            first, second = [x.strip() for x in col.split(",")][:2]
            count = F.count_if(F.col(first) > F.col(second))
        df.agg(count).schema  # resolving the schema analyses the expression against the table
        return count
    if kind == "unique":
        cols = [x.strip() for x in col.split(",")]
        dup = (df.where(_all([F.col(c).isNotNull() for c in cols])).groupBy(*cols).count()
               .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v")))
        return _report(dup, rule, F.col("v"), rule_status(F.col("v"), rule["operator"], rule["expected"], LongType(),
                                                         _literal_type(spark, rule["expected"])))
    if kind == "referential":
        o = orphans(df.select(col), col, tables[rule["ref_table"]], rule["ref_column_or_arg"])
        return _report(o, rule, F.col("orphan_rows"), rule_status(F.col("orphan_rows"), rule["operator"], rule["expected"],
                                                                 LongType(), _literal_type(spark, rule["expected"])))
    if kind == "sql":
        result = spark.sql(rule["ref_column_or_arg"])
        one = result.select(F.col(result.columns[0]).alias("v")).agg(F.count(F.lit(1)).alias("n"), F.first("v").alias("v"))
        status = F.when(F.col("n") != 1, F.lit("error")).otherwise(
            rule_status(F.col("v"), rule["operator"], rule["expected"], result.schema[0].dataType,
                        _literal_type(spark, rule["expected"])))
        return _report(one, rule, F.when(F.col("n") == 1, F.col("v")), status)
    raise ValueError(f"unknown check kind {kind!r}")


def evaluate_rules(spark, rules: list[dict], tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate declared rules; one report row per rule.

    ``rules`` are dicts with rule_id, target_table, check_kind, column_name, ref_table,
    ref_column_or_arg, operator, expected and severity. Row-level kinds (row_count, not_null,
    valid_type, date_order) of one table share one aggregate; unique, referential and sql
    rules each run their own grouped, anti-join or SQL query. Counts are shown in decimal.
    """
    parts: list[DataFrame] = []

    by_table: dict[str, list[tuple[dict, Column]]] = {}
    for rule in rules:
        try:
            part = _rule_part(spark, rule, tables)
        except Exception:
            # A malformed rule (unknown table, kind or column, bad SQL) reports an error row.
            parts.append(_error_row(spark, rule))
            continue
        if isinstance(part, DataFrame):
            parts.append(part)
        else:
            by_table.setdefault(rule["target_table"], []).append((rule, part))
    for target, items in by_table.items():
        agg = tables[target].agg(*[count.alias(f"_r{i}") for i, (_, count) in enumerate(items)])
        rows = []
        for i, (rule, _) in enumerate(items):
            v = F.col(f"_r{i}")
            rows.append(F.struct(F.lit(rule["rule_id"]).cast("bigint").alias("rule_id"),
                                 F.lit(target).alias("target_table"), F.lit(rule["check_kind"]).alias("check_kind"),
                                 v.cast("string").alias("observed"),
                                 rule_status(v, rule["operator"], rule["expected"], LongType(),
                                             _literal_type(spark, rule["expected"])).alias("status"),
                                 F.lit(rule["severity"]).alias("severity")))
        parts.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def settled_rules(spark, rules: list[dict], tables: dict[str, DataFrame]) -> DataFrame:
    """The report of ``evaluate_rules``, computed and checkpointed, whatever values the tables hold.

    A rule whose expression fails on a value has status 'error'. It is found by halving the list
    of rules, so the others are still evaluated together.
    """
    ensure_checkpoint_dir(spark)
    try:
        return evaluate_rules(spark, rules, tables).checkpoint()
    except VALUE_ERRORS:
        if len(rules) == 1:
            return _error_row(spark, rules[0])
    half = len(rules) // 2
    return settled_rules(spark, rules[:half], tables).unionByName(settled_rules(spark, rules[half:], tables))
