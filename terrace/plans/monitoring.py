"""Monitoring jobs: approximate profiles and learned anomaly checks on loads and runs.

Approximate counts use HyperLogLog++ sketches and quantiles use Spark's approximate
percentile; both merge partial results across tasks, so a very large group (one school with a
tenth of the rows) is summarized in pieces instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions import utc_date
from terrace.sources.tables import read_table

# Relative standard deviation for distinct-count sketches: 1% keeps a 5% bound at 5 sigma.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error below 1 in 100,000.
PERCENTILE_ACCURACY = 100_000


def approx_distinct_students_per_school(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct students per school over all enrollment extracts."""
    enrollment = read_table(spark, base, "enrollment")
    return (enrollment.where(F.col("school_id").isNotNull()).groupBy("school_id")
            .agg(F.approx_count_distinct("student_usi", DISTINCT_RSD).cast("double").alias("approx_students")))


def approx_step_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 95th percentile of successful step durations per flow step."""
    events = read_table(spark, base, "audit_event").distinct()
    ok = events.where((F.col("event") == "STEP_END") & F.col("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = ok.groupBy("pipeline_name", "step_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("pipeline_name", "step_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def column_profile(df: DataFrame) -> DataFrame:
    """Exact row and NULL counts and approximate distinct values of every column, in one pass.

    Rows are unpivoted to (column, value as text) and aggregated per column, so each column
    keeps one distinct-count sketch per task and only sketches are shuffled. Text casts of
    dates, timestamps and numbers are one-to-one, so distinct counts are unchanged.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in df.columns]))
    long = df.select(cells.alias("cell")).select("cell.*")
    profile = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("approx_distinct"))
    return profile.select("column_name", "total_rows", "null_rows", "approx_distinct")


def approx_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """The profile of every enrollment column."""
    return column_profile(read_table(spark, base, "enrollment"))


def volume_anomalies(enrollment: DataFrame, threshold: float = 3.5,
                     audit: DataFrame | None = None) -> DataFrame:
    """Flag daily batches whose row volume departs from what earlier batches predict.

    The model is learned from each batch's predecessors only: the median and the median
    absolute deviation of log row counts over all earlier batches of the same weekday kind (weekday or
    weekend). The spread is floored at the counting noise of the expected volume and is wider
    while few batches are known. A batch is flagged when its robust z-score exceeds ``threshold``;
    the first of its kind has nothing to be compared with.
    Batches are first reduced to one row each, so the windows run over a small table of batch
    days (one row per day), not over the extracts.
    """
    per_batch = enrollment.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    day = F.to_date(F.regexp_extract("batch_id", r"([0-9]{8})$", 1), "yyyyMMdd")
    per_batch = per_batch.withColumn("batch_date", day).withColumn(
        "day_kind", F.when(F.dayofweek("batch_date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")))
    w = Window.partitionBy("day_kind").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    log_rows = F.log1p(F.col("rows").cast("double"))
    with_hist = per_batch.withColumn("_log", log_rows).withColumn("_hist", F.collect_list("_log").over(w))
    median = F.expr("array_sort(_hist)[cast(floor((size(_hist) - 1) / 2) as int)]")
    with_med = with_hist.withColumn("_med", F.when(F.size("_hist") > 0, median))
    mad = F.expr("array_sort(transform(_hist, x -> abs(x - _med)))[cast(floor((size(_hist) - 1) / 2) as int)]")
    scored = with_med.withColumn("_mad", F.when(F.col("_med").isNotNull(), mad))
    # Spread: the robust deviation, but never below the counting noise of the expected volume
    # (about 1 / sqrt(count) on the log scale), so small daily counts do not look anomalous.
    spread = F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(1.0) / F.sqrt(F.expm1(F.col("_med")) + F.lit(1.0)),
                        F.lit(1.0) / F.greatest(F.size("_hist"), F.lit(1)))
    z = (F.col("_log") - F.col("_med")) / spread
    result = scored.select(
        "batch_id", "batch_date", "rows", F.size("_hist").alias("history_batches"),
        F.round(F.expm1(F.col("_med"))).alias("expected_rows"), z.alias("robust_z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))
    if audit is None:
        return result
    # Context from the run log of the same UTC day: flow runs started and steps that failed.
    day_runs = (audit.distinct().withColumn("batch_date", utc_date("timestamp")).groupBy("batch_date")
                .agg(F.count_distinct(F.when(F.col("event") == "PIPELINE_START", F.col("batch_id"))).alias("flow_runs"),
                     F.count_if(F.col("event") == "STEP_FAIL").alias("failed_steps")))
    return (result.join(day_runs, "batch_date", "left")
            .select(*result.columns, F.coalesce("flow_runs", F.lit(0)).alias("flow_runs"),
                    F.coalesce("failed_steps", F.lit(0)).alias("failed_steps")))


def dq_load_volume_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Daily extract batches whose volume departs from the learned expectation, with the day's
    flow runs and failed steps from the audit log as context."""
    return volume_anomalies(read_table(spark, base, "enrollment"), audit=read_table(spark, base, "audit_event"))


def duration_anomalies(events: DataFrame, threshold: float = 4.0, min_attempts: int = 10) -> DataFrame:
    """Flag successful step attempts whose duration is unusual for that step.

    Each step's typical log duration (median) and spread (median absolute deviation) are
    learned with approximate percentiles, aggregated per step before any shuffle, so a step
    holding most attempts is no hot spot. The per-step model has one row per step and is
    joined back; attempts beyond ``threshold`` robust z-scores are flagged.
    """
    ok = (events.distinct().where((F.col("event") == "STEP_END") & F.col("duration_sec").isNotNull()
                                  & F.col("step_name").isNotNull())
          .withColumn("_log", F.log1p("duration_sec")))
    keys = ["pipeline_name", "step_name"]
    med = ok.groupBy(*keys).agg(F.percentile_approx("_log", 0.5, PERCENTILE_ACCURACY).alias("_med"),
                                F.count(F.lit(1)).alias("attempts"))
    dev = ok.join(med, keys).withColumn("_dev", F.abs(F.col("_log") - F.col("_med")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, PERCENTILE_ACCURACY).alias("_mad"))
    model = med.join(mad, keys)
    scored = ok.join(model, keys)
    z = (F.col("_log") - F.col("_med")) / (F.greatest(F.col("_mad"), F.lit(0.05)) * F.lit(1.4826))
    return scored.select(
        "timestamp", "batch_id", "pipeline_name", "step_name", "duration_sec",
        F.round(F.expm1("_med"), 3).alias("typical_duration_sec"), z.alias("robust_z"),
        ((F.col("attempts") >= min_attempts) & (F.abs(z) > threshold)).alias("is_anomaly"))


def step_duration_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Successful step attempts scored against their step's learned duration profile."""
    return duration_anomalies(read_table(spark, base, "audit_event"))
