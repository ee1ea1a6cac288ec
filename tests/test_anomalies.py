"""Learned checks find anomalies planted in made-up series and leave normal points alone."""

import datetime as dt
import random

from pyspark.sql import functions as F

from terrace.plans.monitoring import duration_anomalies, volume_anomalies


def test_volume_check_flags_a_spike_and_a_drop_only(spark):
    rnd = random.Random(11)
    start = dt.date(2024, 1, 1)
    counts = {}
    for d in range(90):
        day = start + dt.timedelta(days=d)
        weekend = day.weekday() >= 5
        counts[day] = rnd.randint(8, 12) if weekend else rnd.randint(90, 110)
    spike, drop = start + dt.timedelta(days=50), start + dt.timedelta(days=71)  # both weekdays
    counts[spike], counts[drop] = 1000, 4
    batches = spark.createDataFrame([(f"daily_{d:%Y%m%d}", n) for d, n in counts.items()], "batch_id string, n int")
    rows = batches.select("batch_id", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    flagged = {r[0] for r in volume_anomalies(rows).where("is_anomaly").select("batch_id").collect()}
    assert flagged == {f"daily_{spike:%Y%m%d}", f"daily_{drop:%Y%m%d}"}


def test_duration_check_flags_an_outlier_attempt(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(hours=i), f"b{i}", "p", "load", "STEP_END", 10 + rnd.uniform(-1, 1), None) for i in range(60)]
    rows.append((t0 + dt.timedelta(hours=61), "b61", "p", "load", "STEP_END", 200.0, None))
    rows += [(t0 + dt.timedelta(hours=i), f"c{i}", "p", "rare", "STEP_END", float(i * 50 + 1), None) for i in range(4)]
    rows.append(rows[0])  # a logged-twice copy is counted once
    rows.append((t0, "b0", "p", None, "PIPELINE_END", 99.0, None))
    events = spark.createDataFrame(rows, "timestamp timestamp, batch_id string, pipeline_name string, step_name string, "
                                         "event string, duration_sec double, error_message string")
    scored = duration_anomalies(events)
    flagged = [(r[0], r[1]) for r in scored.where("is_anomaly").select("batch_id", "step_name").collect()]
    assert flagged == [("b61", "load")]
    assert scored.count() == 65
