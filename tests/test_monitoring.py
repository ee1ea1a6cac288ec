import math

from oracle import duck_rows, spark_rows

from terrace.plans import monitoring


def _close(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_students_within_bound(spark, sf01):
    got = dict(spark_rows(monitoring.approx_distinct_students_per_school(spark, sf01)))
    exact = dict(duck_rows("SELECT school_id, COUNT(DISTINCT student_usi) FROM enrollment WHERE school_id IS NOT NULL "
                           "GROUP BY school_id", sf01))
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


def test_column_profile_within_bound(spark, sf01):
    got = {r[0]: r for r in spark_rows(monitoring.approx_column_profile(spark, sf01))}
    assert len(got) == 12
    for c, (_, total, nulls, approx) in got.items():
        t, n, d = duck_rows(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE {c} IS NULL), COUNT(DISTINCT {c}) FROM enrollment",
                            sf01)[0]
        assert (total, nulls) == (t, n) and _close(approx, d), c


def test_quantiles_within_bound(spark, sf01):
    got = {(r[0], r[1]): r for r in spark_rows(monitoring.approx_step_duration_quantiles(spark, sf01))}
    vals = {}
    for p, s, d in duck_rows(
            "SELECT pipeline_name, step_name, duration_sec FROM (SELECT DISTINCT * FROM audit_event) "
            "WHERE event = 'STEP_END' AND duration_sec IS NOT NULL", sf01):
        vals.setdefault((p, s), []).append(d)
    assert set(got) == set(vals)
    for k, v in vals.items():
        v.sort()
        exact = [v[max(0, math.ceil(q * len(v)) - 1)] for q in (0.5, 0.95)]
        assert got[k][2] == len(v)
        assert all(abs(a - e) <= 0.02 * abs(e) for a, e in zip(got[k][3:], exact))


def test_anomaly_jobs_score_every_input(spark, sf01):
    vol = monitoring.dq_load_volume_anomaly(spark, sf01)
    assert vol.count() == duck_rows("SELECT COUNT(DISTINCT batch_id) FROM enrollment", sf01)[0][0]
    dur = monitoring.step_duration_anomaly(spark, sf01)
    assert dur.count() == duck_rows("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM audit_event) WHERE event = 'STEP_END' "
                                    "AND duration_sec IS NOT NULL AND step_name IS NOT NULL", sf01)[0][0]
