"""Sketch-based estimates stay within their stated tolerance of the exact answers."""

from pyspark.sql import functions as F

from doctally.plans import stats
from tests.frames import data_dir


def test_distinct_patient_estimates_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {r.department: (r.patients, r.doc_count) for r in stats.distinct_patients_by_department(spark, base).collect()}
    approx = {r.department: (r.approx_patients, r.doc_count) for r in stats.approx_distinct_patients_by_department(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for dept, (patients, docs) in exact.items():
        est, est_docs = approx[dept]
        assert est_docs == docs
        assert abs(est - patients) <= 0.05 * patients


def test_lag_quantiles_rank_within_one_percent(spark):
    base = data_dir("sf0.01")
    lags = stats._lags(spark, base).groupBy("department").agg(F.sort_array(F.collect_list("lag")).alias("v")).collect()
    est = {r.department: r for r in stats.approx_request_lag_quantiles(spark, base).collect()}
    for row in lags:
        values = row.v
        n = len(values)
        e = est[row.department]
        assert e.n == n
        for q, got in ((0.5, e.p50), (0.9, e.p90)):
            assert got in values
            # Ranks from 1 of every element equal to the estimate; one must be close
            # enough.  Ranks are whole numbers, so below 100 lags the closest
            # possible rank can still be up to one away from q * n.
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1.0) + 1e-9
