import math

import pytest

from clickrank.operators import metrics
from clickrank.plans import fixed_scores as fs


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = 0.0
    for p in pos:
        for n in neg:
            total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties_and_odd_scores(spark):
    # Made-up scores: ties, negatives, zero, tiny and huge values, and a lone class group.
    rows = [(0.5, 1), (0.5, 0), (0.5, 1), (-3.0, 0), (0.0, 1), (0.0, 0), (1e-300, 1), (1e300, 0), (2.0, 1), (-1e-5, 0)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = metrics.roc_auc(df, "y", "s").collect()[0]
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert (got["n_pos"], got["n_neg"]) == (5, 5)
    one = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert metrics.roc_auc(one, "y", "s").collect()[0]["auc"] is None


def test_auc_is_unchanged_by_increasing_transform(spark):
    rows = [(float(i % 7) / 3.0, int(i % 3 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "s double, y int")
    a = metrics.roc_auc(df, "y", "s").collect()[0]["auc"]
    b = metrics.roc_auc(df.selectExpr("exp(s) * 10 - 4 AS s", "y"), "y", "s").collect()[0]["auc"]
    assert a == pytest.approx(b, abs=1e-12) == pytest.approx(brute_auc(rows), abs=1e-12)


def test_binned_auc_close_to_exact_and_mergeable(spark, data_dir):
    s = fs.scored_requests(spark, data_dir)
    exact = metrics.roc_auc(s, "y", "p").collect()[0]["auc"]
    binned = metrics.binned_auc(s, "y", "p").collect()[0]["auc"]
    assert abs(exact - binned) < 0.01
    a, b = s.randomSplit([0.5, 0.5], seed=3)
    merged = metrics.threshold_histogram(a, "y", "p").unionByName(metrics.threshold_histogram(b, "y", "p"))
    assert metrics.auc_from_histogram(merged).collect()[0]["auc"] == pytest.approx(binned, abs=1e-12)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (fs.fm_click_ranking, fs.FM_CLICK_RANKING_SQL, None),
        (fs.request_log_loss, fs.REQUEST_LOG_LOSS_SQL, None),
        (fs.request_roc_auc, fs.REQUEST_ROC_AUC_SQL, None),
        (fs.request_calibration, fs.REQUEST_CALIBRATION_SQL, None),
        (fs.evaluate_tasks, fs.EVALUATE_TASKS_SQL, "task"),
        (fs.sliced_metrics, fs.SLICED_METRICS_SQL, ("pid", "day")),
        (fs.rating_regression_metrics, fs.RATING_REGRESSION_METRICS_SQL, None),
    ],
)
def test_fixed_score_jobs_match_reference_sql(spark, duck, data_dir, job, sql, key):
    got = job(spark, data_dir).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    if key is not None:
        k = list(key) if isinstance(key, tuple) else [key]
        got = got.sort_values(k).reset_index(drop=True)
        want = want.sort_values(k).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns:
        for a, b in zip(got[c], want[c]):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or math.isnan(a)) and (b is None or math.isnan(b))
                else:
                    assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
            else:
                assert str(a)[:10] == str(b)[:10] if c == "day" else str(a) == str(b)
