import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.operators.linear import WeightedClassifier, balance_classes
from clickrank.operators.metrics import roc_auc
from clickrank.plans.survey_income import balanced_income_scores


def test_classes_weigh_the_same(spark):
    rows = [(1.0, 2.0)] * 3 + [(0.0, 1.0)] * 30 + [(0.0, None), (0.0, -1.0), (None, 5.0)]
    found = balance_classes(spark.createDataFrame(rows, "y double, w double"), "y", "w", "v")
    assert {r["y"]: r["s"] for r in found.groupBy("y").agg(F.round(F.sum("v"), 9).alias("s")).collect()} == {1: 18, 0: 18, None: 0}
    assert found.count() == len(rows)


def test_weights_count_like_repeated_rows(spark):
    draw = np.random.default_rng(0)
    rows = [(str(c), float(x), float(draw.random() < (0.2 + 0.5 * x if c else 0.6)), int(w)) for c, x, w in zip(draw.integers(0, 2, 400), draw.random(400), draw.integers(0, 4, 400))]
    rows += [(None, None, 0.0, 2)]
    weighted = spark.createDataFrame([(*r, 1000.0) for r in rows], "c string, x double, y double, w int, other double")
    repeated = weighted.withColumn("w", F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))))
    scores = [
        [r["prediction"] for r in WeightedClassifier(["c"], ["x"]).fit(train, "y", "w").score(weighted).collect()] for train in (weighted, repeated)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-3) and max(scores[0]) - min(scores[0]) > 0.1


def test_rare_high_incomes_are_not_drowned(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = balanced_income_scores(spark, folder)
    records = spark.read.parquet(os.path.join(folder, "census.parquet"))
    known = scores.join(records, "row_id").withColumn("label", (F.col("income_50k") == " 50000+.").cast("double")).cache()
    assert 0.18 < known.count() / records.count() < 0.22
    counts = known.groupBy("label").agg(F.sum("instance_weight").alias("n"), F.sum(F.col("instance_weight") * F.col("prediction")).alias("p")).collect()
    assert 0.35 < sum(r["p"] / r["n"] for r in counts) / 2 < 0.65
    assert roc_auc(known, "label", "prediction", "instance_weight").first()["auc"] > 0.72
