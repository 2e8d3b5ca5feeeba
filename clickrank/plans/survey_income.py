"""Predict high incomes from survey records that stand for different numbers of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.linear import WeightedClassifier, balance_classes
from clickrank.plans.display_prep import is_test
from clickrank.plans.small_tables import INCOME_HIGH
from clickrank.session import read_table

#: Columns of `census` that are no features.
NOT_FEATURES = {"income_50k", "row_id", "instance_weight"}


def balanced_income_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a high income for a held-out fifth of the records.

    Training records count by their survey weight, and both classes weigh the same in total, so that the few high incomes
    are not drowned by the many others.
    """
    records = read_table(spark, folder, "census")
    kinds = {f.name: isinstance(f.dataType, T.StringType) for f in records.schema if f.name not in NOT_FEATURES}
    records = records.withColumn("label", F.coalesce(F.col("income_50k") == INCOME_HIGH, F.lit(False)).cast("double"))
    held_out = is_test(F.col("row_id"))
    train = balance_classes(records.where(~held_out), "label", "instance_weight", "weight")
    model = WeightedClassifier([c for c, text in kinds.items() if text], [c for c, text in kinds.items() if not text])
    return model.fit(train, "label", "weight").score(records.where(held_out)).select("row_id", "prediction")
