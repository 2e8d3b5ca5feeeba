"""Linear classifiers whose examples count by given weights, fitted by gradients that Spark sums over all tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.operators.encode import fill_missing, minmax_apply, minmax_fit


def balance_classes(df: DataFrame, label: str, weight: str, out_col: str) -> DataFrame:
    """Add `out_col`: `weight` times a factor per class that gives all classes the same sum of weights.

    The weights keep their total. Rows without a positive weight count 0, as does a null label.
    """
    own = F.when((F.col(weight) > 0) & F.col(label).isNotNull(), F.col(weight).cast("double")).otherwise(0.0)
    sums = df.groupBy(F.col(label).alias("_class")).agg(F.sum(own).alias("_sum")).where("_class is not null and _sum > 0")
    everything = Window.partitionBy()  # over one row for each class
    factors = sums.select("_class", (F.sum("_sum").over(everything) / F.count(F.lit(1)).over(everything) / F.col("_sum")).alias("_factor"))
    joined = df.join(F.broadcast(factors), F.col(label) == F.col("_class"), "left")
    return joined.withColumn(out_col, own * F.coalesce("_factor", F.lit(0.0))).drop("_class", "_factor")


class WeightedClassifier:
    """A logistic model over categories and numbers.

    Categories are hashed to `width` places, so new values need no dictionary; numbers are scaled to [0, 1] by the bounds
    of the training rows. Missing categories are '-1' and missing numbers 0.
    """

    def __init__(self, sparse: Sequence[str], dense: Sequence[str], width: int = 1 << 16, penalty: float = 1e-4, rounds: int = 100):
        self.sparse, self.dense, self.width, self.penalty, self.rounds = [*sparse], [*dense], width, penalty, rounds
        self.bounds: dict[str, tuple[float, float]] = {}
        self.model: PipelineModel | None = None

    def _examples(self, df: DataFrame) -> DataFrame:
        return minmax_apply(fill_missing(df, self.sparse, self.dense), self.bounds)

    def fit(self, df: DataFrame, label: str, weight: str) -> WeightedClassifier:
        """Minimise the weighted mean cross-entropy of the 0/1 labels; rows of weight 0 count nowhere."""
        rows = df.where(F.col(weight) > 0)
        self.bounds = minmax_fit(fill_missing(rows, [], self.dense), self.dense)
        hasher = FeatureHasher(numFeatures=self.width, inputCols=self.sparse + self.dense, outputCol="_features")
        fit = LogisticRegression(
            featuresCol="_features", labelCol=label, weightCol=weight, regParam=self.penalty, maxIter=self.rounds,
            probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class",
        )
        self.model = Pipeline(stages=[hasher, fit]).fit(self._examples(rows))
        return self

    def score(self, df: DataFrame, out_col: str = "prediction") -> DataFrame:
        """Add the probability of label 1. Other columns come back as the model sees them: filled and scaled."""
        if self.model is None:
            raise ValueError("fit the classifier first")
        scored = self.model.transform(self._examples(df)).withColumn(out_col, vector_to_array("_probability")[1])
        return scored.drop("_features", "_probability", "_raw", "_class")
