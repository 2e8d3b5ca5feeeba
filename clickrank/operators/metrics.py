"""Distributed evaluation metrics.

All metrics are aggregates over the scored rows; optional `group_cols` give one
result row per slice. The exact ROC AUC never sorts the whole table in one
task: scores are first reduced to distinct values (partial aggregation before
the shuffle), then each score falls into an order-preserving fine bucket, the
running sums are taken inside buckets, and only per-bucket totals are ordered
across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_BUCKETS = 65536
_EXPONENT_SHIFT = 1100 * _MANTISSA_BUCKETS + 1


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cross_entropy_from_logit(z: Column, y: Column) -> Column:
    """Numerically stable binary cross-entropy of a logit: max(z,0) - z*y + ln(1 + e^-|z|)."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def cross_entropy_from_probability(p: Column, y: Column, eps: float = 1e-7) -> Column:
    """Binary cross-entropy of a probability, clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def order_bucket(score: Column) -> Column:
    """A bigint that never decreases as the score increases (about 65,536 buckets per octave).

    Powers of two are exact in floating point, so a value that `log2` puts on
    the wrong side of an octave boundary still lands in the right bucket.
    """
    a = F.abs(score)
    e = F.floor(F.log2(a))
    k = e * F.lit(_MANTISSA_BUCKETS) + F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_MANTISSA_BUCKETS))
    k = (k + F.lit(_EXPONENT_SHIFT)).cast("bigint")
    return F.when(score > 0, k).when(score < 0, -k).otherwise(F.lit(0).cast("bigint"))


def roc_auc(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    weight: str | Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact ROC AUC with ties counting half; columns `auc, n_pos, n_neg` per group.

    `auc` is null when a group has only one class. Counts are weighted when a
    weight column is given (then n_pos and n_neg are weighted sums cast to long).
    A row without a score (null or NaN) has no rank, so it fails the job.
    """
    groups = [F.col(g) for g in group_cols]
    y = _c(label).cast("double")
    w = F.lit(1.0) if weight is None else _c(weight).cast("double")
    base = df.select(*groups, _c(score).cast("double").alias("_s"), y.alias("_y"), w.alias("_w"))
    unscored = F.col("_s").isNull() | F.isnan("_s")
    base = base.withColumn("_s", F.when(unscored, F.raise_error(F.lit("a row to rank has no score"))).otherwise(F.col("_s")))
    per_score = (
        base.withColumn("_b", order_bucket(F.col("_s")))
        .groupBy(*group_cols, "_b", "_s")
        .agg(F.sum(F.col("_y") * F.col("_w")).alias("_pos"), F.sum((F.lit(1.0) - F.col("_y")) * F.col("_w")).alias("_neg"))
    )
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0.0)))
    per_bucket = per_score.groupBy(*group_cols, "_b").agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("_a"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    across = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_n").over(across), F.lit(0.0)))
    out = per_bucket.groupBy(*group_cols).agg(
        F.sum(F.col("_a") + F.col("_p") * F.col("_off")).alias("_num"),
        F.sum("_p").alias("_P"),
        F.sum("_n").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N")))
    return out.select(
        *group_cols,
        auc.alias("auc"),
        F.round(F.col("_P")).cast("bigint").alias("n_pos"),
        F.round(F.col("_N")).cast("bigint").alias("n_neg"),
    )


def log_loss(
    df: DataFrame,
    label: str | Column,
    logit: str | Column | None = None,
    prediction: str | Column | None = None,
    weight: str | Column | None = None,
    group_cols: Sequence[str] = (),
    eps: float = 1e-7,
) -> DataFrame:
    """Mean (optionally weighted) binary cross-entropy; columns `log_loss, n_rows`.

    Give either logits (exact, stable form) or probabilities (clipped to [eps, 1-eps]).
    """
    if (logit is None) == (prediction is None):
        raise ValueError("give exactly one of logit or prediction")
    y = _c(label).cast("double")
    ce = cross_entropy_from_logit(_c(logit).cast("double"), y) if logit is not None else cross_entropy_from_probability(
        _c(prediction).cast("double"), y, eps
    )
    w = F.lit(1.0) if weight is None else _c(weight).cast("double")
    return df.groupBy(*group_cols).agg(
        (F.sum(ce * w) / F.sum(w)).alias("log_loss"), F.count(F.lit(1)).alias("n_rows")
    )


def calibration(df: DataFrame, label: str | Column, prediction: str | Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean prediction, mean label and their ratio (null when the mean label is 0)."""
    out = df.groupBy(*group_cols).agg(
        F.avg(_c(prediction).cast("double")).alias("mean_prediction"),
        F.avg(_c(label).cast("double")).alias("mean_label"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("mean_label") != 0, F.col("mean_prediction") / F.col("mean_label"))
    )


def regression_metrics(df: DataFrame, label: str | Column, prediction: str | Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean squared and mean absolute error; columns `mse, mae, n_rows`."""
    e = _c(prediction).cast("double") - _c(label).cast("double")
    return df.groupBy(*group_cols).agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.count(F.lit(1)).alias("n_rows")
    )


def binned_auc(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    num_thresholds: int = 200,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """ROC AUC from counts at fixed thresholds 0, 1/(n-1), ..., 1 (ends nudged outside [0, 1]).

    Each row is reduced to the number of thresholds its probability exceeds, so
    the state is a histogram of `num_thresholds + 1` cells per class that adds
    across batches. The AUC is the trapezoid area under the resulting points.
    """
    hist = threshold_histogram(df, label, prediction, num_thresholds, group_cols)
    return auc_from_histogram(hist, num_thresholds, group_cols)


def threshold_histogram(df, label, prediction, num_thresholds: int = 200, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and cell m (thresholds exceeded): positive and negative counts. Mergeable by sum."""
    n = num_thresholds
    p = _c(prediction).cast("double")
    y = _c(label).cast("double")
    top = float(n - 1)
    i_star = F.floor(p * F.lit(top)).cast("int")
    # Inner thresholds i/(n-1), i = 1..n-2; all i <= floor(p(n-1)) - 1 are safely below p.
    base = F.least(F.greatest(i_star - F.lit(1), F.lit(0)), F.lit(n - 2))

    def exceeds(i: Column) -> Column:
        return F.when((i >= 1) & (i <= n - 2) & (p > i.cast("double") / F.lit(top)), 1).otherwise(0)

    inner = base + exceeds(i_star) + exceeds(i_star + 1)
    # The lowest threshold sits just below 0 and the highest just above 1.
    eps = 1e-7
    cells = (
        F.when(p > -eps, F.lit(1)).otherwise(F.lit(0))
        + F.when(p >= 0.0, inner).otherwise(F.lit(0))
        + F.when(p > 1.0 + eps, F.lit(1)).otherwise(F.lit(0))
    )
    return (
        df.select(*group_cols, cells.alias("cell"), y.alias("_y"))
        .groupBy(*group_cols, "cell")
        .agg(F.sum("_y").alias("pos"), F.sum(F.lit(1.0) - F.col("_y")).alias("neg"))
    )


def auc_from_histogram(hist: DataFrame, num_thresholds: int = 200, group_cols: Sequence[str] = ()) -> DataFrame:
    """Trapezoid AUC from a (possibly merged) threshold histogram of `threshold_histogram`."""
    n = num_thresholds
    hist = hist.groupBy(*group_cols, "cell").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    if group_cols:
        keys = hist.select(*group_cols).distinct()
    else:
        keys = hist.sparkSession.range(1).drop("id")
    # Every (group, cell) appears once, so the running sums below see all cells.
    grid = keys.select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(n))).alias("cell"))
    h = grid.join(hist, [*group_cols, "cell"], "left").fillna(0.0, ["pos", "neg"])
    at_or_above = Window.partitionBy(*group_cols).orderBy(F.col("cell").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group_cols)
    h = (
        h.withColumn("tp", F.sum("pos").over(at_or_above))
        .withColumn("fp", F.sum("neg").over(at_or_above))
        .withColumn("P", F.sum("pos").over(whole))
        .withColumn("N", F.sum("neg").over(whole))
    )
    # Threshold i is exceeded by the rows whose cell count is above i.
    pts = h.where(F.col("cell") >= 1).select(
        *group_cols,
        (F.col("cell") - 1).alias("i"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(0.0).alias("tpr"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).otherwise(0.0).alias("fpr"),
    )
    nxt = Window.partitionBy(*group_cols).orderBy("i")
    pts = pts.withColumn("tpr2", F.lead("tpr").over(nxt)).withColumn("fpr2", F.lead("fpr").over(nxt))
    area = F.sum(
        F.when(F.col("tpr2").isNotNull(), (F.col("fpr") - F.col("fpr2")) * (F.col("tpr") + F.col("tpr2")) / 2.0)
    )
    return pts.groupBy(*group_cols).agg(area.alias("auc"))
