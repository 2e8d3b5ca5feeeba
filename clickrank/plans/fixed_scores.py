"""Evaluation jobs over ad requests scored by fixed, name-derived weights.

These jobs measure ranking and calibration quality of a scorer whose weights
are derived from parameter names (see `functions.weights`), so any engine can
reproduce the scores and the metrics can be checked end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.crosses import fm_cross
from clickrank.functions.times import utc_date, utc_hour
from clickrank.functions.weights import name_hash, name_weight, named_vector, weight_name
from clickrank.operators import metrics
from clickrank.session import read_table


#: Buckets of the three fields of the fixed factorization machine.
FM_BUCKETS = {"user": 64, "hour": 24, "ad": 32}


def with_fm_logit(requests: DataFrame, dim: int = 4) -> DataFrame:
    """Add `z`: the second-order FM term over hashed user, UTC hour and hashed ad; null where an id is null.

    The vectors of the 120 buckets are computed once and joined.
    """
    buckets = {
        "user": name_hash(F.col("user_id").cast("string")) % FM_BUCKETS["user"],
        "hour": utc_hour("ts"),
        "ad": name_hash(F.col("adgroup_id").cast("string")) % FM_BUCKETS["ad"],
    }
    rows = requests.select("*", *(bucket.cast("long").alias(f"_{field}") for field, bucket in buckets.items()))
    for field, size in FM_BUCKETS.items():
        ids = requests.sparkSession.range(size).select(F.col("id").alias(f"_{field}"), named_vector(field, F.col("id"), dim).alias(f"_{field}_vector"))
        rows = rows.join(F.broadcast(ids), f"_{field}", "left")
    return rows.select(*requests.columns, fm_cross([F.col(f"_{field}_vector") for field in FM_BUCKETS], dim).alias("z"))


def fixed_linear_logit(pid: Column, adgroup_id: Column, ts: Column) -> Column:
    """z = w('pid:'+pid) + w('ad:'+adgroup_id) + w('hour:'+hour(ts))."""
    return (
        name_weight(weight_name("pid:", pid))
        + name_weight(weight_name("ad:", adgroup_id))
        + name_weight(weight_name("hour:", utc_hour(ts)))
    )


def scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ad requests with the fixed linear logit `z`, probability `p` and label `y`."""
    req = read_table(spark, folder, "ad_requests").select("pid", "adgroup_id", "ts", "clk", "conv")
    z = fixed_linear_logit(F.col("pid"), F.col("adgroup_id"), F.col("ts"))
    return req.select("pid", "ts", "clk", "conv", z.alias("z")).select(
        "*", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))).alias("p"), F.col("clk").cast("double").alias("y")
    )


def fm_click_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, log loss and the score sum of a fixed three-field FM over all ad requests."""
    requests = read_table(spark, folder, "ad_requests").select("user_id", "ts", "adgroup_id", "clk")
    # few scores are distinct, and both metrics read the counts of each
    scores = with_fm_logit(requests).groupBy("z", F.col("clk").cast("double").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    auc = metrics.roc_auc(scores, "y", "z", weight="n").select("auc")
    z, y, n = F.col("z"), F.col("y"), F.col("n")
    rest = scores.agg(
        (F.sum(metrics.cross_entropy_from_logit(z, y) * n) / F.sum("n")).alias("log_loss"),
        F.sum(z * n).alias("sum_z"),
        F.sum("n").alias("n_rows"),
    )
    one = F.lit(1).alias("_one")
    return auc.select("*", one).join(rest.select("*", one), "_one").select("auc", "log_loss", "sum_z", "n_rows")


def request_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of the fixed click scores over all ad requests."""
    return metrics.log_loss(scored_requests(spark, folder), "y", logit="z").select("log_loss", "n_rows")


def request_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC (ties half) of the fixed click probabilities."""
    return metrics.roc_auc(scored_requests(spark, folder), "y", "p")


def request_binned_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from 200 fixed thresholds, mergeable across batches."""
    return metrics.binned_auc(scored_requests(spark, folder), "y", "p", 200)


def request_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted click probability against the observed click rate."""
    return metrics.calibration(scored_requests(spark, folder), "y", "p")


def evaluate_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Per task (ctr on clk, ctcvr on conv with logit z - 2): loss, AUC, accuracy and means."""
    s = scored_requests(spark, folder)
    tasks = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("task"), F.col("z").alias("zt"), F.col("clk").cast("double").alias("yt")),
                F.struct(F.lit("ctcvr").alias("task"), (F.col("z") - 2.0).alias("zt"), F.col("conv").cast("double").alias("yt")),
            )
        ).alias("t")
    ).select("t.*")
    tasks = tasks.withColumn("pt", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("zt"))))
    auc = metrics.roc_auc(tasks, "yt", "pt", group_cols=["task"]).select("task", "auc")
    rest = tasks.groupBy("task").agg(
        F.avg(metrics.cross_entropy_from_logit(F.col("zt"), F.col("yt"))).alias("log_loss"),
        F.avg(F.when((F.col("pt") > 0.5) == (F.col("yt") == 1.0), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("yt").alias("mean_label"),
        F.avg("pt").alias("mean_prediction"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return rest.join(auc, "task", "left").select(
        "task", "log_loss", "auc", "accuracy", "mean_label", "mean_prediction", "n_rows"
    )


def sliced_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, AUC and log loss of the fixed click scores per (placement, UTC day)."""
    s = scored_requests(spark, folder).withColumn("day", utc_date("ts"))
    auc = metrics.roc_auc(s, "y", "p", group_cols=["pid", "day"]).select("pid", "day", "auc")
    rest = s.groupBy("pid", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("clk").cast("bigint").alias("n_clicks"),
        F.avg(metrics.cross_entropy_from_logit(F.col("z"), F.col("y"))).alias("log_loss"),
    )
    return rest.join(auc, ["pid", "day"], "left").select("pid", "day", "n_rows", "n_clicks", "auc", "log_loss")


def rating_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE and MAE of the fixed rating scorer 3.5 + w('user:'+id) + w('movie:'+id)."""
    r = read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating")
    pred = F.lit(3.5) + name_weight(weight_name("user:", F.col("user_id"))) + name_weight(
        weight_name("movie:", F.col("movie_id"))
    )
    return metrics.regression_metrics(r.select(pred.alias("prediction"), "rating"), "rating", "prediction")


# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests
# compare each job with it. `_W` is the name-derived weight, `_H` the name hash.
_H = "('0x' || substr(md5({}), 1, 15))::BIGINT"
_W = "(((" + _H + " % 2001) - 1000) / 1024.0)"


def _w(expr: str) -> str:
    return _W.format(expr)


_FM_FIELDS = f"""
  SELECT clk::DOUBLE AS y,
         ({_H.format("user_id::VARCHAR")} % 64)::VARCHAR AS u,
         hour(ts AT TIME ZONE 'UTC')::VARCHAR AS h,
         ({_H.format("adgroup_id::VARCHAR")} % 32)::VARCHAR AS a
  FROM ad_requests"""



def _fm_sql_term(d: int) -> str:
    u = _w("'user:' || u || ':%d'" % d)
    h = _w("'hour:' || h || ':%d'" % d)
    a = _w("'ad:' || a || ':%d'" % d)
    return f"power({u} + {h} + {a}, 2) - power({u}, 2) - power({h}, 2) - power({a}, 2)"


_FM_SCORES = "SELECT y, 0.5 * (" + " + ".join(_fm_sql_term(d) for d in range(4)) + f") AS z FROM ({_FM_FIELDS})"

_AUC_OF = """
  g AS (SELECT {score} AS s, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY 1),
  r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g)"""

FM_CLICK_RANKING_SQL = f"""
WITH scored AS ({_FM_SCORES}),
{_AUC_OF.format(score="z")}
SELECT (SELECT sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) FROM r) AS auc,
       avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS log_loss,
       sum(z) AS sum_z, count(*) AS n_rows
FROM scored"""

_SCORED = f"""
  SELECT pid, ts, clk, conv, clk::DOUBLE AS y, z, 1 / (1 + exp(-z)) AS p FROM (
    SELECT *, {_w("'pid:' || pid")} + {_w("'ad:' || adgroup_id::VARCHAR")}
              + {_w("'hour:' || hour(ts AT TIME ZONE 'UTC')::VARCHAR")} AS z
    FROM ad_requests)"""

REQUEST_LOG_LOSS_SQL = f"""
WITH scored AS ({_SCORED})
SELECT avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS log_loss, count(*) AS n_rows FROM scored"""

REQUEST_ROC_AUC_SQL = f"""
WITH scored AS ({_SCORED}),
{_AUC_OF.format(score="p")}
SELECT sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM r"""

REQUEST_CALIBRATION_SQL = f"""
WITH scored AS ({_SCORED})
SELECT avg(p) AS mean_prediction, avg(y) AS mean_label,
       CASE WHEN avg(y) <> 0 THEN avg(p) / avg(y) END AS ratio FROM scored"""

EVALUATE_TASKS_SQL = f"""
WITH base AS ({_SCORED}),
t AS (SELECT 'ctr' AS task, z AS zt, clk::DOUBLE AS yt FROM base
      UNION ALL SELECT 'ctcvr', z - 2, conv::DOUBLE FROM base),
tp AS (SELECT task, zt, yt, 1 / (1 + exp(-zt)) AS pt FROM t),
g AS (SELECT task, pt, sum(yt) AS pos, sum(1 - yt) AS neg FROM tp GROUP BY 1, 2),
r AS (SELECT task, pos, neg, coalesce(sum(neg) OVER (PARTITION BY task ORDER BY pt
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
a AS (SELECT task, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
        THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM r GROUP BY 1)
SELECT tp.task, avg(greatest(zt, 0) - zt * yt + ln(1 + exp(-abs(zt)))) AS log_loss, any_value(a.auc) AS auc,
       avg(CASE WHEN (pt > 0.5) = (yt = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(yt) AS mean_label, avg(pt) AS mean_prediction, count(*) AS n_rows
FROM tp JOIN a ON tp.task = a.task GROUP BY tp.task"""

SLICED_METRICS_SQL = f"""
WITH base AS (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day FROM ({_SCORED})),
g AS (SELECT pid, day, p, sum(y) AS pos, sum(1 - y) AS neg FROM base GROUP BY 1, 2, 3),
r AS (SELECT pid, day, pos, neg, coalesce(sum(neg) OVER (PARTITION BY pid, day ORDER BY p
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
a AS (SELECT pid, day, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
        THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM r GROUP BY 1, 2)
SELECT b.pid, b.day, count(*) AS n_rows, sum(clk)::BIGINT AS n_clicks, any_value(a.auc) AS auc,
       avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS log_loss
FROM base b JOIN a ON b.pid = a.pid AND b.day = a.day GROUP BY b.pid, b.day"""

RATING_REGRESSION_METRICS_SQL = f"""
WITH s AS (SELECT rating, 3.5 + {_w("'user:' || user_id::VARCHAR")} + {_w("'movie:' || movie_id::VARCHAR")} AS prediction
           FROM ratings)
SELECT avg(power(prediction - rating, 2)) AS mse, avg(abs(prediction - rating)) AS mae, count(*) AS n_rows FROM s"""
