"""Quality of click scores, kept up to date while requests arrive.

The stream's state holds the clicks and other shows of each distinct score and day. Each micro-batch writes the metrics
that follow from it, so late rows correct their day and all later ones, and a restart goes on from the stored state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.times import utc_date
from clickrank.operators.metrics import log_loss, roc_auc
from clickrank.plans.fixed_scores import fixed_linear_logit
from clickrank.session import cut_lineage
from clickrank.streaming.control import run_one_batch, run_to_end


def counts_by_score(requests: DataFrame) -> DataFrame:
    """(day, z, clicks, others) of a table or stream of ad requests, by UTC date and fixed linear score."""
    scored = requests.select(utc_date("ts").alias("day"), fixed_linear_logit(F.col("pid"), F.col("adgroup_id"), F.col("ts")).alias("z"), "clk")
    return scored.groupBy("day", "z").agg(F.sum("clk").alias("clicks"), F.sum(1 - F.col("clk")).alias("others"))


def quality_until_each_day(counts: DataFrame) -> DataFrame:
    """(day, n_rows, n_clicks, log_loss, auc) over each day that occurs and all days before it.

    `auc` is null while only one class has occurred. Every score is carried on from day to day, so the work is the number
    of distinct scores times that of days, whatever the number of requests.
    """
    counts = cut_lineage(counts)
    days = counts.select("day").distinct()
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    each_day = counts.groupBy("z").agg(F.min("day").alias("first")).select("z", F.explode(F.sequence("first", last)).alias("day"))
    so_far = Window.partitionBy("z").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("clicks", "others")]
    classes = F.array(*(F.struct(F.lit(float(y)).alias("y"), F.col(c).alias("n")) for y, c in ((1, "clicks"), (0, "others"))))
    rows = each_day.join(counts, ["z", "day"], "left").select("day", "z", *sums).select("day", "z", F.inline(classes)).join(F.broadcast(days), "day")
    rows = cut_lineage(rows)
    totals = rows.groupBy("day").agg(F.sum("n").cast("long").alias("n_rows"), F.sum(F.col("y") * F.col("n")).cast("long").alias("n_clicks"))
    auc = roc_auc(rows, "y", "z", "n", ["day"]).select("day", "auc")
    return totals.join(log_loss(rows, "y", logit="z", weight="n", group_cols=["day"]).drop("n_rows"), "day").join(auc, "day")


def keep_quality(stream: DataFrame, out: str):
    """A writer that stores the metrics after every micro-batch of ad requests in `out`/quality."""

    def write(counts: DataFrame, batch_id: int) -> None:
        # a batch that is repeated after a failure writes the same metrics under another name
        named = quality_until_each_day(counts).select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"))
        named.write.mode("append").partitionBy("batch_id", "attempt").parquet(os.path.join(out, "quality"))

    writer = counts_by_score(stream).writeStream.outputMode("complete").foreachBatch(write)
    return writer.option("checkpointLocation", os.path.join(out, "checkpoint"))


def latest_quality(spark: SparkSession, out: str) -> DataFrame:
    """The metrics as the last micro-batch left them."""
    stored = spark.read.parquet(os.path.join(out, "quality"))
    last = stored.agg(F.max(F.struct("batch_id", "attempt"))).first()[0]
    return stored.where((F.col("batch_id") == last["batch_id"]) & (F.col("attempt") == last["attempt"])).drop("batch_id", "attempt")


def quality_across_restart(stream: DataFrame, out: str) -> DataFrame:
    """Read a stream of ad requests to its end, with one stop after the first micro-batch; returns the final metrics."""
    run_one_batch(keep_quality(stream, out))
    run_to_end(keep_quality(stream, out))
    return latest_quality(stream.sparkSession, out)
