"""Streaming jobs over ad requests read as a file stream.

Scoring is stateless: each row's score depends only on the row, so a stream
equals the batch job whatever the batch boundaries, and the file sink with a
checkpoint gives every row exactly once across restarts.

Training evaluates and then learns from each micro-batch inside
`foreachBatch`. Weights are written under the batch id, and a batch whose
version already exists is skipped, so a replay after a restart trains nothing
twice.
"""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickrank.functions.times import utc_hour
from clickrank.models import trainer
from clickrank.models.trainer import ModelSpec, TrainState, View
from clickrank.operators import metrics
from clickrank.plans.fixed_scores import with_fm_logit
from clickrank.session import cut_lineage, store
from clickrank.streaming.control import run_one_batch, run_to_end

REQUEST_SCHEMA = "user_id bigint, ts timestamp, adgroup_id bigint, pid string, nonclk int, clk int, conv int"


def request_stream(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """Ad requests arriving as Parquet files in `source`, at most `max_files` per micro-batch."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def score_stream(stream: DataFrame) -> DataFrame:
    """Score each request with the fixed three-field FM; no state, no cross-row work."""
    return with_fm_logit(stream.select("user_id", "ts", "adgroup_id", "clk")).withColumn(
        "prediction", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    )


def scoring_writer(spark: SparkSession, source: str, out: str) -> DataStreamWriter:
    """Writes the scores of request files to the Parquet sink `out`/rows, with a checkpoint beside it.

    Started again with the same `out`, it resumes from the checkpoint and adds only new files' rows.
    """
    writer = score_stream(request_stream(spark, source)).writeStream.format("parquet")
    return writer.option("path", os.path.join(out, "rows")).option("checkpointLocation", os.path.join(out, "checkpoint"))


def score_requests_stream(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Stream request files through the scorer until none is left; return the sink."""
    run_to_end(scoring_writer(spark, source, out))
    return spark.read.parquet(os.path.join(out, "rows"))


def scores_across_restart(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Score request files, stopping once after the first micro-batch, and show that each request was written once.

    One row for each distinct (user_id, ts, adgroup_id, clk): its prediction, its rows in the sink and how many of them
    were committed before the stop.
    """
    sink, keys = os.path.join(out, "rows"), ["user_id", "ts", "adgroup_id", "clk"]
    run_one_batch(scoring_writer(spark, source, out))
    # reading the sink shows the files that its log lists as committed
    first = cut_lineage(spark.read.parquet(sink).groupBy(*(F.col(c).alias(f"_{c}") for c in keys)).agg(F.count(F.lit(1)).alias("n_first")))
    run_to_end(scoring_writer(spark, source, out))
    rows = spark.read.parquet(sink).groupBy(*keys).agg(F.min("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_rows"))
    joined = rows.join(first, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left")
    return joined.select(*keys, "prediction", "n_rows", F.coalesce("n_first", F.lit(0)).alias("n_first"))


def _fm_spec() -> ModelSpec:
    fields = ["user_f", "ad_f", "pid_f", "hour_f"]
    views = [View(f"e:{f}", f, f, 4) for f in fields] + [View(f"l:{f}", f, "lin:" + f, 1) for f in fields]
    return ModelSpec("deepfm", views, dense=[], labels=["clk_d"], hp={"fields": fields, "hidden": ()})


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id", "ts", "adgroup_id", "clk",
        F.col("user_id").alias("user_f"),
        F.col("adgroup_id").alias("ad_f"),
        F.xxhash64("pid").alias("pid_f"),
        utc_hour("ts").cast("bigint").alias("hour_f"),
        F.col("clk").cast("double").alias("clk_d"),
        F.xxhash64("user_id", "ts", "adgroup_id", "pid", "clk", "conv").alias("_key"),
    )


class VersionedTrainer:
    """foreachBatch handler: evaluate the current weights on the batch, then train one pass on it.

    Model version k is stored under `<root>/v<k>`; a batch id with a stored
    version is a replay and is skipped.
    """

    def __init__(self, root: str):
        self.root = root
        self.spec = _fm_spec()

    def _latest(self, spark):
        from clickrank.models.persist import load_model

        versions = sorted(int(os.path.basename(p)[1:]) for p in glob.glob(os.path.join(self.root, "v*")) if os.path.exists(os.path.join(p, "done")))
        if not versions:
            return None, None
        _, state, _ = load_model(spark, os.path.join(self.root, f"v{versions[-1]}"))
        return versions[-1], state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from clickrank.models.persist import save_model

        spark = batch.sparkSession
        target = os.path.join(self.root, f"v{batch_id}")
        if os.path.exists(os.path.join(target, "done")):
            return
        _, state = self._latest(spark)
        ex = _features(batch)
        n = ex.count()
        if n == 0:
            return
        if state is None:
            state = TrainState(trainer.empty_params(spark), {"params": {}, "step": 0.0}, 0)
        scored = store(trainer.score(self.spec, state, ex, ["_key"], ["_key", "clk_d"], ["prediction"]), "batch-scores")
        ll = metrics.log_loss(scored, "clk_d", prediction="prediction").collect()[0]["log_loss"]
        auc = metrics.roc_auc(scored, "clk_d", "prediction").collect()[0]["auc"]
        new_state = trainer.train(self.spec, ex, ["_key"], 1, state=state)
        save_model(target, self.spec, new_state)
        with open(os.path.join(target, "metrics.json"), "w") as fh:
            json.dump({"batch_id": batch_id, "n_rows": n, "log_loss": ll, "auc": auc, "model_version": batch_id}, fh)
        with open(os.path.join(target, "done"), "w") as fh:
            fh.write("ok")


def train_stream(stream: DataFrame, root: str, checkpoint: str):
    handler = VersionedTrainer(root)
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def train_requests_stream(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Evaluate-then-train over request micro-batches; one metrics row per committed batch."""
    root, ckpt = os.path.join(out, "models"), os.path.join(out, "checkpoint")
    os.makedirs(root, exist_ok=True)
    stream = request_stream(spark, source)
    train_stream(stream, root, ckpt).awaitTermination()
    rows = []
    for p in sorted(glob.glob(os.path.join(root, "v*", "metrics.json"))):
        with open(p) as fh:
            rows.append(json.load(fh))
    schema = "batch_id bigint, n_rows bigint, log_loss double, auc double, model_version bigint"
    return spark.createDataFrame([(r["batch_id"], r["n_rows"], r["log_loss"], r["auc"], r["model_version"]) for r in rows], schema)
