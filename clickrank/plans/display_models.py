"""Click models trained on the display-ad log and scored on a held-out fifth.

Every job prepares the log the same way (nulls filled, categories numbered by
sorted value and numbers min-max scaled over the whole table), holds out a
seeded 20% of distinct impressions, trains one model family with Adam
(batch 256, 10 epochs, width 4, seed 1024) and scores the held-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.models import trainer
from clickrank.models.trainer import ModelSpec, View
from clickrank.plans.display_features import DENSE, SPARSE
from clickrank.plans.display_prep import is_test, prepare_display_log
from clickrank.session import store

DIM = 4
EPOCHS = 10


def display_views(fields=SPARSE, dim=DIM, linear=True, tables=None):
    tables = tables or {}
    views = [View(f"e:{f}", f, tables.get(f, f), dim) for f in fields]
    if linear:
        views += [View(f"l:{f}", f, "lin:" + tables.get(f, f), 1) for f in fields]
    return views


def display_split(spark: SparkSession, folder: str):
    """(train, test) distinct impressions of the prepared log, which is prepared once and stored."""
    rows, _, _, _ = prepare_display_log(spark, folder)
    examples = store(rows.dropDuplicates(["impression_id"]).withColumn("label", F.col("label").cast("double")), "display-examples")
    flag = is_test(F.col("impression_id"))
    return examples.where(~flag), examples.where(flag)


def fit_and_score(spark, folder, spec: ModelSpec, epochs: int = EPOCHS) -> DataFrame:
    train_df, test_df = display_split(spark, folder)
    state = trainer.train(spec, train_df, ["impression_id"], epochs)
    return trainer.score(spec, state, test_df, ["impression_id"], ["impression_id"], ["prediction"])


def _spec(family, hp=None, dense=True, linear=True, views=None, **kw) -> ModelSpec:
    hp = dict(hp or {})
    hp.setdefault("fields", SPARSE)
    return ModelSpec(
        family=family,
        views=views if views is not None else display_views(linear=linear),
        dense=DENSE if dense else [],
        labels=["label"],
        hp=hp,
        **kw,
    )


def criteo_deepfm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFM over 26 encoded categories and 13 scaled counts."""
    return fit_and_score(spark, folder, _spec("deepfm"))


def wdl_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Wide & Deep: linear part plus a 256,128,64 relu network over all fields."""
    return fit_and_score(spark, folder, _spec("wdl"))


def fnn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """FNN: a 256,128,64 network over the field vectors plus the linear part."""
    return fit_and_score(spark, folder, _spec("fnn"))


def nfm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """NFM: bi-interaction pooling with numbers into a 256,128,64 network, plus the linear part."""
    return fit_and_score(spark, folder, _spec("nfm"))


def afm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """AFM over the categorical fields (attention factor 8, attention L2 1e-5) plus the linear part."""
    return fit_and_score(spark, folder, _spec("afm", {"attention_factor": 8, "l2_att": 1e-5}, dense=False))


def mlr_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed logistic regression with four regions over all fields."""
    views = [View(f"r:{f}", f, "region:" + f, 4) for f in SPARSE] + [View(f"b:{f}", f, "lin:base:" + f, 4) for f in SPARSE]
    spec = _spec("mlr", {"regions": 4}, views=views, loss_on="probability")
    return fit_and_score(spark, folder, spec)


def fwfm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Field-weighted FM with a 256,128,64 network and the linear part."""
    return fit_and_score(spark, folder, _spec("fwfm"))


def deepfefm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFEFM: symmetric field-pair matrices feeding the network with the field vectors."""
    return fit_and_score(spark, folder, _spec("deepfefm"))


def pnn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """PNN with inner products of field pairs; no linear part."""
    return fit_and_score(spark, folder, _spec("pnn", linear=False))


def onn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """ONN: one vector per field and partner, pair products batch-normalised into the network."""
    views = display_views()
    views += [View(f"o:{a}@{b}", a, f"{a}@{b}", DIM) for a in SPARSE for b in SPARSE if a != b]
    return fit_and_score(spark, folder, _spec("onn", views=views))


def dcn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Deep & Cross: two vector cross layers beside a 256,128,64 network, plus the linear part."""
    return fit_and_score(spark, folder, _spec("dcn", {"cross_num": 2}))


def dcnmix_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """DCN-Mix: two cross layers of 4 low-rank (32) experts beside the network."""
    return fit_and_score(spark, folder, _spec("dcnmix", {"cross_num": 2, "low_rank": 32, "num_experts": 4}))


def edcn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """EDCN over the categorical fields: gated cross and deep layers joined by bridges."""
    return fit_and_score(spark, folder, _spec("edcn", {"cross_num": 2, "tau": 1.0}, dense=False))


def xdeepfm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """xDeepFM: compressed interaction network (128,128, split half) with the network and linear part."""
    return fit_and_score(spark, folder, _spec("xdeepfm", {"cin": (128, 128), "split_half": True}))


def autoint_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """AutoInt: three self-attention layers (size 8, 2 heads) beside the network, plus the linear part."""
    return fit_and_score(spark, folder, _spec("autoint", {"att_layers": 3, "att_size": 8, "heads": 2}))


def fibinet_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """FiBiNET: squeeze-excitation reweighting and per-pair bilinear crosses into the network."""
    return fit_and_score(spark, folder, _spec("fibinet", {"reduction_ratio": 3}))


def ifm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """IFM over the categorical fields: per-row field factors refine the linear and FM terms."""
    return fit_and_score(spark, folder, _spec("ifm", dense=False))


def difm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """DIFM over the categorical fields: attention and network factors refine the linear and FM terms."""
    return fit_and_score(spark, folder, _spec("difm", {"att_size": 8, "heads": 8}, dense=False))


def ccpm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """CCPM over the categorical fields: convolutions (6,5; 4,4 filters) with k-max pooling."""
    return fit_and_score(spark, folder, _spec("ccpm", {"conv_widths": (6, 5), "conv_filters": (4, 4), "hidden": (128, 64)}, dense=False))


def fgcnn_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """FGCNN over the categorical fields: convolution-generated fields plus pair products into the network."""
    views = display_views() + [View(f"g:{f}", f, "gen:" + f, DIM) for f in SPARSE]
    hp = {"conv_widths": (7, 7, 7, 7), "conv_filters": (14, 16, 18, 20), "new_maps": (3, 3, 3, 3), "pooling": (2, 2, 2, 2)}
    return fit_and_score(spark, folder, _spec("fgcnn", hp, dense=False, views=views))


def _epoch_metrics(scored: DataFrame, label_col: str = "label") -> tuple[float, float]:
    from clickrank.operators import metrics

    loss = metrics.log_loss(scored, label_col, prediction="prediction").collect()[0]["log_loss"]
    auc = metrics.roc_auc(scored, label_col, "prediction").collect()[0]["auc"]
    return float(loss), float(auc if auc is not None else 0.5)


def fit_history(spark: SparkSession, folder: str, max_epochs: int = EPOCHS) -> DataFrame:
    """DeepFM trained epoch by epoch with train and validation loss and AUC; stops when validation loss stalls.

    The history is written as a table and returned.
    """
    import os

    from clickrank.session import output_folder

    train_df, test_df = display_split(spark, folder)
    spec = _spec("deepfm")
    history: list[tuple] = []
    best = [float("inf")]

    def on_epoch(state):
        keys = ["impression_id", "label"]
        # stored, as each metric reads all scores
        tr, va = (
            store(trainer.score(spec, state, rows, ["impression_id"], keys, ["prediction"]), "epoch-scores") for rows in (train_df, test_df)
        )
        tl, ta = _epoch_metrics(tr)
        vl, vauc = _epoch_metrics(va)
        history.append((state.epoch, tl, ta, vl, vauc))
        improved = vl < best[0]
        best[0] = min(best[0], vl)
        return improved

    trainer.train(spec, train_df, ["impression_id"], max_epochs, on_epoch=on_epoch)
    out = spark.createDataFrame(history, "epoch int, train_loss double, train_auc double, val_loss double, val_auc double")
    path = os.path.join(output_folder(spark, "fit-history"), "history")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
