import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from clickrank.operators.metrics import log_loss, roc_auc
from clickrank.streaming import jobs, quality


@pytest.fixture(scope="module")
def requests(spark):
    """Made-up ad requests over three days, with repeated rows and a day without clicks."""
    draw = random.Random(7)
    start = datetime.datetime(2026, 3, 22, tzinfo=datetime.timezone.utc)
    rows = []
    for _ in range(300):
        minutes = draw.randrange(3) * 2880 + draw.randrange(1440)
        clk = int(minutes > 1440 and draw.random() < 0.3)
        rows.append((draw.randrange(50), start + datetime.timedelta(minutes=minutes), draw.randrange(9), draw.choice(["p1", "p2"]), 1 - clk, clk, 0))
    return spark.createDataFrame(rows + rows[:20], jobs.REQUEST_SCHEMA).cache()


@pytest.fixture(scope="module")
def source(requests, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("arriving") / "requests")
    requests.repartition(4).write.parquet(path)
    return path


def test_every_request_is_written_once_across_a_restart(spark, requests, source, tmp_path):
    rows = jobs.scores_across_restart(spark, source, str(tmp_path)).collect()
    expected = {(r["user_id"], r["ts"], r["adgroup_id"], r["clk"]): r["count"] for r in requests.groupBy("user_id", "ts", "adgroup_id", "clk").count().collect()}
    assert {tuple(r)[:4]: r["n_rows"] for r in rows} == expected
    assert all(0 <= r["n_first"] <= r["n_rows"] for r in rows)
    assert sum(r["n_first"] for r in rows) == 80  # one file of four


def test_quality_after_a_restart_equals_that_of_the_table(spark, requests, source, tmp_path):
    found = {r["day"]: r for r in quality.quality_across_restart(jobs.request_stream(spark, source), str(tmp_path)).collect()}
    scored = requests.withColumn("z", quality.fixed_linear_logit(F.col("pid"), F.col("adgroup_id"), F.col("ts"))).withColumn("day", F.to_date("ts"))
    assert len(found) == 3
    for day, row in found.items():
        rows = scored.where(F.col("day") <= F.lit(day))
        assert (row["n_rows"], row["n_clicks"]) == (rows.count(), rows.where("clk = 1").count())
        assert row["log_loss"] == pytest.approx(log_loss(rows, "clk", logit="z").first()["log_loss"])
        assert row["auc"] == pytest.approx(roc_auc(rows, "clk", "z").first()["auc"])
    assert found[min(found)]["auc"] is None
