import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from clickrank.operators.growing import DailySketches, GrowingDictionary, daily_values
from clickrank.plans import daily_encoders

DAYS = [datetime.date(2026, 3, d) for d in (1, 2, 4)]


@pytest.fixture(scope="module")
def log(spark):
    """Made-up values that share a long prefix, with nulls, case differences and repeated rows."""
    draw = random.Random(1)
    rows = [(draw.choice(DAYS), draw.choice([None, "a", "A ", "é"]), f"https://shop.example/{draw.randrange(300)}") for _ in range(900)]
    return spark.createDataFrame(rows + rows[:50], "day date, a string, b string").cache()


def by_hand(log):
    known, rows = {}, log.collect()
    for day in DAYS:
        for field in ("a", "b"):
            today = {r[field] or "-1" for r in rows if r["day"] == day}
            ids = known.setdefault(field, {})
            for key in sorted(today - ids.keys(), key=str.encode):
                ids[key] = (len(ids) + 1, day)
    return {(field, key, *entry) for field, ids in known.items() for key, entry in ids.items()}


def test_ids_stay_as_the_dictionary_grows(spark, log, tmp_path):
    dictionary, values = GrowingDictionary(spark, str(tmp_path)), daily_values(log, ["a", "b"], "day")
    expected = by_hand(log)
    for day in DAYS + DAYS[-1:]:  # the last day is added twice
        dictionary.add_day(values.where(F.col("day") == F.lit(day)).drop("day"), day)
        found = {tuple(r) for r in dictionary.entries().select("field", "key", "id", "first_day").collect()}
        assert found == {e for e in expected if e[3] <= day}
    assert {tuple(r)[:3] for r in dictionary.entries(DAYS[0]).collect()} == {e[:3] for e in expected if e[3] == DAYS[0]}
    new = {(r["first_day"], r["field"]): (r["n_values"], r["n_rows"]) for r in dictionary.new_rows().collect()}
    for (day, field), (n_values, n_rows) in new.items():
        keys = {e[1] for e in expected if e[0] == field and e[3] == day}
        assert n_values == len(keys) and n_rows == sum((r[field] or "-1") in keys for r in log.collect() if r["day"] == day)


def test_periods_are_counted_from_stored_days(spark, log, tmp_path):
    sketches = DailySketches(spark, str(tmp_path))
    for day in DAYS + DAYS[:1]:  # the first day is added twice
        sketches.add_days(log.where(F.col("day") == F.lit(day)), ["a", "b"], "day")
    sizes = {(r["field"], r["first_day"], r["last_day"]): r["approx_distinct"] for r in sketches.sizes().collect()}
    assert len(sizes) == 2 * 6
    for (field, first, last), size in sizes.items():
        assert size == pytest.approx(len({r[field] for r in log.collect() if first <= r["day"] <= last}), rel=0.02)


def test_log_sizes_are_close_to_exact_counts(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "display_log.parquet")).withColumn("day", F.to_date("ts")).cache()
    first, last = log.agg(F.min("day"), F.date_sub(F.max("day"), 1)).first()
    sizes = daily_encoders.field_sizes_by_period(spark, data_dir).where((F.col("first_day") == F.lit(first)) & (F.col("last_day") == F.lit(last)))
    exact = log.where(F.col("day") <= F.lit(last)).agg(*(F.count_distinct(F.coalesce(c, F.lit("-1"))).alias(c) for c in daily_encoders.SPARSE)).first()
    rows = sizes.collect()
    assert len(rows) == 26
    for r in rows:
        n = exact[r["field"]]
        assert r["hash_size"] == 5 * r["approx_distinct"] and abs(r["approx_distinct"] - n) <= (0.05 * n if n > 100 else 0)
    entries = daily_encoders.grown_dictionaries(spark, data_dir)
    assert {r["field"]: r["n"] for r in entries.groupBy("field").agg(F.max("id").alias("n")).collect()} == {
        c: log.select(F.coalesce(c, F.lit("-1"))).distinct().count() for c in daily_encoders.SPARSE
    }
