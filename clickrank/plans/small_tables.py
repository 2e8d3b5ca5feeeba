"""Label, time and delimited-source jobs over the census and mobile-ad tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import encode
from clickrank.session import output_folder, read_table

INCOME_HIGH = " 50000+."
INCOME_LOW = " - 50000."
NEVER_MARRIED = " Never married"


def census_label_rules():
    """Task labels: high income (null when the source is neither value) and never married."""
    income = F.when(F.col("income_50k") == INCOME_HIGH, 1.0).when(F.col("income_50k") == INCOME_LOW, 0.0)
    marital = F.when(F.col("marital_stat") == NEVER_MARRIED, 1.0).otherwise(0.0)
    return {"label_income": income, "label_marital": marital}


def derive_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two binary census labels; their source columns are dropped."""
    c = read_table(spark, folder, "census")
    out = encode.derive_labels(c, census_label_rules(), drop=["income_50k", "marital_stat"])
    return out.select("row_id", "label_income", "label_marital")


def time_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Day and hour-of-day categories from the YYMMDDHH hour code."""
    m = read_table(spark, folder, "mobile_log").select("id", "hour")
    day, hour = encode.time_parts(F.col("hour"))
    return m.select("id", day.alias("day"), hour.alias("hour_of_day"))


MOBILE_SCHEMA = (
    "id string, click int, hour int, c1 int, banner_pos int, site_id string, site_domain string, "
    "site_category string, app_id string, app_domain string, app_category string, device_id string, "
    "device_ip string, device_model string, device_type int, device_conn_type int, c14 int, c15 int, "
    "c16 int, c17 int, c18 int, c19 int, c20 int, c21 int"
)


def read_delimited_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mobile-ad log as CSV with a header, read it back under the declared schema.

    Malformed lines are counted and written to a quarantine folder.
    """
    from clickrank.sources.delimited import read_examples, write_delimited

    m = read_table(spark, folder, "mobile_log")
    names = [f.split()[0] for f in MOBILE_SCHEMA.split(", ")]
    out = output_folder(spark, "mobile-csv")
    write_delimited(m.select(*names), os.path.join(out, "log"))
    good, bad = read_examples(spark, os.path.join(out, "log"), MOBILE_SCHEMA)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return good
