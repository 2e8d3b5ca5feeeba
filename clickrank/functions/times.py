"""Hours and dates in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
