"""Projection, cleaning and encoder fitting over example tables.

Fitted encoders are DataFrames (dictionaries) or a handful of numbers (column
minimum and maximum), never per-row Python. Dictionaries are numbered with a
two-level rank so no single task orders a whole field: values fall into
ordered prefix buckets, bucket sizes are totalled, and each value's id is its
bucket's offset plus its rank inside the bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.metrics import order_bucket
from clickrank.operators.ranking import global_row_number, number_in_order

MISSING_CATEGORY = "-1"

# The smallest dictionaries are joined by broadcast as long as all of them together fit these bytes; others are shuffled.
BROADCAST_DICTIONARY_BYTES = 256 << 20
# What an entry takes in memory besides its key.
ENTRY_BYTES = 64


def fill_missing(df: DataFrame, sparse: Sequence[str], dense: Sequence[str]) -> DataFrame:
    """Null categories become '-1'; null or NaN numbers become 0."""
    repl = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)) for c in sparse}
    for c in dense:
        x = F.col(c).cast("double")
        repl[c] = F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))
    return df.withColumns(repl)


def select_features(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Project declared (name, type) columns once each, in order, casting each.

    A declared column missing from the input raises with its name; a value
    that cannot be cast fails the job with the column's name.
    """
    seen: dict[str, str] = {}
    for name, typ in columns:
        if name not in seen:
            seen[name] = typ
    missing = [n for n in seen if n not in df.columns]
    if missing:
        raise ValueError(f"declared feature columns missing from input: {missing}")
    out = []
    for name, typ in seen.items():
        src = F.col(name)
        checked = F.when(
            src.isNotNull() & src.try_cast(typ).isNull(), F.raise_error(F.lit(f"cannot cast column {name} to {typ}"))
        ).otherwise(src.try_cast(typ))
        out.append(checked.cast(typ).alias(name))
    return df.select(*out)


def derive_labels(df: DataFrame, rules: Mapping[str, Column], drop: Sequence[str] = ()) -> DataFrame:
    """Add label columns from predicates or value maps, then drop their source columns."""
    return df.withColumns(dict(rules)).drop(*drop)


def time_parts(col: Column) -> tuple[Column, Column]:
    """Day and hour-of-day strings (characters 5-6 and 7-8) of a YYMMDDHH code."""
    s = F.lpad(col.cast("string"), 8, "0")
    return F.substring(s, 5, 2), F.substring(s, 7, 2)


def split_multivalue(col: Column, sep: str = "|") -> tuple[Column, Column]:
    """Tokens of a delimited string (separator taken literally) and their count."""
    tokens = F.split(col, "\\Q" + sep + "\\E", -1)
    return tokens, F.size(tokens)


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("key")) for c in cols])).alias("kv")
    ).select("kv.field", "kv.key")


def rank_within_field(values: DataFrame, start: int = 0) -> DataFrame:
    """Number distinct (field, key) rows densely from `start` in binary key order, per field."""
    ranked = number_in_order(values.where(F.col("key").isNotNull()), [F.col("key")], ["field"], "_place")
    return ranked.select("field", "key", (F.col("_place") - 1 + F.lit(start)).cast("bigint").alias("id"))


def label_encode(df: DataFrame, cols: Sequence[str], start: int = 0) -> DataFrame:
    """Fit dictionaries (field, key, id): distinct values in binary order numbered from `start`."""
    return rank_within_field(_long_values(df, cols).distinct(), start)


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Rows per field of a dictionary (one small aggregate)."""
    return {r["field"]: int(r["n"]) for r in dictionary.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}


def broadcast_fields(dictionary: DataFrame) -> set[str]:
    """Fields whose dictionaries may be sent to all tasks: the smallest ones that fit BROADCAST_DICTIONARY_BYTES together."""
    size = F.sum(F.octet_length("key") + ENTRY_BYTES)
    small, left = set(), BROADCAST_DICTIONARY_BYTES
    for row in dictionary.groupBy("field").agg(size.alias("bytes")).orderBy("bytes").collect():
        left -= row["bytes"] or 0
        if left >= 0:
            small.add(row["field"])
    return small


def apply_dictionary(df: DataFrame, dictionary: DataFrame, cols: Sequence[str], default: int | None = None, suffix: str = "") -> DataFrame:
    """Replace each column by its dictionary id (or add `col+suffix`); misses give `default`.

    Each field is one join. Small dictionaries are broadcast; the rest use a shuffled join, where adaptive execution splits
    hot keys.
    """
    dictionary = dictionary.where(F.col("field").isin(*cols))
    small, out = broadcast_fields(dictionary), df
    for c in cols:
        d = dictionary.where(F.col("field") == c).select(F.col("key").alias(f"_k_{c}"), F.col("id").alias(f"_id_{c}"))
        if c in small:
            d = F.broadcast(d)
        out = out.join(d, out[c].cast("string") == d[f"_k_{c}"], "left").drop(f"_k_{c}")
        idc = F.col(f"_id_{c}") if default is None else F.coalesce(F.col(f"_id_{c}"), F.lit(default).cast("bigint"))
        out = out.withColumn(c + suffix, idc).drop(f"_id_{c}")
    return out


def minmax_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per-column (min, max) from one aggregate; the result is 2 numbers per column."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"mn_{c}"), F.max(F.col(c).cast("double")).alias(f"mx_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}


def minmax_apply(df: DataFrame, bounds: Mapping[str, tuple[float, float]], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """(x - min) / (max - min) scaled to [lo, hi]; a constant column gives lo."""
    repl = {}
    for c, (mn, mx) in bounds.items():
        x = F.col(c).cast("double")
        if mn is None or mx is None or mx == mn:
            repl[c] = F.when(x.isNull(), None).otherwise(F.lit(float(lo)))
        else:
            repl[c] = F.lit(float(lo)) + (x - F.lit(float(mn))) / F.lit(float(mx - mn)) * F.lit(float(hi - lo))
    return df.withColumns(repl)


def bounds_frame(spark, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """The fitted bounds as a table (field, min, max) for storage."""
    schema = T.StructType(
        [T.StructField("field", T.StringType()), T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType())]
    )
    return spark.createDataFrame([(c, mn, mx) for c, (mn, mx) in bounds.items()], schema)


def token_vocabulary(df: DataFrame, tokens: str, order_cols: Sequence[str], bucket_col: str | None = None) -> DataFrame:
    """Ids from 1 for distinct tokens in order of first appearance (rows by `order_cols`, then position).

    Columns: token, id, and `first` (a struct of the ordering columns and the
    position where the token first appears). The first appearance is a
    minimum over structs with a partial aggregate, so each token is one row
    after the shuffle; numbering uses an ordered bucket on the first ordering
    column (or `bucket_col`) instead of one global window.
    """
    first = (
        df.select(*order_cols, F.posexplode(tokens).alias("_pos", "token"))
        .groupBy("token")
        .agg(F.min(F.struct(*[F.col(c) for c in order_cols], F.col("_pos"))).alias("first"))
    )
    lead = bucket_col or order_cols[0]
    bucket = order_bucket(F.col(f"first.{lead}").cast("double"))
    order = [F.col(f"first.{c}") for c in order_cols] + [F.col("first._pos")]
    return global_row_number(first, bucket, order, name="id").select("token", "id", "first")
