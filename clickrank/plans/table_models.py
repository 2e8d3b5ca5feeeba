"""Models on the rating, mobile-ad and census tables, and DeepFM on hashed display-ad fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.models import trainer
from clickrank.models.trainer import ModelSpec, View
from clickrank.operators import encode
from clickrank.operators.lookup import map_list_ids
from clickrank.plans.display_features import DENSE, SPARSE, hash_bucket
from clickrank.plans.display_prep import is_test
from clickrank.plans.small_tables import census_label_rules
from clickrank.session import read_table, store

EPOCHS = 10


def _views(fields, dim, linear=True):
    v = [View(f"e:{f}", f, f, dim) for f in fields]
    if linear:
        v += [View(f"l:{f}", f, "lin:" + f, 1) for f in fields]
    return v


def _encode_by_sorted_string(df: DataFrame, cols) -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(encode.MISSING_CATEGORY)) for c in cols})
    # stored, as each field's join reads it
    dictionary = store(encode.label_encode(filled, cols), "dictionary")
    return encode.apply_dictionary(filled, dictionary, cols)


def criteo_hashed_deepfm_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFM with each category hashed by string form into 1,000 buckets (no dictionary)."""
    from clickrank.plans.display_features import impressions

    dl = impressions(spark, folder, ["label", *DENSE, *SPARSE])
    dl = encode.fill_missing(dl, SPARSE, DENSE)
    bounds = encode.minmax_fit(dl, DENSE)
    dl = encode.minmax_apply(dl, bounds)
    dl = dl.withColumns({c: hash_bucket(F.col(c), 1000).cast("bigint") for c in SPARSE}).withColumn(
        "label", F.col("label").cast("double")
    )
    dl = store(dl, "hashed-examples")
    flag = is_test(F.col("impression_id"))
    spec = ModelSpec("deepfm", _views(SPARSE, 4), dense=DENSE, labels=["label"], hp={"fields": SPARSE})
    state = trainer.train(spec, dl.where(~flag), ["impression_id"], EPOCHS)
    return trainer.score(spec, state, dl.where(flag), ["impression_id"], ["impression_id"], ["prediction"])


MOVIE_FIELDS = ["user_id", "movie_id", "gender", "age", "occupation", "zip"]
RATING_KEY = ["user_id", "movie_id", "timestamp"]
#: The same columns under names that encoding leaves alone.
RAW_KEY = [f"raw_{c}" for c in RATING_KEY]


def _ratings(spark, folder) -> DataFrame:
    r = read_table(spark, folder, "ratings")
    return r.select(*RATING_KEY, "rating", "genres", "gender", "age", "occupation", "zip").withColumns(
        {"rating_d": F.col("rating").cast("double"), **{raw: F.col(c) for raw, c in zip(RAW_KEY, RATING_KEY)}}
    )


def _rating_split(df: DataFrame):
    flag = is_test(F.concat_ws("|", *[F.col(c).cast("string") for c in RAW_KEY]))
    return df.where(~flag), df.where(flag)


def _regression(spark, df, views, fields, pooled=(), extra_cols=()):
    spec = ModelSpec(
        "deepfm", views, dense=[], labels=["rating_d"], tasks=["regression"], hp={"fields": fields, "pooled": list(pooled)}
    )
    tr, te = _rating_split(store(df, "rating-examples"))
    keys = [*RAW_KEY, "rating"]
    state = trainer.train(spec, tr, keys, EPOCHS)
    out = trainer.score(spec, state, te, keys, keys, ["prediction"])
    return out.select(*(F.col(raw).alias(c) for raw, c in zip(RAW_KEY, RATING_KEY)), "rating", "prediction")


def movielens_rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFM regression on six categorical user and movie fields (encoded by sorted string value)."""
    r = _encode_by_sorted_string(_ratings(spark, folder), MOVIE_FIELDS)
    return _regression(spark, r, _views(MOVIE_FIELDS, 4), MOVIE_FIELDS)


def _genre_ids(df: DataFrame) -> DataFrame:
    toks = df.withColumn("genre_tokens", encode.split_multivalue(F.col("genres"))[0])
    vocab = encode.token_vocabulary(toks, "genre_tokens", ["timestamp", "user_id", "movie_id"])
    return map_list_ids(toks, "genre_tokens", vocab.select(F.col("token").alias("key"), "id"), "genre_ids", 0)


def movielens_genre_multivalue(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFM regression with the genres as a mean-pooled multi-valued field beside six categories."""
    r = _encode_by_sorted_string(_ratings(spark, folder), MOVIE_FIELDS)
    r = _genre_ids(r)
    maxlen = r.agg(F.max(F.size("genre_ids"))).collect()[0][0] or 1
    views = _views(MOVIE_FIELDS, 4) + [View("s:genres", "genre_ids", "genres", 4, "seq", int(maxlen))]
    return _regression(spark, r, views, MOVIE_FIELDS, pooled=[("s:genres", "mean")])


def movielens_hashed_vocab_regression(spark: SparkSession, folder: str) -> DataFrame:
    """DeepFM regression on hashed fields, age through the stored dictionary and hashed genres."""
    r = _ratings(spark, folder)
    hashed = ["user_id", "movie_id", "gender", "occupation", "zip"]
    sizes = r.agg(*[F.countDistinct(c).alias(c) for c in hashed]).collect()[0].asDict()
    r = r.withColumns({c: hash_bucket(F.col(c), 5 * int(sizes[c])).cast("bigint") for c in hashed})
    age_voc = read_table(spark, folder, "vocabularies").where(F.col("field") == "age").select("field", "key", "id").distinct()
    age_voc = age_voc.withColumn("field", F.lit("age"))
    r = encode.apply_dictionary(r, age_voc, ["age"], default=0)
    r = r.withColumn("genre_ids", F.transform(encode.split_multivalue(F.col("genres"))[0], lambda t: hash_bucket(t, 100, mask_zero=True).cast("bigint")))
    maxlen = r.agg(F.max(F.size("genre_ids"))).collect()[0][0] or 1
    fields = hashed[:2] + ["gender", "age", "occupation", "zip"]
    views = _views(fields, 4) + [View("s:genres", "genre_ids", "genres", 4, "seq", int(maxlen))]
    return _regression(spark, r, views, fields, pooled=[("s:genres", "mean")])


AVAZU_USER = ["c1", "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21", "device_id", "device_model", "device_type"]
AVAZU_CONTEXT = ["banner_pos", "site_id", "site_domain", "site_category", "device_conn_type", "hour_of_day"]
AVAZU_ITEM = ["app_id", "app_domain", "app_category"]


def avazu_flen_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """FLEN on the mobile-ad log with user, context and item field groups (width 16)."""
    m = read_table(spark, folder, "mobile_log")
    day, hour = encode.time_parts(F.col("hour"))
    m = m.withColumn("day", day).withColumn("hour_of_day", hour).withColumn("click", F.col("click").cast("double"))
    fields = AVAZU_USER + AVAZU_CONTEXT + AVAZU_ITEM
    m = store(_encode_by_sorted_string(m, fields), "mobile-examples")
    flag = is_test(F.col("id"))
    spec = ModelSpec(
        "flen", _views(fields, 16), dense=[], labels=["click"],
        hp={"fields": fields, "groups": [AVAZU_USER, AVAZU_CONTEXT, AVAZU_ITEM]},
    )
    state = trainer.train(spec, m.where(~flag), ["id"], EPOCHS)
    return trainer.score(spec, state, m.where(flag), ["id"], ["id"], ["prediction"])


CENSUS_CATEGORICAL = [
    "class_worker", "education", "hs_college", "major_ind_code", "major_occ_code", "race", "hisp_origin", "sex",
    "union_member", "unemp_reason", "full_or_part_emp", "tax_filer_stat", "region_prev_res", "det_hh_summ",
    "migration_code", "fam_under_18", "country_self", "citizenship",
]
CENSUS_NUMERIC = [
    "age", "det_ind_code", "det_occ_code", "wage_per_hour", "capital_gains", "capital_losses", "stock_dividends",
    "num_emp", "own_or_self", "vet_benefits", "weeks_worked", "year", "instance_weight",
]


def census_examples(spark: SparkSession, folder: str) -> DataFrame:
    c = read_table(spark, folder, "census")
    c = encode.derive_labels(c, census_label_rules(), drop=["income_50k", "marital_stat"])
    c = _encode_by_sorted_string(c, CENSUS_CATEGORICAL)
    c = encode.fill_missing(c, [], CENSUS_NUMERIC)
    return encode.minmax_apply(c, encode.minmax_fit(c, CENSUS_NUMERIC))


def _census_task(spark, folder, family, hp) -> DataFrame:
    c = store(census_examples(spark, folder), "census-examples")
    flag = is_test(F.col("row_id"))
    hp = dict(hp, fields=CENSUS_CATEGORICAL)
    spec = ModelSpec(
        family, _views(CENSUS_CATEGORICAL, 4, linear=False), dense=CENSUS_NUMERIC,
        labels=["label_income", "label_marital"], tasks=["binary", "binary"], hp=hp,
    )
    state = trainer.train(spec, c.where(~flag), ["row_id"], EPOCHS)
    return trainer.score(spec, state, c.where(flag), ["row_id"], ["row_id"], ["pred_income", "pred_marital"])


def census_mmoe_two_task(spark: SparkSession, folder: str) -> DataFrame:
    """MMOE (3 experts of 256,128; towers of 64) for high income and never-married status."""
    return _census_task(spark, folder, "mmoe", {"num_experts": 3, "expert": (256, 128), "tower": (64,)})


def shared_bottom_two_task(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-bottom network (bottom 256,128; towers 64) for the two census tasks."""
    return _census_task(spark, folder, "shared_bottom", {"bottom": (256, 128), "tower": (64,)})


def ple_two_task(spark: SparkSession, folder: str) -> DataFrame:
    """PLE (one shared and one specific expert of 256 per task, 2 levels, towers 64)."""
    return _census_task(
        spark, folder, "ple", {"shared_experts": 1, "specific_experts": 1, "levels": 2, "expert": (256,), "tower": (64,)}
    )
