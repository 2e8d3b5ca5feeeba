"""Feature and cross jobs over the display-ad log.

Each job works per distinct impression (repeated log rows are identical
copies) on the first few categorical fields, with vectors and parameters
derived from names (see `functions.weights`). They exercise the lookups,
crosses and heads that the trained models use, in a form any engine can
reproduce exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions import crosses as X
from clickrank.functions.weights import constant_matrix, constant_weight, name_weight, named_vector, weight_name
from clickrank.operators import encode
from clickrank.session import read_table

DIM = 4
FIELDS4 = ["c1", "c2", "c3", "c4"]
SPARSE = [f"c{i}" for i in range(1, 27)]
DENSE = [f"i{i}" for i in range(1, 14)]


def impressions(spark: SparkSession, folder: str, cols) -> DataFrame:
    """One row per distinct impression with the given columns (repeats are identical copies)."""
    return read_table(spark, folder, "display_log").select("impression_id", *cols).dropDuplicates(["impression_id"])


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(encode.MISSING_CATEGORY))


def field_vectors(fields=FIELDS4, dim: int = DIM, tables: dict | None = None) -> list[Column]:
    """Vector of each field's (filled) value from its table; `tables` maps a field to a shared table name."""
    tables = tables or {}
    return [named_vector(tables.get(f, f), _filled(f), dim) for f in fields]


def _with_vectors(spark, folder, fields=FIELDS4, tables=None) -> tuple[DataFrame, list[Column]]:
    df = impressions(spark, folder, fields)
    names = [f"e_{f}" for f in fields]
    df = df.select("impression_id", *[v.alias(n) for v, n in zip(field_vectors(fields, DIM, tables), names)])
    return df, [F.col(n) for n in names]


def fm_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factorization-machine second-order term of each impression's four field vectors."""
    df, e = _with_vectors(spark, folder)
    return df.select("impression_id", X.fm_cross(e, DIM).alias("fm"))


def bi_interaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bi-interaction pooling: the pairwise products summed into one vector."""
    df, e = _with_vectors(spark, folder)
    return df.select("impression_id", X.bi_interaction(e, DIM).alias("bi"))


def inner_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inner and element-wise products of every field pair."""
    df, e = _with_vectors(spark, folder)
    return df.select("impression_id", X.inner_products(e, DIM).alias("inner"), X.hadamard_products(e, DIM).alias("hadamard"))


def kernel_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel products per pair with matrix, vector and scalar kernels."""
    df, e = _with_vectors(spark, folder)
    p = len(X.pairs(len(e)))
    kmat = constant_matrix("K:{}:{}:{}", (DIM, p, DIM))
    kvec = constant_matrix("Kv:{}:{}", (p, DIM))
    knum = constant_matrix("Kn:{}", (p,))
    return df.select(
        "impression_id",
        X.kernel_products(e, DIM, kmat, "mat").alias("mat"),
        X.kernel_products(e, DIM, kvec, "vec").alias("vec"),
        X.kernel_products(e, DIM, knum, "num").alias("num"),
    )


def field_weighted_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Field-pair dot products scaled by per-pair strengths, summed."""
    df, e = _with_vectors(spark, folder)
    r = [constant_weight(f"r:{FIELDS4[i]}:{FIELDS4[j]}") for i, j in X.pairs(4)]
    return df.select("impression_id", X.field_weighted_cross(e, DIM, r).alias("fwfm"))


def field_embedded_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Field pairs crossed through symmetric per-pair matrices."""
    import numpy as np

    df, e = _with_vectors(spark, folder)
    mats = np.stack([constant_matrix(f"W:{FIELDS4[i]}:{FIELDS4[j]}:" + "{}:{}", (DIM, DIM)) for i, j in X.pairs(4)])
    return df.select("impression_id", X.field_embedded_cross(e, DIM, mats).alias("fefm"))


def bilinear_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bilinear crosses with per-pair matrices and with one shared matrix."""
    import numpy as np

    df, e = _with_vectors(spark, folder)
    per_pair = np.stack([constant_matrix(f"B:{FIELDS4[i]}:{FIELDS4[j]}:" + "{}:{}", (DIM, DIM)) for i, j in X.pairs(4)])
    shared = constant_matrix("B:{}:{}", (DIM, DIM))
    return df.select(
        "impression_id",
        X.bilinear_cross(e, DIM, per_pair, "interaction").alias("bilinear_pair"),
        X.bilinear_cross(e, DIM, shared, "all").alias("bilinear_all"),
    )


def field_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Squeeze-and-excitation field weights and the reweighted field vectors."""
    df, e = _with_vectors(spark, folder)
    hidden = max(1, len(e) // 3)
    w1 = constant_matrix("S1:{}:{}", (len(e), hidden))
    w2 = constant_matrix("S2:{}:{}", (hidden, len(e)))
    a, re = X.field_importance(e, DIM, w1, w2)
    return df.select("impression_id", a.alias("weights"), re.alias("reweighted"))


def group_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group interaction of {c1, c2} and {c3, c4} at initial parameters."""
    df, e = _with_vectors(spark, folder)
    return df.select("impression_id", X.group_cross([e[:2], e[2:]], DIM).alias("group_cross"))


def attention_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attention-weighted pair products projected to one score, with the pair weights."""
    df, e = _with_vectors(spark, folder)
    k = 4
    score, weights = X.attention_cross(
        e,
        DIM,
        constant_matrix("A:{}:{}", (DIM, k)),
        constant_matrix("Ab:{}", (k,)),
        constant_matrix("Ah:{}", (k,)),
        constant_matrix("Ap:{}", (DIM,)),
    )
    return df.select("impression_id", score.alias("afm"), weights.alias("pair_weights"))


def polynomial_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two cross-network layers in vector and matrix form over the concatenated field vectors."""
    df, e = _with_vectors(spark, folder)
    x0 = X.flatten_fields(e, DIM)
    n = len(x0)
    vec_w = [constant_matrix(f"X:{l}:" + "{}", (n,)) for l in range(2)]
    vec_b = [constant_matrix(f"Xb:{l}:" + "{}", (n,)) for l in range(2)]
    mat_w = [constant_matrix(f"XM:{l}:" + "{}:{}", (n, n)) for l in range(2)]
    return df.select(
        "impression_id",
        X.polynomial_cross(x0, vec_w, vec_b, "vector").alias("cross_vector"),
        X.polynomial_cross(x0, mat_w, vec_b, "matrix").alias("cross_matrix"),
    )


def field_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Field vectors scaled by a softmax gate over fields (temperature 1), flattened."""
    df, e = _with_vectors(spark, folder)
    g = [constant_weight(f"G:{f}") for f in FIELDS4]
    return df.select("impression_id", X.field_gate(e, DIM, g, 1.0).alias("gated"))


def kmax_pool_job(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest values per dimension across the four field vectors."""
    df, e = _with_vectors(spark, folder)
    return df.select("impression_id", X.kmax_pool(e, DIM, 2).alias("top2"))


def field_aware_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partner-specific vectors per field pair: products e_ij * e_ji and their sums."""
    df = impressions(spark, folder, FIELDS4)
    crosses, sums = [], []
    for i, j in X.pairs(4):
        fi, fj = FIELDS4[i], FIELDS4[j]
        eij = named_vector(f"{fi}@{fj}", _filled(fi), DIM)
        eji = named_vector(f"{fj}@{fi}", _filled(fj), DIM)
        crosses.append(X.hadamard(eij, eji, DIM))
        sums.append(X.dot(eij, eji, DIM))
    return df.select("impression_id", F.array(*crosses).alias("crosses"), F.array(*sums).alias("cross_sums"))


def embedding_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of c1..c4, with c3 and c4 sharing the table `t34`."""
    df = impressions(spark, folder, FIELDS4)
    vecs = field_vectors(FIELDS4, DIM, {"c3": "t34", "c4": "t34"})
    return df.select("impression_id", F.array(*vecs).alias("fields"))


def assemble_features(vectors: list[Column], numbers: list[Column]) -> Column:
    """Flattened field vectors followed by numeric inputs; fails when both are empty."""
    if not vectors and not numbers:
        raise ValueError("assemble_features needs at least one vector or numeric input")
    parts = [v for v in vectors] + ([F.array(*numbers)] if numbers else [])
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """One dense array per impression: c1..c3 vectors then i1 and i2 (nulls as 0)."""
    df = impressions(spark, folder, ["c1", "c2", "c3", "i1", "i2"])
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("i1", "i2")]
    return df.select("impression_id", assemble_features(field_vectors(["c1", "c2", "c3"]), nums).alias("features"))


def linear_logit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide logit: per-value weights of all 26 categories plus weighted numeric inputs."""
    df = impressions(spark, folder, SPARSE + DENSE)
    z = None
    for f in SPARSE:
        t = name_weight(weight_name(f"lin:{f}:", _filled(f)))
        z = t if z is None else z + t
    for k, c in enumerate(DENSE, start=1):
        z = z + F.coalesce(F.col(c), F.lit(0.0)) * F.lit(constant_weight(f"dense:i{k}"))
    return df.select("impression_id", z.alias("linear_logit"))


def predict_head(logits: list[Column], bias: float = 0.0, task: str = "binary", use_bias: bool = True) -> Column:
    """Sum partial logits (none gives 0), add the bias, and apply the task's output function."""
    if task not in ("binary", "regression"):
        raise ValueError(f"unsupported task {task!r}")
    z = F.lit(0.0)
    for part in logits:
        z = z + part
    if use_bias:
        z = z + F.lit(float(bias))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) if task == "binary" else z


def predict_head_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logit of two partial weights plus a bias, as probability and as regression output."""
    df = impressions(spark, folder, ["c1", "c2"])
    parts = [name_weight(weight_name("c1:", _filled("c1"))), name_weight(weight_name("c2:", _filled("c2")))]
    bias = constant_weight("bias")
    logit = parts[0] + parts[1] + F.lit(bias)
    return df.select(
        "impression_id",
        logit.alias("logit"),
        predict_head(parts, bias, "binary").alias("prediction"),
        predict_head(parts, bias, "regression").alias("regression"),
    )


def hash_bucket(col: Column, num_buckets: int, mask_zero: bool = False) -> Column:
    """Hash the string form into [0, n); with `mask_zero`, '0' stays 0 and the rest land in [1, n)."""
    s = col.cast("string")
    if not mask_zero:
        return F.pmod(F.xxhash64(s), F.lit(num_buckets)).cast("int")
    return F.when(s == "0", F.lit(0)).otherwise(F.pmod(F.xxhash64(s), F.lit(num_buckets - 1)) + 1).cast("int")


def hash_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every categorical value of every impression hashed into 1,000 buckets, one row per field."""
    df = impressions(spark, folder, SPARSE)
    long = df.select(
        "impression_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), _filled(f).alias("value")) for f in SPARSE])).alias("kv"),
    ).select("impression_id", "kv.field", "kv.value")
    return long.withColumn("bucket", hash_bucket(F.col("value"), 1000))


TRANSFORM_TEXT = "ln(1 + greatest(x, 0))"


def transform_dense(df: DataFrame, specs) -> DataFrame:
    """Apply each numeric spec's transform (SQL text over `x`) to its column; nulls stay null."""
    for s in specs:
        if s.transform:
            # functions such as greatest() would turn a null into a value
            value = F.when(F.col("x").isNotNull(), F.expr(s.transform))
            df = df.withColumn("x", F.col(s.name).cast("double")).withColumn(s.name, value).drop("x")
    return df


def transform_dense_job(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen counts through their declared transform, as one array per impression."""
    from clickrank.specs import Numeric

    specs = [Numeric(c, transform=TRANSFORM_TEXT) for c in DENSE]
    df = transform_dense(impressions(spark, folder, DENSE), specs)
    return df.select("impression_id", F.array(*[F.col(c) for c in DENSE]).alias("dense"))
