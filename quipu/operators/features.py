"""Model features: exact stratified split, label encoder, standard scaler, vector.

Fitted state is small by construction (one mean and deviation per numeric
feature, one code per category value), is computed by a single aggregate on
the executors, and is stored as Parquet tables next to the model so scoring
jobs apply exactly the training transform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quipu.operators.ranking import ceil_share, running_totals
from quipu.session import require_small
from quipu.sources.schemas import LABEL

FUZZY_FEATURE = "score_riesgo_difuso"
# Numeric model features, scaled with training mean and population deviation.
NUMERIC_FEATURES = [
    "monto", "PlazoReal", "TasaEfectiva", "SalarioNormalizado", "EdadDesembolsoNormalizada",
    "Dependientes", "iAntiguedadBancarizado", "ScoreOriginacionMicro", "Score_Sobreendeudamiento",
    "MaxMontoInterno", "Bal_TotalActivosNormalizado", "NetoIngresosNegocioNormalizado",
    "LiquidezDisponibleNormalizado", "covid_intensity", "temperatura_anomalia",
]
SCALED_FEATURES = [FUZZY_FEATURE, *NUMERIC_FEATURES]
# Coded features used as given.
CODED_FEATURES = ["Sexo", "NivelInstruccion", "SegmentoCartera"]
CATEGORICAL_FEATURES = ["EstadoCivil"]
FEATURE_ORDER = [*SCALED_FEATURES, *CODED_FEATURES, *[f"{c}_encoded" for c in CATEGORICAL_FEATURES]]

NULL_CATEGORY = "nan"
UNSEEN_CODE = -1
MAX_CATEGORIES = 10_000
SPLIT_SEED = 42
TEST_SHARE = 0.2
#: About so many rows share a range of hash values; only the range in which the test rows end is ranked.
ROWS_PER_SPLIT_BUCKET = 20_000


def stratified_split(df: DataFrame, id_col: str = "loan_id", label_col: str = LABEL,
                     seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split``: exactly ceil(test_share * n) 'test' rows per label, else 'train'.

    Rows are ordered by a seeded hash of the id (ties by id), so the split
    depends only on the ids and the seed, never on partitioning.
    """
    bits = max(1, min(20, (df.count() // ROWS_PER_SPLIT_BUCKET).bit_length()))
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    # Bucket = top bits of the hash with its sign bit flipped, which rise with the signed hash.
    bucket = F.shiftrightunsigned(hashed.bitwiseXOR(F.lit(-(2 ** 63))), 64 - bits)
    of_label = Window.partitionBy(label_col)
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumns({"_k": ceil_share(F.sum("_n").over(of_label), test_share),
                                 "_before": F.sum("_n").over(of_label.orderBy("_bucket")) - F.col("_n")})
    # Per label the bucket in which its test rows end.
    before, upto = F.col("_before"), F.col("_before") + F.col("_n")
    ends = counts.where((upto >= F.col("_k")) & ((before < F.col("_k")) | (before == 0))).collect()
    if not ends:
        return df.withColumn("split", F.lit("train")).limit(0)
    label = F.col(label_col)
    of_row = lambda values: F.create_map(*[x for r, v in zip(ends, values) for x in (F.lit(r[label_col]).cast(df.schema[label_col].dataType), F.lit(v))])[label]
    end, left = of_row([r["_bucket"] for r in ends]), of_row([r["_k"] - r["_before"] for r in ends])
    flagged = lambda rows, test: rows.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))
    rank = F.row_number().over(of_label.orderBy(hashed, id_col))
    # Only the rows of those buckets are moved and ranked.
    return flagged(df.where(bucket != end), bucket < end).union(flagged(df.where(bucket == end), rank <= left))


def even_folds(df: DataFrame, folds: int, id_col: str = "loan_id", label_col: str = LABEL, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` (0 to ``folds`` - 1): within each label the fold sizes differ by at most one.

    Rows are dealt in the order of a seeded hash of the id (ties by id), so a row's fold
    depends only on the ids and the seed.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    # The hash's first twelve bits, sign flipped, rise with the signed hash.
    keyed = keyed.withColumn("_hb", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))), 52))
    ranked = running_totals(keyed, [label_col], ["_h", id_col], F.lit(1), "_rank", bucket_col="_hb")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_h", "_hb", "_rank")


def category_key(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))


def fit_label_encoder(train: DataFrame, col: str) -> DataFrame:
    """Mapping value -> 0-based rank among the sorted (binary order) distinct values."""
    distinct = train.select(category_key(col).alias("value")).distinct()
    values = sorted(r.value for r in require_small(distinct, f"distinct values of {col}",
                                                   MAX_CATEGORIES).collect())
    spark = train.sparkSession
    return spark.createDataFrame([(col, v, i) for i, v in enumerate(values)],
                                 "column_name string, value string, code int")


def apply_label_encoder(df: DataFrame, mapping: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_encoded``; values unseen in training get -1."""
    m = mapping.where(F.col("column_name") == col).select(F.col("value").alias("_v"),
                                                          F.col("code").alias("_code"))
    out = df.join(F.broadcast(m), category_key(col) == F.col("_v"), "left")
    return out.withColumn(f"{col}_encoded", F.coalesce(F.col("_code"), F.lit(UNSEEN_CODE)).cast("int")) \
              .drop("_v", "_code")


def fit_scaler(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: mean and population deviation over non-null training values."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        # Partial sums leave a constant column with a tiny deviation that would blow values up.
        spread = F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))
        aggs += [F.avg(x).alias(f"m{i}"), spread.alias(f"s{i}")]
    row = train.agg(*aggs).first()
    spark = train.sparkSession
    return spark.createDataFrame([(c, row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)],
                                 "column_name string, mean double, std double")


def scaler_params(scaler: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    return {r.column_name: (r.mean, r.std) for r in scaler.collect()}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """x' = (x - mean) / std in place; zero deviation divides by 1; NULL stays NULL."""
    new = {}
    for c, (mean, std) in params.items():
        if c not in df.columns:
            continue
        div = std if std not in (None, 0.0) else 1.0
        new[c] = (F.col(c).cast("double") - F.lit(mean if mean is not None else 0.0)) / F.lit(div)
    return df.withColumns(new)


def scaled_literal(params: dict[str, tuple[float | None, float | None]], col: str, value: float) -> float:
    """``value`` of ``col`` after the fitted scaling."""
    mean, std = params[col]
    return (value - (mean if mean is not None else 0.0)) / (std if std not in (None, 0.0) else 1.0)


def with_feature_vector(df: DataFrame, feature_order: list[str] = FEATURE_ORDER) -> DataFrame:
    """``features`` = array of the features in order; absent or NULL values are 0."""
    parts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in df.columns else F.lit(0.0)
             for c in feature_order]
    return df.withColumn("features", F.array(*parts))


def transform_features(df: DataFrame, params, mapping: DataFrame) -> DataFrame:
    """Encode, scale and assemble: the transform shared by training and scoring."""
    for c in CATEGORICAL_FEATURES:
        df = apply_label_encoder(df, mapping, c)
    return with_feature_vector(apply_scaler(df, params))

