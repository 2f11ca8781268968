"""Models of particulate levels: the per-date forest, its fallback, and least squares.

The forest (10 trees, depth 5, 32 bins, variance impurity, bootstrap, one
feature tried per split) is grown for every date at once by
``aerolake.operators.forest``, so a backfill of many dates costs a fixed
number of Spark jobs and the model depends only on the rows, not on how they
are partitioned.

Least squares needs no iterative fit: one grouped aggregation gathers the
means, variances and covariances per date and the normal equations for two
features are solved in closed form as column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.values import all_usable, usable
from aerolake.operators import forest

FOREST_SEED = forest.SEED
FEATURES = ("temperature", "windspeed")
LABEL = "value"
# Relative tolerance below which the 2x2 normal matrix counts as singular.
SINGULAR_TOLERANCE = 1e-9


def assemble_features(df: DataFrame, features=FEATURES, out: str = "features",
                      as_array: bool = False) -> DataFrame:
    """Add the unscaled feature vector, in the order given."""
    assembled = VectorAssembler(inputCols=list(features), outputCol=out,
                                handleInvalid="error").transform(df)
    if as_array:
        assembled = assembled.withColumn(out, vector_to_array(out, "float64"))
    return assembled


def forest_by_group(complete: DataFrame, keys=("ds",), label: str = LABEL,
                    features=FEATURES, seed: int = FOREST_SEED) -> tuple[DataFrame, DataFrame]:
    """Fit one forest per group on exactly its rows and score those rows in-sample.

    Returns ``(scored, model)``: the rows with ``prediction`` added, and the
    model as a table of tree nodes per group.
    """
    model = forest.fit_forests(complete, list(keys), label, list(features), seed)
    scored = forest.predict_forests(complete, model, list(keys), list(features))
    return scored, model


def estimate_unmeasured(air: DataFrame, weather: DataFrame, models: DataFrame) -> DataFrame:
    """PM2.5 for formatted weather rows whose city has no usable reading on that date.

    Each row takes the prediction of its date's saved forest, or 0.0 if none was fitted.
    """
    measured = air.where(usable(LABEL)).select("ds", "city_name").distinct()
    rows = weather.where(all_usable(*FEATURES)).join(measured, ["ds", "city_name"], "left_anti")
    scored = forest.predict_forests(rows, models, ["ds"], list(FEATURES))
    return scored.withColumn("prediction", F.coalesce("prediction", F.lit(0.0)))


def fallback_prediction(joined: DataFrame) -> DataFrame:
    """Every row kept unfiltered with ``prediction = 0.0``."""
    return joined.withColumn("prediction", F.lit(0.0))


# --- least squares ---------------------------------------------------------------------------

def _ols_moments(df: DataFrame, keys, label=LABEL, features=FEATURES) -> DataFrame:
    x1, x2 = features
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(label).alias("_my"), F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"),
        F.var_pop(x1).alias("_v11"), F.var_pop(x2).alias("_v22"),
        F.covar_pop(x1, x2).alias("_v12"),
        F.covar_pop(x1, label).alias("_c1y"), F.covar_pop(x2, label).alias("_c2y"),
    )


def _solve(m: DataFrame) -> DataFrame:
    """Closed-form solution of the normal equations from centred moments.

    ``_full`` marks a unique solution. Otherwise the fitted values are still
    unique: the projection onto whichever feature still varies, or the mean.
    """
    v11, v22, v12 = F.col("_v11"), F.col("_v22"), F.col("_v12")
    det = v11 * v22 - v12 * v12
    full = (v11 > 0) & (v22 > 0) & (det > F.lit(SINGULAR_TOLERANCE) * v11 * v22)
    b1 = (F.col("_c1y") * v22 - F.col("_c2y") * v12) / det
    b2 = (F.col("_c2y") * v11 - F.col("_c1y") * v12) / det
    scale = F.greatest(F.abs(F.col("_m1")), F.lit(1.0))
    only1 = v11 > F.lit(SINGULAR_TOLERANCE) * scale * scale
    scale2 = F.greatest(F.abs(F.col("_m2")), F.lit(1.0))
    only2 = v22 > F.lit(SINGULAR_TOLERANCE) * scale2 * scale2
    return (m.withColumn("_full", full)
            .withColumn("_b1", F.when(full, b1).when(only1, F.col("_c1y") / v11).otherwise(0.0))
            .withColumn("_b2", F.when(full, b2).when(~only1 & only2, F.col("_c2y") / v22)
                        .otherwise(0.0))
            .withColumn("_a", F.col("_my") - F.col("_b1") * F.col("_m1")
                        - F.col("_b2") * F.col("_m2")))


def linear_coefficients(complete: DataFrame, keys=("ds",), label=LABEL,
                        features=FEATURES) -> DataFrame:
    """Per group: n and the unique least-squares intercept and slopes, else nulls."""
    s = _solve(_ols_moments(complete, list(keys), label, features))
    full = F.col("_full")
    return s.select(*keys, F.col("n").cast("long").alias("n"),
                    F.when(full, F.col("_a")).alias("intercept"),
                    F.when(full, F.col("_b1")).alias(f"coef_{features[0]}"),
                    F.when(full, F.col("_b2")).alias(f"coef_{features[1]}"))


def score_linear(complete: DataFrame, keys=("ds",), label=LABEL, features=FEATURES) -> DataFrame:
    """Each row plus its least-squares fitted value from its own group's line.

    The coefficient table has one row per group, so the join back is a
    shuffle on the group key; the planner broadcasts it when it is small.
    """
    x1, x2 = features
    s = _solve(_ols_moments(complete, list(keys), label, features)).select(
        *keys, "_a", "_b1", "_b2", "_m1", "_m2", "_my")
    pred = (F.col("_my") + F.col("_b1") * (F.col(x1) - F.col("_m1"))
            + F.col("_b2") * (F.col(x2) - F.col("_m2")))
    out = complete.join(s, list(keys), "inner").withColumn("prediction", pred)
    return out.select(*complete.columns, "prediction")
