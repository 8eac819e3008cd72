"""Yield curve factor models: Nelson-Siegel fitting and PCA."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest

from macroframe.functions.nelson_siegel import fit_curve
from macroframe.parallelism import spread
from macroframe.schemas import DAY_KEY, MATURITIES, YIELDS
from macroframe.session import create_small_df
from macroframe.sources.tables import read_daily

MIN_KNOWN_YIELDS = 5


def fit_yield_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Nelson-Siegel level, slope, curvature and decay for each day with at least five non-null yields."""
    non_null_count = sum(col(name).isNotNull().cast("int") for name in MATURITIES)
    return (
        spread(read_daily(spark, data_dir, YIELDS))
        .withColumn("maturity_count", non_null_count)
        .filter(col("maturity_count") >= MIN_KNOWN_YIELDS)
        .withColumn("fit", fit_curve(array(*MATURITIES)))
        .select(*DAY_KEY, "maturity_count", "fit.*")
    )


def yield_curve_factors(
    spark: SparkSession, data_dir: str, factors: int = 3
) -> DataFrame:
    """Run PCA on all complete yield curves, orienting each component so its largest-magnitude loading is positive.

    The executors reduce the table to an 11 by 11 covariance matrix, and only that matrix is decomposed. The
    result is empty if the curves have zero variance.
    """
    curves = read_daily(spark, data_dir, YIELDS).select(*MATURITIES).dropna()
    (has_variance,) = curves.select(
        greatest(*(F.min(name) < F.max(name) for name in MATURITIES))
    ).first()

    rows = []
    if has_variance:
        vectors = curves.select(array_to_vector(array(*MATURITIES)).alias("curve"))
        model = PCA(k=factors, inputCol="curve").fit(vectors)
        for factor_no, (component, variance_share) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), 1
        ):
            loadings = component * np.sign(component[np.abs(component).argmax()])
            rows += [
                (factor_no, name, loading, variance_share)
                for name, loading in zip(MATURITIES, loadings)
            ]
    return create_small_df(
        spark,
        rows,
        "factor_no int, maturity string, loading double, variance_share double",
    )
