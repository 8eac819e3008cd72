"""Predict the probability that an area enters a recession within a year from its yield curve and indicators."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    explode,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from macroframe.functions.dates import month_number, month_start
from macroframe.parallelism import never_broadcast
from macroframe.plans.learning.saved_models import load_model, save_model
from macroframe.schemas import CONTRACTION, DAY_KEY, INDICATORS, YIELDS
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_daily, read_table

HORIZON_MONTHS = 12

# Features are in percentage points. Scaling is roughly linear up to this magnitude and logarithmic beyond it.
INPUT_SCALE = 5.0


def monthly_inputs(yields: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build the ``inputs`` feature array for each month start with a non-null spread, without look-ahead."""
    is_month_start = dayofmonth("obs_date") == 1
    monthly_df = (
        yields.filter(is_month_start)
        .withColumns(
            {
                "spread": col("dgs10") - col("dgs2"),
                "month_no": month_number(col("obs_date")),
            }
        )
        .filter(col("spread").isNotNull())
        .join(never_broadcast(indicators.filter(is_month_start)), DAY_KEY, "left")
    )
    trailing_year = (
        Window.partitionBy("area_id").orderBy("month_no").rangeBetween(-12, 0)
    )
    spread = col("spread")

    def subtract_rolling_mean(col_name: str) -> Column:
        return col(col_name) - avg(col_name).over(trailing_year)

    features = [
        spread,
        coalesce(col("dgs10") - col("dgs3mo"), spread),
        (spread < 0).cast("double"),
        F.min(spread).over(trailing_year),
        subtract_rolling_mean("spread"),
        subtract_rolling_mean("dgs2"),
        subtract_rolling_mean("unrate"),
        100 * try_divide(subtract_rolling_mean("indpro"), "indpro"),
        100 * try_divide(subtract_rolling_mean("payems"), "payems"),
    ]
    return monthly_df.select(
        *DAY_KEY, transform(array(*features), _squash_signal).alias("inputs")
    )


def with_labels(
    features_df: DataFrame, cycles: DataFrame, known_through: date
) -> DataFrame:
    """Add ``label``: 1 if a contraction starts within the horizon, 0 if not, and null if the outcome is unknown."""
    last_positive_month = month_start(date_sub("start_date", 1))
    positive_months = (
        cycles.filter((col("phase") == CONTRACTION) & col("start_date").isNotNull())
        .withColumn("months_before", explode(sequence(lit(0), lit(HORIZON_MONTHS - 1))))
        .select(
            "area_id",
            add_months(last_positive_month, -col("months_before")).alias("obs_date"),
        )
        .distinct()
        .withColumn("is_warned", lit(1))
    )
    covered_areas = (
        cycles.select("area_id").distinct().withColumn("is_covered", lit(True))
    )
    is_outcome_known = col("is_covered") & (col("obs_date") <= known_through)
    return (
        features_df.join(covered_areas, "area_id", "left")
        .join(positive_months, DAY_KEY, "left")
        .select(
            *features_df.columns,
            when(is_outcome_known, coalesce("is_warned", lit(0))).alias("label"),
        )
    )


def train_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from ``inputs``."""
    return Pipeline(
        stages=[LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)]
    ).fit(_with_features(train_df))


def score_months(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the predicted recession ``probability`` to the output of ``monthly_inputs``."""
    predictions = model.transform(_with_features(features_df))
    return predictions.select(
        *features_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_contraction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    train_before: date = date(2021, 1, 1),
    known_through: date = date(2022, 7, 1),
) -> DataFrame:
    """Train a logistic regression on the months before ``train_before``, save it, and score every month.

    If the training set does not contain both classes, predict its Laplace-smoothed positive rate for every month.
    """
    features_df = monthly_inputs(
        read_daily(spark, data_dir, YIELDS), read_daily(spark, data_dir, INDICATORS)
    )
    labelled_df = with_labels(
        features_df, read_table(spark, data_dir, "business_cycles"), known_through
    )
    is_training = col("label").isNotNull() & (col("obs_date") < train_before)
    monthly_df = materialize(labelled_df.withColumn("is_training", is_training))

    train_df = monthly_df.filter("is_training")
    train_count, positive_count = train_df.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < train_count:
        model_path = f"{job_folder(spark, location)}/contraction_model"
        save_model(spark, train_model(train_df), model_path)
        predictions = score_months(load_model(spark, model_path), monthly_df)
    else:
        predictions = monthly_df.withColumn(
            "probability", lit((positive_count + 1) / (train_count + 2))
        )
    return predictions.select(*DAY_KEY, "label", "is_training", "probability")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))


def _squash_signal(signal: Column) -> Column:
    """Impute nulls with 0 and apply asinh scaling, which preserves order but keeps outliers from dominating the fit."""
    return INPUT_SCALE * asinh(coalesce(signal, lit(0.0)) / INPUT_SCALE)
