"""Tests for the ML models against brute-force references and on held-out data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from macroframe.operators import clustering
from macroframe.plans.learning.contraction import predict_contraction
from macroframe.plans.learning.curves import fit_yield_curves, yield_curve_factors
from macroframe.plans.learning.questions import (
    apply_router,
    cluster_questions,
    train_question_router,
)
from macroframe.plans.learning.saved_models import load_model
from macroframe.schemas import DAY_KEY, MATURITIES
from macroframe.sources.tables import read_table
from tests.brute_force import min_curve_rmse, nelson_siegel_basis, squared_distances
from tests.building import timestamp_at, axis, day, rows
from tests.comparison import assert_same_rows, run_duckdb_query

LABELS_SQL = """
    SELECT
        area_id,
        obs_date,
        CASE WHEN obs_date <= '2022-07-01' AND area_id IN (SELECT area_id FROM business_cycles) THEN EXISTS (
            FROM business_cycles AS c
            WHERE c.area_id = y.area_id AND phase = 'Contraction'
                AND start_date > obs_date AND start_date <= obs_date + INTERVAL 12 MONTH
        )::INT END AS label
    FROM yield_curve_prices AS y
    WHERE day(obs_date) = 1 AND isfinite(dgs2) AND isfinite(dgs10)
"""


def read_finite_yields(data_dir):
    yields_pdf = pd.read_parquet(f"{data_dir}/yield_curve_prices.parquet").set_index(
        DAY_KEY
    )
    return yields_pdf.where(np.isfinite(yields_pdf))


@pytest.mark.parametrize("data", ["awkward", "small_sample"])
def test_fitted_curves_have_near_optimal_rmse(spark, request, data):
    data_dir = request.getfixturevalue(data)
    curves_pdf = read_finite_yields(data_dir).dropna(thresh=5).sort_index()
    fits = rows(fit_yield_curves(spark, data_dir))
    assert [fit[:3] for fit in fits] == [
        (*key, count) for key, count in curves_pdf.count(axis=1).items()
    ]

    for curve, (*_, level, slope, curvature, decay, rmse) in list(
        zip(curves_pdf.to_numpy(), fits)
    )[::20]:
        residuals = nelson_siegel_basis(decay) @ [level, slope, curvature] - curve
        assert np.sqrt(np.nanmean(residuals**2)) == pytest.approx(rmse, abs=1e-6)
        assert rmse <= min_curve_rmse(curve) + 0.001


def test_factors_are_the_leading_eigenvectors(spark, sample):
    eigenvalues, eigenvectors = np.linalg.eigh(
        read_finite_yields(sample).dropna().cov()
    )
    factors_pdf = (
        yield_curve_factors(spark, sample)
        .toPandas()
        .set_index(["factor_no", "maturity"])
    )
    assert len(factors_pdf) == 33
    for factor_no in (1, 2, 3):
        factor_pdf = factors_pdf.loc[factor_no].loc[list(MATURITIES)]
        eigenvector = eigenvectors[:, -factor_no]
        np.testing.assert_allclose(
            factor_pdf.loading,
            eigenvector * np.sign(max(eigenvector, key=abs)),
            atol=1e-6,
        )
        np.testing.assert_allclose(
            factor_pdf.variance_share,
            eigenvalues[-factor_no] / eigenvalues.sum(),
            atol=1e-6,
        )


def test_zero_variance_curves_have_no_factors(spark, tables):
    yield_rows = [
        (1, day(0), *[0.1] * 11),
        (1, day(1), *[0.1] * 11),
        (1, day(2), *[5.0] * 10, float("nan")),
    ]
    assert (
        yield_curve_factors(spark, tables(yield_curve_prices=yield_rows)).count() == 0
    )


def test_recession_model_meets_auc_threshold_on_holdout(spark, sample):
    predictions_pdf = predict_contraction(spark, sample).toPandas()
    holdout_pdf = predictions_pdf[~predictions_pdf.is_training]
    positive_scores, negative_scores = (
        holdout_pdf.probability[holdout_pdf.label == label].to_numpy()
        for label in (1, 0)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 30
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_recession_labels_and_probabilities_on_edge_case_data(spark, awkward):
    predictions_df = predict_contraction(spark, awkward)
    expected_sql = f"SELECT *, label IS NOT NULL AND obs_date < '2021-01-01' AS is_training FROM ({LABELS_SQL})"
    assert_same_rows(
        predictions_df.drop("probability"), run_duckdb_query(expected_sql, awkward)
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows(predictions_df, "probability")
    )


def test_probability_defaults_to_half_without_training_data(spark, tables):
    yield_row = {"area_id": 1, "obs_date": date(2020, 1, 1), "dgs2": 1.0, "dgs10": 2.0}
    assert rows(
        predict_contraction(spark, tables(yield_curve_prices=[yield_row])),
        "label",
        "probability",
    ) == [(None, 0.5)]


def test_clusters_are_converged_compact_and_independent_of_row_order(
    spark, sample, tables, location
):
    questions_pdf = pd.read_parquet(f"{sample}/user_questions.parquet")[
        ["question_id", "embedding"]
    ]
    clusters_df = cluster_questions(spark, sample, location)
    members_pdf = clusters_df.toPandas().merge(questions_pdf)
    vectors = np.stack(members_pdf.embedding).astype(float)
    assignments = members_pdf.cluster_no.to_numpy()
    centroids = [
        vectors[assignments == cluster_no].mean(axis=0) for cluster_no in range(16)
    ]
    distances = squared_distances(vectors, centroids)

    np.testing.assert_allclose(
        members_pdf.distance,
        distances[np.arange(len(assignments)), assignments],
        atol=1e-6,
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        members_pdf.distance.sum()
        <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = rows(
        read_table(spark, location, "question_clusters"), "cluster_no", "mean"
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in stored_centroids], centroids, atol=1e-9
    )

    reordered_df = cluster_questions(
        spark, tables(user_questions=questions_pdf[::-1].to_dict("records"))
    )
    assert_same_rows(reordered_df, clusters_df)


@pytest.mark.parametrize("distinct", [0, 3, 17])
def test_no_empty_clusters_with_poor_initial_centroids(
    spark, tables, monkeypatch, distinct
):
    monkeypatch.setattr(
        clustering, "_fit", lambda *_: np.array([*map(axis, range(14)), axis(31, 9)])
    )
    vectors = [axis(n) for n in range(distinct) for _ in range(30 if n == 0 else 1)] + [
        None
    ]
    data_dir = tables(
        user_questions=[
            (n, 1, None, timestamp_at(0), None, vector)
            for n, vector in enumerate(vectors)
        ]
    )
    assignments = [
        cluster_no
        for _, cluster_no in rows(
            cluster_questions(spark, data_dir), "question_id", "cluster_no"
        )
    ]
    assert len(assignments) == len(vectors) - 1 and len(set(assignments[:30])) <= 1
    assert set(assignments) == set(range(min(distinct, 16)))


def test_router_is_accurate_on_holdout_and_can_be_reloaded(spark, sample, location):
    routed_df = train_question_router(spark, sample, location)
    routed_pdf = routed_df.toPandas()
    reviewed_pdf = routed_pdf.dropna(subset="reviewed_query")
    assert (
        len(reviewed_pdf) >= 50
        and (reviewed_pdf.predicted_query == reviewed_pdf.reviewed_query).mean() >= 0.8
    )
    assert (
        routed_pdf.confidence.between(0, 1).all()
        and routed_pdf.predicted_query.notna().all()
    )

    holdout_df = read_table(spark, sample, "user_questions").where(
        "asked_at >= '2023-07-30'"
    )
    rerouted_df = apply_router(
        load_model(spark, f"{location}/question_router"), holdout_df
    )
    assert_same_rows(rerouted_df.select(routed_df.columns), routed_df)


@pytest.mark.parametrize(
    ("earlier_label", "expected"), [("only", ("only", 1)), (None, (None, None))]
)
def test_holdout_labels_do_not_leak_into_router_training(
    spark, tables, earlier_label, expected
):
    questions = [
        (1, 1, None, datetime(2023, 7, 29), None, [1.0], earlier_label),
        (2, 1, None, datetime(2023, 7, 30), "text", axis(0), "later"),
    ]
    routed_df = train_question_router(spark, tables(user_questions=questions))
    assert rows(routed_df, "predicted_query", "confidence") == [expected]


def test_router_is_saved_with_no_questions_to_route(spark, tables, location):
    data_dir = tables(
        sql_examples=[
            (1, 1, timestamp_at(0), "text", None, "peak_unemployment", axis(0))
        ]
    )
    assert train_question_router(spark, data_dir, location).count() == 0
    assert load_model(spark, f"{location}/question_router") is not None
