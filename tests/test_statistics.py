import math
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fakesift.operators import metrics, runs
from fakesift.operators.calibration import calibration_bins
from fakesift.operators.moments import Moments, column_moments
from fakesift.operators.narrowing import StoragePlan
from fakesift.operators.scaling import Scaler
from fakesift.plans.catalog import Catalog
from fakesift.queries import features, quality
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_moments(values: list[float]) -> Moments:
    if not values:
        return Moments()
    return Moments(
        len(values),
        len(values),
        np.mean(values),
        np.var(values),
        min(values),
        max(values),
    )


def test_scaler_matches_known_values(spark):
    schema = "spread double, constant double, absent double"
    scaler = Scaler.fit(
        create_small_df(
            spark, [(x, 0.1, None) for x in (1.0, 2.0, 3.0, math.nan)], schema
        )
    )
    rows = scaler.transform(
        create_small_df(spark, [(3.0, 0.1, 1.0), (math.nan, 2.1, None)], schema)
    ).collect()
    assert [row[3:] for row in rows] == [
        (pytest.approx(1.5**0.5), 0.0, None),
        (None, 2.0, None),
    ]


def test_scaled_moments_match_transformed_data(spark, odd_dir):
    listings_df = Catalog(spark, odd_dir).listings("train")
    scaler = Scaler.fit(listings_df)
    expected = scaler.scaled_moments()
    for name, actual in column_moments(
        scaler.transform(listings_df), list(expected)
    ).items():
        assert astuple(actual) == pytest.approx(astuple(expected[name]))


@given(
    st.lists(st.integers(-1000, 1000).map(float)),
    st.lists(st.integers(-1000, 1000).map(float)),
)
def test_merged_moments_match_full_recomputation(first, second):
    merged = compute_moments(first).merge(compute_moments(second))
    full = compute_moments(first + second)
    assert (merged.n, merged.centre, merged.scale) == pytest.approx(
        (full.n, full.centre, full.scale), abs=1e-9
    )


def test_downcast_bounds_are_exclusive(spark):
    rows = [(0, 0, -128, 0.0, 0.0, None), (126, 127, 0, 65503.0, 65504.0, None)]
    plan = StoragePlan.fit(
        create_small_df(
            spark, rows, "a bigint, b bigint, c int, d double, e double, f double"
        )
    )
    assert [dtype.name for dtype in plan.types.values()] == [
        "int8",
        "int16",
        "int16",
        "float16",
        "float32",
        "float64",
    ]


def test_float16_rounding_matches_numpy_around_every_value_and_midpoint(spark):
    float16_values = np.arange(0x7BFF, dtype=np.uint16).view(np.float16).astype(float)
    points = np.concatenate(
        [float16_values, (float16_values[1:] + float16_values[:-1]) / 2]
    )
    values = np.concatenate(
        [points, -np.nextafter(points, 0), np.nextafter(points, np.inf)]
    )
    df = create_small_df(spark, zip(values.tolist()), "x double")
    np.testing.assert_array_equal(
        StoragePlan.fit(df).apply(df).toArrow()["x"], values.astype(np.float16)
    )


def test_classification_metrics_match_known_values(spark):
    def make_predictions(*rows):
        return create_small_df(
            spark,
            [(1, *row) for row in rows],
            "run_id int, resolution int, logit double",
        )

    all_genuine_df = make_predictions((0, -0.1), (0, -0.1), (0, -0.1), (1, -0.1))
    scores = (
        metrics.classification_scores(all_genuine_df, [])
        .select(*metrics.SCORES)
        .collect()
    )
    assert [tuple(row) for row in scores] == [
        pytest.approx((0.75, 0.8125, 0.75, 9 / 14))
    ] * 2
    losses = metrics.loss_summary(
        make_predictions((1, 0.0), (0, 1000.0), (None, 1.0)), []
    ).first()
    assert tuple(losses) == pytest.approx(
        (2, 1, 500 + math.log(2) / 2, 50 + math.log(2) / 2, math.log(2))
    )
    high, low = math.log(9), math.log(3 / 7)
    bins_df = calibration_bins(
        make_predictions((1, high), (0, high), (0, low), (0, low)), ["run_id"]
    )
    assert [row.ece for row in bins_df.collect()] == pytest.approx([0.35, 0.35])
    classified_df = metrics.with_decisions(
        make_predictions(*[(0, x) for x in (-4.0, -0.4, 0.5, 0.6, 1.5, 2.5, 2.0**63)])
    )
    assert [row.round_class for row in classified_df.collect()] == [
        -4,
        0,
        0,
        1,
        2,
        2,
        None,
    ]


def make_loss_log(spark, epoch_losses: list[list[float]]):
    rows = [
        (epoch, step, loss)
        for epoch, losses in enumerate(epoch_losses, 1)
        for step, loss in enumerate(losses)
    ]
    log_df = create_small_df(spark, rows, "epoch int, step bigint, metric_value double")
    return log_df.selectExpr(
        "*",
        "1L AS run_id",
        "'valid' AS phase",
        "'loss' AS metric",
        "3L AS n",
        "0 AS logged_at",
    )


def test_early_stopping_and_checkpoint_retention(spark):
    settings_df = spark.sql(
        "SELECT 1L AS run_id, 'min loss/valid' AS monitor, 1 AS early_stop, 2 AS save_topk"
    )
    scores_df = runs.monitored_scores(
        make_loss_log(spark, [[0.9], [0.7], [0.7], [0.8], [0.6]]), settings_df
    )
    improvements_df = runs.with_improvement(scores_df)
    assert {row.epoch for row in improvements_df.collect() if row.improved} == {1, 2, 5}
    assert tuple(runs.find_early_stopping_epochs(improvements_df).first()) == (
        1,
        1,
        4,
        2,
        1,
    )
    assert {
        row.place: row.epoch for row in runs.checkpoints_to_keep(scores_df).collect()
    } == {1: 5, 2: 2}


def test_epoch_means_are_independent_of_row_order(spark):
    rng = np.random.default_rng(0)
    values = rng.exponential(size=300)
    log_df = make_loss_log(
        spark, [rng.permutation(values).tolist() for _ in range(20)]
    ).repartition(5)
    assert list({row.mean for row in runs.epoch_means(log_df).collect()}) == [
        pytest.approx(values.mean())
    ]
    extremes = (
        runs.epoch_means(make_loss_log(spark, [[1e300], [1e-300]]))
        .orderBy("epoch")
        .collect()
    )
    assert [row.mean for row in extremes] == pytest.approx(
        [1e300, 1e-300], abs=0, rel=1e-12
    )


def test_fitted_temperatures_match_bisection_search(spark, folder):
    valid_sql = "SELECT DISTINCT * FROM run_predictions WHERE resolution IS NOT NULL AND isfinite(logit)"
    groups = run_sql(
        f"SELECT run_id, list((2 * resolution - 1) * logit) AS m FROM ({valid_sql}) GROUP BY 1",
        folder,
    )
    actual = index_by_key(quality.fit_temperature(spark, folder), "run_id")
    assert len(actual) == groups.num_rows
    for group in groups.to_pylist():
        margins = np.array(group["m"])
        low = 0.05
        high = 20.0
        for _ in range(80):
            mid = (low + high) / 2
            below_optimum = margins @ np.exp(-np.logaddexp(0, margins / mid)) < 0
            low, high = (mid, high) if below_optimum else (low, mid)
        best = low if margins.any() else 1.0
        expected = [
            len(margins),
            best,
            np.logaddexp(0, -margins).mean(),
            np.logaddexp(0, -margins / best).mean(),
        ]
        assert list(actual[group["run_id"]].values())[1:] == pytest.approx(
            expected, rel=1e-8
        )


def test_approximate_medians_split_each_category_in_half(spark, folder):
    pdf = features.approx_category_medians(spark, folder).toPandas()
    for mask in (pdf.price < pdf.approx_median, pdf.price > pdf.approx_median):
        assert mask.groupby(pdf.category).mean().max() <= 0.51
    np.testing.assert_allclose(
        pdf.price_vs_cat_median, pdf.price / (pdf.approx_median + 1).replace(0, np.nan)
    )
