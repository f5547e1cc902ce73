"""Tests for model drift monitoring, using hand-computed examples."""

import math

import pytest

from clicksieve.plans.predictions.monitoring import (
    compute_population_stability,
    new_codes_after_training,
    score_stability,
)
from tests.checks import collect_sorted
from tests.tables import at, click, make_dataframe, write_tables


def test_unseen_codes_are_detected_per_column(spark, tmp_path):
    duplicate = click(5, click_id=0, app=9)
    later_rows = [
        *(duplicate, duplicate),
        click(2, click_id=1, app=9, os=0, ip=None),
        click(8, click_id=2, app=9),
        click(9, click_id=3, channel=None, device=9),
    ]
    data_dir = write_tables(
        tmp_path, train_clicks=[click(), click(device=9)], later_clicks=later_rows
    )
    assert collect_sorted(new_codes_after_training(spark, data_dir)) == [
        ("app", 9, 3, 1, at(2), at(8)),
        ("os", 0, 1, 0, at(2), at(2)),
    ]


def test_psi_detects_score_shift_between_bins(spark, tmp_path):
    def make_clicks(*apps: int | None) -> list[dict]:
        return [click(click_id=click_id, app=app) for click_id, app in enumerate(apps)]

    data_dir = write_tables(
        tmp_path,
        test_clicks=make_clicks(1, 1, 1, 2) * 2,
        later_clicks=make_clicks(1, 2, 2, 2, None),
        model_weights=[
            {"term": "intercept", "weight": -0.5},
            {"term": "app=2", "weight": 2.5},
        ],
    )
    psi_contribution = pytest.approx((0.7 - 0.3) * math.log(0.7 / 0.3))
    assert collect_sorted(score_stability(spark, data_dir)) == [
        (-1, 3, 1, 0.75, 0.25, psi_contribution),
        (2, 1, 3, 0.25, 0.75, psi_contribution),
    ]


def test_psi_clamps_extreme_scores_and_is_null_for_empty_period(spark):
    df = make_dataframe(spark, [(-1e300,), (1e300,)], "log_odds double")
    assert collect_sorted(compute_population_stability(df, df)) == [
        (b, 1, 1, 0.5, 0.5, 0) for b in (-15, 15)
    ]
    baseline_only = collect_sorted(compute_population_stability(df, df.limit(0)))
    assert baseline_only == [
        (score_bin, 1, 0, 0.5, None, None) for score_bin in (-15, 15)
    ]
