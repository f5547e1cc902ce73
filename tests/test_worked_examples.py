"""Tests against hand-computed results, covering each job's boundary values, ties and null groups."""

import math
from collections.abc import Callable
from datetime import date

import pytest

from clicksieve.catalog import JOBS
from tests.checks import collect_sorted
from tests.tables import DAY_SECONDS, at, click, write_tables

# Seconds from ``at(0)`` to the next midnight.
SECONDS_TO_MIDNIGHT = 7200


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a function that runs the named job on the given tables and returns sorted rows."""
    return lambda job_name, **tables: collect_sorted(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def install(seconds: int = 0, **fields) -> dict:
    return click(seconds, is_attributed=1, **fields)


def scores(*score_label_pairs: tuple, model: str = "m") -> list[dict]:
    return [
        {
            "holdout_id": holdout_id,
            "model_name": model,
            "score": score,
            "is_attributed": label,
        }
        for holdout_id, (score, label) in enumerate(score_label_pairs)
    ]


def test_train_test_drift(run):
    train = [click(n, app=app) for n, app in enumerate([1, 1, 1, 2, None])]
    test = [click(click_id=n, app=app, os=None) for n, app in enumerate([1, 1, 3, 3])]
    rows = run("train_test_drift", train_clicks=train, test_clicks=test)
    drift_by_column = {row[0]: row[1:] for row in rows}
    assert drift_by_column["app"] == pytest.approx((1, 1, 1, 2, 0.5))
    assert (drift_by_column["ip"], drift_by_column["os"]) == (
        (1, 0, 0, 0, 0.0),
        (0, 1, 0, 0, None),
    )


def test_dedup_effect_by_channel(run):
    train = [
        install(),
        install(),
        install(attributed_time=at(5)),
        click(),
        click(channel=None),
    ]
    expected = [(1, 4, 3, 2, 3, 1, 3, 0.5), (None, 1, 1, 1, 0, 0, 1, 0.0)]
    assert run("dedup_effect_by_channel", train_clicks=train) == expected


def test_shared_origin_time_features(run):
    test = [
        click(second, click_id=second)
        for second in (
            SECONDS_TO_MIDNIGHT - 1,
            SECONDS_TO_MIDNIGHT,
            SECONDS_TO_MIDNIGHT + 9000,
        )
    ]
    train = [click(-10 * DAY_SECONDS, app=None)]
    rows = run("shared_origin_time_features", train_clicks=train, test_clicks=test * 2)
    assert [row[1:] for row in rows] == [
        (10, 59, 59, 23, 9),
        (11, 0, 0, 0, 10),
        (11, 0, 30, 2, 10),
    ]


def test_single_column_click_counts(run):
    train = [click(), click(), click(app=2, channel=None), click(ip=None, os=2)]
    rows = run("single_column_click_counts", train_clicks=train)
    assert [row[7:] for row in rows] == [(2, 2, 2, 2), (2, None, 2, 1), (None, 2, 1, 2)]


def test_pooled_click_counts(run):
    train = [click(), click(), click(app=2), click(ip=None, app=None)]
    test = [click(click_id=0), click(click_id=0), click(click_id=1, ip=None)]
    rows = run("pooled_click_counts", train_clicks=train, test_clicks=test)
    assert rows == approx_rows((0, math.log(2), 3), (1, 0.0, 2))


def test_profile_feature_tables(run):
    train = [click(), click(ip=None, app=2), click(app=3, os=None)]
    rows = run("profile_feature_tables", train_clicks=train)
    profile_by_column = {row[2]: row[3:] for row in rows if row[0] == "processed_train"}
    assert len(rows) == 26 and profile_by_column["click_count"] == (
        "double",
        2,
        1,
        None,
    )
    assert profile_by_column["app_vector"] == ("vector", 2, 0, 2)


def test_feature_scaling_stats(run):
    train = [install(ip=10), click(ip=0), click(ip=4), click(ip=999, os=None)]
    stats_by_feature = {
        row[0]: row[1:] for row in run("feature_scaling_stats", train_clicks=train)
    }
    assert stats_by_feature["ip"] == pytest.approx(
        (6, math.sqrt((2 * 16 + 36 + 4) / 4), 0, 10)
    )
    assert stats_by_feature["hour_of_day"] == (22, 0, 22, 22)


def test_average_precision(run):
    tied_f1 = scores((0.9, 1), (0.7, 0), (0.5, 1), (0.5, 0), (None, 1), (1.5, 1))
    rows = run(
        "average_precision", holdout_scores=tied_f1 + scores((0.3, 0), model="n")
    )
    assert rows == approx_rows(("m", 2, 0.75, 2 / 3, 0.9), ("n", 0, None, None, None))


def test_confusion_by_threshold(run):
    rows = run(
        "confusion_by_threshold", holdout_scores=scores((0.15, 1), (0.2, 0), (0.05, 0))
    )
    assert len(rows) == 19
    assert [row[1:] for row in rows[:4]] == [
        (5, 1, 1, 1, 0, 0.5, 1.0),
        (10, 1, 1, 1, 0, 0.5, 1.0),
        (15, 0, 1, 1, 1, 0.0, 0.0),
        (20, 0, 0, 2, 1, None, 0.0),
    ]


def test_score_calibration(run):
    holdout = scores((0.0, 0), (0.1, 1), (0.9, 0), (1.0, 1), (math.nan, 1))
    assert run("score_calibration", holdout_scores=holdout) == approx_rows(
        ("m", 0, 1, 0, 0, 0, 0),
        ("m", 1, 1, 1, 0.1, 1, 0.81),
        ("m", 9, 2, 1, 0.95, 0.5, 0.405),
    )


def test_compare_models_paired(run):
    perfect_scores = scores(
        (0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0), (0.99, 0), model="a"
    )
    tied_scores = scores((0.9, 1), (0.5, 0), (0.5, 0), (0.5, 0), model="b")
    rows = run("compare_models_paired", holdout_scores=perfect_scores + tied_scores)
    assert rows == approx_rows(("a", "b", 2, 2, 1.0, 0.75, 0.25, None))


def test_click_gaps(run):
    train = [click(0), click(10), click(10, channel=2), click(3610), click(5, app=2)]
    rows = run(
        "click_gaps", train_clicks=[*train, click(1, ip=None), click(2, ip=None)]
    )
    expected_gaps = [
        (None, 10),
        (10, 3600),
        (3600, None),
        (10, 3600),
        *[(None, None)] * 3,
    ]
    assert [row[7:] for row in rows] == expected_gaps


def test_trailing_click_counts(run):
    train = [
        click(0),
        click(0),
        click(3600),
        install(3600),
        click(3601),
        click(9, ip=None),
    ]
    rows = run("trailing_click_counts", train_clicks=train)
    assert [row[7:] for row in rows] == [(0, 0), (1, 1), (1, 1), (3, 2), (None, None)]


def test_ip_activity_profile(run):
    active_ip_clicks = [
        click(0, app=12),
        click(1, app=12, os=2),
        install(3599, app=9),
        click(3600, app=9),
    ]
    assert run(
        "ip_activity_profile",
        train_clicks=[*active_ip_clicks, click(ip=2, app=None, os=None)],
    ) == [
        (1, 4, 1, 2, 1, 2, 2, 3, 9, 0.5),
        (2, 1, 0, 0, 1, 0, 1, 1, None, None),
    ]


def test_top_ips_per_channel(run):
    train = [
        *(click(ip=ip) for ip in [*range(1, 16), None]),
        install(ip=15),
        click(channel=None),
    ]
    tied_rows = [(1, ip + 1, ip, 1, 0, 1 / 16) for ip in range(1, 10)]
    assert run("top_ips_per_channel", train_clicks=train) == [
        (1, 1, 15, 2, 1, 1 / 8),
        *tied_rows,
    ]


def test_blacklist_effect_by_channel(run):
    rows = run(
        "blacklist_effect_by_channel",
        train_clicks=[
            install(ip=7, device=9),
            click(ip=7),
            install(device=None, channel=None),
        ],
        ip_blacklist=[{"ip": 7, "listed_time": at(99)}],
        device_blacklist=[
            {"device": device_id, "listed_time": at(0)} for device_id in (9, 9, None)
        ],
    )
    assert rows == [(1, 2, 1, 2, 1, 2, 1), (None, 1, 1, 0, 0, 0, 0)]


def test_backtest_ip_blacklist(run):
    first_day = [
        click(n, ip=ip) for ip, count in enumerate([10, 9, 10], 1) for n in range(count)
    ]
    next_day = [
        install(SECONDS_TO_MIDNIGHT, ip=1),
        *(click(SECONDS_TO_MIDNIGHT, ip=ip) for ip in (1, 2, 3)),
    ]
    rows = run(
        "backtest_ip_blacklist", train_clicks=[*first_day, install(ip=3), *next_day]
    )
    assert len(rows) == 12
    assert [row for row in rows if row[4]] == [(date(2024, 3, 10), 4, 1, 10, 1, 2, 1)]


def test_flag_channels_short_of_installs(run):
    train = [
        *map(click, range(16)),
        install(channel=2),
        click(channel=2),
        click(app=2, channel=3),
    ]
    assert run("flag_channels_short_of_installs", train_clicks=train) == [
        (1, 16, 16, 0, 8.0, -4.0, True),
        (2, 2, 2, 1, 0.0, None, False),
        (3, 1, 0, 0, 0.0, None, False),
    ]


def test_past_install_rate_features(run):
    train = [install(), click(ip=2, app=None)]
    test = [click(SECONDS_TO_MIDNIGHT, click_id=0, ip=2, app=None)]
    rows = run("past_install_rate_features", train_clicks=train, test_clicks=test)
    assert [row[9:] for row in rows] == approx_rows(
        (0.5, 10 / 21, *[0.5] * 4), *[(None,) * 6] * 2
    )


def test_click_journeys(run):
    train = [
        click(6000),
        install(7800, app=2),
        click(9601, app=None),
        click(8700, os=None),
    ]
    assert [row[3:] for row in run("click_journeys", train_clicks=train)] == [
        (1, at(6000), at(7800), 2, 1, 2),
        (2, at(9601), at(9601), 1, 0, 0),
    ]


def test_paths_to_first_install(run):
    pre_install_clicks = [
        click(0, channel=None),
        click(0, channel=8),
        click(60, channel=2),
    ]
    installs = [
        install(60, channel=5),
        install(60, channel=4),
        install(99),
        install(app=2),
    ]
    rows = run("paths_to_first_install", train_clicks=pre_install_clicks + installs)
    assert [row[3:] for row in rows] == [
        (1, at(60), 4, 8, 2, 60),
        (2, at(0), 1, 1, 0, 0),
    ]


def test_install_delay_by_channel(run):
    delays = enumerate([-1, 0, 9, 10, 500])
    train = [
        *(install(ip=ip, attributed_time=at(delay)) for ip, delay in delays),
        click(),
    ]
    train += [install(ip=4, attributed_time=at(40)), install(channel=None)]
    rows = run("install_delay_by_channel", train_clicks=train)
    assert rows == [(1, 5, 1, 2, 9, 40), (None, 1, 1, 0, None, None)]


def test_approx_click_count_quantiles(run):
    train = [*map(click, range(8)), install(), click(ip=2), click(ip=3), click(ip=None)]
    rows = run("approx_click_count_quantiles", train_clicks=train)
    assert [row[2:] for row in rows] == [(10, 1), *[(10, 9)] * 5, *[(1, 9)] * 6]


def test_conversion_by_category(run):
    train = [install(), click(ip=None), click(app=None), click(ip=2, app=None)]
    rows = run("conversion_by_category", train_clicks=train)
    assert rows[:2] == [("app", 1, 2, 1, 1, 0.5, 2.0), ("app", None, 2, 0, 2, 0.0, 0.0)]


def test_hourly_traffic(run):
    train = [
        install(0),
        click(3599, ip=None),
        click(DAY_SECONDS),
        click(DAY_SECONDS + 3600),
    ]
    assert run("hourly_traffic", train_clicks=train) == [
        (at(0), 2, 1, 1, 0.5, None),
        (at(DAY_SECONDS), 1, 0, 1, 0.0, 2),
        (at(DAY_SECONDS + 3600), 1, 0, 1, 0.0, None),
    ]
