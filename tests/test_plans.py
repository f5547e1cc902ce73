"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from clicksieve.catalog import JOBS
from tests.checks import physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "click_gaps",
        "click_journeys",
        "dedup_clicks",
        "ip_activity_profile",
        "pooled_click_counts",
        "trailing_click_counts",
        "train_validation_split",
    ],
)
def test_deduplication_and_downstream_steps_share_one_shuffle(spark, small_dir, name):
    assert physical_plan(JOBS[name](spark, small_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_distinct_ips", {"ip", "channel", "click_time"}),
        ("approx_heavy_clickers", {"ip"}),
        ("roc_auc", {"model_name", "is_attributed", "score"}),
        ("shared_origin_time_features", {"click_id", "click_time"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, name, columns):
    schemas = re.findall(
        r"ReadSchema: (\S+)", physical_plan(JOBS[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_install_filter_is_pushed_down_to_every_scan(spark, small_dir):
    plan = physical_plan(JOBS["install_delay_by_channel"](spark, small_dir))
    assert plan.count("EqualTo(is_attributed,1)") == plan.count("FileScan")


def test_top_ips_uses_partial_window_group_limit(spark, small_dir):
    plan = physical_plan(JOBS["top_ips_per_channel"](spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("name", ["roc_auc", "roc_curve_points", "average_precision"])
def test_scores_are_sorted_per_range_not_per_model(spark, small_dir, name):
    sorts = re.findall(
        r"Sort \[(.*score#.*)\]", physical_plan(JOBS[name](spark, small_dir))
    )
    assert sorts and all("edge_rank" in keys or "_range" in keys for keys in sorts)
