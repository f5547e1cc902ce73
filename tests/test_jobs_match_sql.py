"""Tests that every job with an equivalent SQL query matches that query's result in DuckDB."""

import re

import pytest

from clicksieve.catalog import JOBS, get_equivalent_sql
from clicksieve.errors import MissingClassError
from tests.checks import assert_matches_sql, physical_plan

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_THAT_NEED_INSTALLS = ["class_weighted_rows", "feature_scaling_stats"]
JOBS_WITH_LOOKUPS = [
    "blacklist_effect_by_channel",
    "encode_test_with_train_labels",
    "lockstep_ip_rings",
    "new_codes_after_training",
    "past_install_rate_features",
    "paths_to_first_install",
    "single_column_click_counts",
    "stream_click_journeys",
    "stream_screen_clicks",
    "validate_raw_clicks",
]
JOBS_WITH_SKEW_HANDLING = [
    "approx_click_count_quantiles",
    "backtest_ip_blacklist",
    "click_gaps",
    "click_journeys",
    "combined_click_features",
    "compare_models_paired",
    "conversion_by_category",
    "feature_scaling_stats",
    "flag_devices_without_installs",
    "flag_ips_without_installs",
    "hourly_traffic",
    "incremental_click_counts",
    "ip_activity_profile",
    "lockstep_ip_rings",
    "past_install_rate_features",
    "pooled_click_counts",
    "prepare_feature_tables",
    "refresh_feature_table",
    "score_stability",
    "single_column_click_counts",
    "top_ips_per_channel",
    "trailing_click_counts",
    "upsert_ip_blacklist",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, small_dir, name):
    result_df = JOBS[name](spark, small_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
    )
    assert_matches_sql(result_df, JOBS[name], small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)


@pytest.mark.parametrize(
    "name", [n for n in JOBS_WITH_SQL if n not in JOBS_THAT_NEED_INSTALLS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)


@pytest.mark.parametrize("name", JOBS_THAT_NEED_INSTALLS)
def test_class_weighting_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(MissingClassError):
        JOBS[name](spark, empty_dir)
