"""Registry of jobs by area and name, with a lookup for their equivalent SQL where available."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from clicksieve.plans.evaluation.holdout import (
    approx_roc_auc,
    auc_by_channel,
    average_precision,
    compare_models_paired,
    confusion_by_threshold,
    recalibrate_scores,
    roc_auc,
    roc_curve_points,
    score_calibration,
)
from clicksieve.plans.features.encoded import (
    assemble_feature_vectors,
    category_label_index,
    encode_test_with_train_labels,
)
from clicksieve.plans.features.inspection import profile_feature_tables
from clicksieve.plans.features.numeric import (
    combined_click_features,
    pooled_click_counts,
    shared_origin_time_features,
    single_column_click_counts,
)
from clicksieve.plans.features.rates import past_install_rate_features
from clicksieve.plans.features.refresh import refresh_feature_table
from clicksieve.plans.features.tables import prepare_feature_tables
from clicksieve.plans.features.training_rows import (
    class_weighted_rows,
    feature_scaling_stats,
    train_validation_split,
    write_ten_percent_sample,
)
from clicksieve.plans.fraud.backtest import backtest_ip_blacklist
from clicksieve.plans.fraud.behaviour import (
    click_gaps,
    ip_activity_profile,
    top_ips_per_channel,
    trailing_click_counts,
)
from clicksieve.plans.fraud.blacklists import (
    blacklist_effect_by_channel,
    flag_devices_without_installs,
    flag_ips_without_installs,
    upsert_ip_blacklist,
)
from clicksieve.plans.fraud.channels import flag_channels_short_of_installs
from clicksieve.plans.fraud.rings import lockstep_ip_rings
from clicksieve.plans.ingestion.daily_counts import incremental_click_counts
from clicksieve.plans.ingestion.deliveries import (
    load_click_lines,
    merge_delivered_clicks,
)
from clicksieve.plans.models.behaviour import boosted_behaviour_model
from clicksieve.plans.models.experiments import (
    compare_models_on_samples,
    count_feature_ablation,
    next_day_validation,
    tune_logistic_penalty,
)
from clicksieve.plans.models.explanation import (
    forest_feature_importance,
    logistic_coefficients,
)
from clicksieve.plans.models.scoring import (
    raw_clicks_to_submission,
    score_test_clicks,
    score_with_saved_model,
)
from clicksieve.plans.models.submissions import (
    forest_submission,
    tuned_logistic_submission,
)
from clicksieve.plans.models.training import (
    converged_numeric_logistic,
    train_validate_forest,
    train_validate_logistic,
)
from clicksieve.plans.predictions.files import (
    check_submission,
    prediction_summary,
    write_submission_with_header,
)
from clicksieve.plans.predictions.monitoring import (
    new_codes_after_training,
    score_stability,
)
from clicksieve.plans.predictions.stored_model import score_with_stored_model
from clicksieve.plans.quality.inspection import (
    null_report,
    profile_raw_tables,
    train_test_drift,
)
from clicksieve.plans.quality.repeats import dedup_clicks, dedup_effect_by_channel
from clicksieve.plans.quality.validation import validate_raw_clicks
from clicksieve.plans.traffic.attribution import (
    click_journeys,
    install_delay_by_channel,
    paths_to_first_install,
)
from clicksieve.plans.traffic.estimates import (
    approx_click_count_quantiles,
    approx_distinct_ips,
    approx_heavy_clickers,
)
from clicksieve.plans.traffic.reports import conversion_by_category, hourly_traffic
from clicksieve.streaming.counts import (
    stream_click_bursts,
    stream_hourly_channel_counts,
    stream_ip_blacklist,
)
from clicksieve.streaming.dedup import stream_dedup_clicks
from clicksieve.streaming.journeys import stream_click_journeys
from clicksieve.streaming.model_refresh import stream_model_refresh
from clicksieve.streaming.scoring import stream_match_predictions, stream_score_clicks
from clicksieve.streaming.screening import stream_screen_clicks

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "quality": (
        profile_raw_tables,
        null_report,
        train_test_drift,
        dedup_clicks,
        dedup_effect_by_channel,
        validate_raw_clicks,
    ),
    "features": (
        category_label_index,
        encode_test_with_train_labels,
        assemble_feature_vectors,
        combined_click_features,
        shared_origin_time_features,
        single_column_click_counts,
        pooled_click_counts,
        prepare_feature_tables,
        profile_feature_tables,
        refresh_feature_table,
        past_install_rate_features,
        class_weighted_rows,
        train_validation_split,
        feature_scaling_stats,
        write_ten_percent_sample,
    ),
    "models": (
        compare_models_on_samples,
        count_feature_ablation,
        tune_logistic_penalty,
        next_day_validation,
        logistic_coefficients,
        forest_feature_importance,
        score_test_clicks,
        score_with_saved_model,
        raw_clicks_to_submission,
        forest_submission,
        tuned_logistic_submission,
        boosted_behaviour_model,
        train_validate_logistic,
        train_validate_forest,
        converged_numeric_logistic,
    ),
    "predictions": (
        write_submission_with_header,
        prediction_summary,
        check_submission,
        score_with_stored_model,
        new_codes_after_training,
        score_stability,
    ),
    "evaluation": (
        roc_auc,
        auc_by_channel,
        approx_roc_auc,
        roc_curve_points,
        average_precision,
        confusion_by_threshold,
        score_calibration,
        recalibrate_scores,
        compare_models_paired,
    ),
    "fraud": (
        click_gaps,
        trailing_click_counts,
        ip_activity_profile,
        top_ips_per_channel,
        flag_ips_without_installs,
        flag_devices_without_installs,
        flag_channels_short_of_installs,
        blacklist_effect_by_channel,
        upsert_ip_blacklist,
        backtest_ip_blacklist,
        lockstep_ip_rings,
    ),
    "traffic": (
        click_journeys,
        paths_to_first_install,
        install_delay_by_channel,
        approx_distinct_ips,
        approx_heavy_clickers,
        approx_click_count_quantiles,
        conversion_by_category,
        hourly_traffic,
    ),
    "ingestion": (
        incremental_click_counts,
        load_click_lines,
        merge_delivered_clicks,
    ),
    "streaming": (
        stream_hourly_channel_counts,
        stream_ip_blacklist,
        stream_click_bursts,
        stream_dedup_clicks,
        stream_click_journeys,
        stream_model_refresh,
        stream_score_clicks,
        stream_match_predictions,
        stream_screen_clicks,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL over views of the input tables, or None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
