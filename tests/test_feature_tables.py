"""Tests for the feature table job and its persisted output, using a hand-verifiable dataset."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer

from clicksieve.errors import RejectedRowsError, SchemaError
from clicksieve.operators.encoding import CodeIndex
from clicksieve.plans.features.encoded import (
    assemble_feature_vectors,
    encode_test_with_train_labels,
)
from clicksieve.plans.features.tables import FeatureTables, prepare_feature_tables
from clicksieve.plans.predictions.stored_model import score_with_stored_model
from clicksieve.schemas import (
    CATEGORIES,
    LABELLED_CLICK_COLUMNS,
    NUMERIC_FEATURES,
    VECTOR_FEATURES,
)
from clicksieve.sources.reports import quarantine_path, read_report
from clicksieve.sources.tables import read_table
from tests.checks import collect_sorted
from tests.tables import click, write_tables


def november(day: int, *time_parts: int) -> datetime:
    return datetime(2017, 11, day, *time_parts)


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    values = [
        (1, 3, 1, 13, 497, november(6, 23, 59, 58), 0),
        (1, 3, 1, 13, 497, november(7, 0, 0, 1), 0),
        (1, 9, 1, 13, 107, november(7, 5, 7, 9), 1),
        (2, 3, 2, 19, 107, november(8, 12, 30, 45), 0),
        (None, 3, 1, 19, 497, november(8, 13, 0, 0), 0),
        (2, 12, 1, 19, 107, november(9, 16, 0, 0), 0),
    ]
    train = [dict(zip(LABELLED_CLICK_COLUMNS, row)) for row in values]
    train += [train[0], train[2] | {"attributed_time": november(7, 5, 10, 0)}]
    null_category_click = click(click_id=0, **dict.fromkeys(CATEGORIES))
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        train_clicks=train,
        test_clicks=[null_category_click, null_category_click],
        train_sample=[click()],
        test_sample=[click(click_id=5)],
    )


@pytest.fixture(scope="module")
def tables(spark, tiny_dir, tmp_path_factory) -> FeatureTables:
    processed_dir = str(tmp_path_factory.mktemp("processed"))
    prepare_feature_tables(spark, tiny_dir, processed_dir)
    return FeatureTables(spark, processed_dir)


def test_features_match_hand_computed_values(tables):
    train_df = tables.read("train")
    assert train_df.columns == [*NUMERIC_FEATURES, *VECTOR_FEATURES, "is_attributed"]
    actual = [
        (
            *row[:8],
            *(vector.toArray().tolist() for vector in row[8:12]),
            row.is_attributed,
        )
        for row in train_df.orderBy("time_index", "hour_of_day").collect()
    ]
    assert actual == [
        (1, 0, 58, 59, 23, 6, math.log(2), 3, [1, 0], [1], [1], [0], 0),
        (1, 1, 1, 0, 0, 7, math.log(2), 3, [1, 0], [1], [1], [0], 0),
        (1, 1, 9, 7, 5, 7, 0.0, 3, [0, 0], [1], [1], [1], 1),
        (2, 2, 45, 30, 12, 8, 0.0, 2, [1, 0], [0], [0], [1], 0),
        (None, 2, 0, 0, 13, 8, None, None, [1, 0], [1], [0], [0], 0),
        (2, 3, 0, 0, 16, 9, 0.0, 2, [0, 1], [1], [0], [1], 0),
    ]


def test_report_contains_shape_null_counts_and_time_range(spark, tables):
    assert read_report(spark, tables.folder, "train_clicks") == {
        "row_count": 8,
        "column_count": 8,
        "clean_row_count": 6,
        "clean_column_count": 7,
        "first_click": "2017-11-06 23:59:58",
        "last_click": "2017-11-09 16:00:00",
        "null_counts": dict.fromkeys(LABELLED_CLICK_COLUMNS, 0) | {"ip": 1},
    }


def test_null_category_clicks_are_deduplicated_and_quarantined(spark, tables):
    rejected_df = spark.read.parquet(
        quarantine_path(tables.folder, tables.rejected_name("test"))
    )
    assert collect_sorted(rejected_df.select("click_id", "app")) == [(0, None)]
    assert tables.read("test").isEmpty()


def test_sample_run_does_not_modify_full_run_output(spark, tiny_dir, tables):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(tables.folder).rglob("*.*")
    }
    sample_df = prepare_feature_tables(spark, tiny_dir, tables.folder, suffix="_sample")
    assert collect_sorted(sample_df.select("source", "app_slot", "app_size")) == [
        ("test", None, 0),
        ("train", None, 0),
    ]
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before


def test_rerun_overwrites_previous_output(spark, tiny_dir, output_dir):
    with_duplicates_df = prepare_feature_tables(
        spark, tiny_dir, output_dir, keep_repeats=True
    )
    assert (
        collect_sorted(with_duplicates_df.where("ip = 1").select("ip_click_count"))
        == [(5,)] * 5
    )
    assert prepare_feature_tables(spark, tiny_dir, output_dir).count() == 6


def test_rerun_on_clean_input_clears_quarantine(spark, tiny_dir, tmp_path, output_dir):
    clean_dir = write_tables(tmp_path / "clean", train_clicks=[click()])
    for data_dir, expected in [(tiny_dir, 1), (clean_dir, 0)]:
        prepare_feature_tables(spark, data_dir, output_dir)
        rejected_df = spark.read.parquet(
            quarantine_path(output_dir, "null_category_test")
        )
        assert rejected_df.count() == expected


@pytest.mark.parametrize(
    "job",
    [
        prepare_feature_tables,
        assemble_feature_vectors,
        encode_test_with_train_labels,
        score_with_stored_model,
    ],
)
def test_strict_mode_raises_on_null_code(spark, tiny_dir, output_dir, job):
    with pytest.raises(
        RejectedRowsError, match=f"1 rows were rejected.*{output_dir}/quarantine"
    ):
        job(spark, tiny_dir, output_dir, strict=True)


def test_strict_encoding_raises_only_on_unseen_code(spark, tmp_path):
    seen_dir = write_tables(
        tmp_path / "seen", train_clicks=[click()], test_clicks=[click(click_id=1)]
    )
    encoded_df = encode_test_with_train_labels(spark, seen_dir, strict=True)
    assert collect_sorted(encoded_df) == [(1, 0, 0, 0, 0, "encoded")]
    unseen_dir = write_tables(
        tmp_path, train_clicks=[click()], test_clicks=[click(click_id=1, os=2)]
    )
    with pytest.raises(RejectedRowsError, match="unseen"):
        encode_test_with_train_labels(spark, unseen_dir, strict=True)


def test_processed_table_schema_is_validated_on_read(spark, tables, output_dir):
    tables.read("train").drop("os_vector").write.parquet(
        f"{output_dir}/processed_train"
    )
    with pytest.raises(SchemaError, match="os_vector is missing"):
        FeatureTables(spark, output_dir).read("train")


def test_one_hot_vectors_match_mllib_encoders(spark, awkward_dir, output_dir):
    clicks_df = (
        read_table(spark, awkward_dir, "train_clicks").select(*CATEGORIES).dropna()
    )
    index_cols = [f"{category}_index" for category in CATEGORIES]
    encoders = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=list(VECTOR_FEATURES)),
    ]
    expected_df = (
        Pipeline(stages=encoders).fit(clicks_df).transform(clicks_df).drop(*index_cols)
    )
    actual_df = CodeIndex.fit(clicks_df, output_dir).add_vectors(clicks_df)
    assert (
        actual_df.orderBy(*CATEGORIES).collect()
        == expected_df.orderBy(*CATEGORIES).collect()
    )
