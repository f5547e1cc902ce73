"""Tests that splits and samples are deterministic and unbiased within every group."""

import math
from collections import Counter

import pytest

from clicksieve.plans.features.training_rows import (
    train_validation_split,
    write_ten_percent_sample,
)
from clicksieve.schemas import RAW_TEST, RAW_TRAIN
from clicksieve.sources.tables import read_validated_parquet, read_table, table_path
from tests.checks import collect_sorted
from tests.tables import click, write_rows, write_tables


def assert_sample_fraction(sampled: int, total: int, fraction: float) -> None:
    assert abs(sampled - fraction * total) <= 1 + 4 * math.sqrt(
        total * fraction * (1 - fraction)
    )


@pytest.fixture(scope="module")
def clicks() -> list[dict]:
    ips = [7, 7, None, 0, 10**17]
    return [
        click(
            40 * n,
            click_id=n,
            ip=ips[n % 5],
            channel=n % 3,
            is_attributed=int(n % 11 == 0),
        )
        for n in range(9000)
    ]


@pytest.mark.parametrize("by_position", [False, True])
def test_split_ratio_holds_per_label_day_and_ip(spark, tmp_path, clicks, by_position):
    data_dir = write_tables(tmp_path, train_clicks=clicks + clicks[:500])
    pdf = (
        train_validation_split(spark, data_dir, by_position=by_position)
        .toArrow()
        .to_pandas()
    )
    assert pdf.click_time.is_unique
    assert len(pdf) == len(clicks) and set(pdf.split) == {"train", "validation"}
    for group_key in (pdf.is_attributed, pdf.click_time.dt.date, pdf.ip.fillna(-1)):
        for _, assignments in pdf.split.groupby(group_key):
            assert_sample_fraction(
                (assignments == "train").sum(), len(assignments), 0.66
            )


def test_split_depends_on_seed_not_file_layout_or_row_order(spark, tmp_path, clicks):
    single_file_dir = write_tables(tmp_path / "one", train_clicks=clicks)
    for part in range(3):
        path = tmp_path / "many" / "train_clicks.parquet" / f"{part}.parquet"
        write_rows(path, clicks[part::3][::-1], RAW_TRAIN)
    expected = collect_sorted(train_validation_split(spark, single_file_dir))
    assert collect_sorted(train_validation_split(spark, tmp_path / "many")) == expected
    assert (
        collect_sorted(train_validation_split(spark, single_file_dir, seed=1))
        != expected
    )


def test_raw_rows_are_sampled_independently(spark, tmp_path, output_dir, clicks):
    duplicates = [click(click_id=10**6, channel=None)] * 4000
    data_dir = write_tables(tmp_path, test_clicks=clicks + duplicates)
    raw = collect_sorted(read_table(spark, data_dir, "test_clicks"))
    sample = collect_sorted(write_ten_percent_sample(spark, data_dir, output_dir))
    assert Counter(sample) <= Counter(raw)
    for key_fn in (lambda row: row[-2], lambda row: row[-1].hour):
        sample_counts = Counter(map(key_fn, sample))
        for group, total in Counter(map(key_fn, raw)).items():
            assert_sample_fraction(sample_counts[group], total, 0.1)

    write_ten_percent_sample(spark, data_dir, output_dir)
    written_df = read_validated_parquet(
        spark, table_path(output_dir, "test_10_percent"), RAW_TEST
    )
    assert collect_sorted(written_df) == sample
