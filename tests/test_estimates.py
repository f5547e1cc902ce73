"""Tests for sketch estimates against exact counts, with enough IPs to saturate the sketches."""

import random
from collections import Counter

import pytest

from clicksieve.plans.traffic.estimates import (
    approx_distinct_ips,
    approx_heavy_clickers,
)
from clicksieve.schemas import RAW_TRAIN
from tests.checks import collect_sorted
from tests.tables import DAY_SECONDS, click, write_rows


@pytest.fixture(scope="module")
def clicks() -> list[dict]:
    rng = random.Random(9)
    rows = [
        click(
            rng.randrange(2 * DAY_SECONDS),
            ip=rng.randrange(10**exponent),
            channel=exponent,
        )
        for exponent, count in {1: 20_000, 3: 5_000, 5: 60_000}.items()
        for _ in range(count)
    ]
    rows += [click(ip=None, channel=8), click(channel=None)]
    # These IPs straddle the 0.1% heavy-hitter threshold and arrive after the sketch is full.
    return rows + [click(ip=-count) for count in range(80, 92) for _ in range(count)]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory, clicks) -> str:
    data_dir = tmp_path_factory.mktemp("wide")
    for part in range(4):
        write_rows(
            data_dir / "train_clicks.parquet" / f"{part}.parquet",
            clicks[part::4],
            RAW_TRAIN,
        )
    return str(data_dir)


def test_daily_and_total_distinct_ips_are_within_tolerance(spark, wide_dir, clicks):
    ips_by_group: dict[tuple, list] = {}
    for row in (row for row in clicks if row["channel"] is not None):
        for day in (row["click_time"].date(), None):
            ips_by_group.setdefault((row["channel"], day), []).append(row["ip"])
    expected = {
        group: (len(ips), pytest.approx(len(set(ips) - {None}), rel=0.03))
        for group, ips in ips_by_group.items()
    }
    assert {
        row[:2]: row[2:] for row in collect_sorted(approx_distinct_ips(spark, wide_dir))
    } == expected


def test_heavy_hitters_have_no_false_positives_or_negatives(spark, wide_dir, clicks):
    counts = Counter(row["ip"] for row in clicks if row["ip"] is not None)
    total = counts.total()
    expected = sorted(
        (ip, count, total) for ip, count in counts.items() if count * 1000 >= total
    )
    assert (-91, 91, total) in expected and (-80, 80, total) not in expected
    assert collect_sorted(approx_heavy_clickers(spark, wide_dir)) == expected
