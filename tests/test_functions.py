"""Boundary value tests for the column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.ml.linalg import Vectors

from clicksieve.functions.clock import (
    format_timestamp,
    truncate_to_hour,
    seconds_between,
)
from clicksieve.functions.codes import pack_code, unpack_code
from clicksieve.functions.vectors import nonzero_entries, nonzero_positions, vector_size
from clicksieve.schemas import CATEGORIES
from tests.checks import collect_sorted
from tests.tables import make_dataframe


@pytest.mark.parametrize(
    "time",
    [
        pytest.param(datetime(2024, 3, 10, 2, 30, 5), id="skipped by daylight saving"),
        pytest.param(
            datetime(2024, 11, 3, 1, 59, 59), id="repeated by daylight saving"
        ),
        pytest.param(datetime(1969, 12, 31, 23, 59, 59), id="before 1970"),
        pytest.param(datetime(2999, 12, 31, 23, 0, 0), id="far ahead"),
    ],
)
def test_timestamp_functions_ignore_session_time_zone(spark, time):
    start = datetime(2024, 3, 9)
    df = make_dataframe(
        spark, [(start, time)], "start timestamp_ntz, time timestamp_ntz"
    )
    actual_df = df.select(
        truncate_to_hour(df.time),
        format_timestamp(df.time),
        seconds_between(df.start, df.time),
    )
    expected = (
        time.replace(minute=0, second=0),
        str(time),
        (time - start).total_seconds(),
    )
    assert collect_sorted(actual_df) == [expected]


def test_pack_and_unpack_code_round_trip(spark):
    pairs = sorted(
        (name, code) for name in CATEGORIES for code in (-(2**31), -1, 0, 2**31 - 1)
    )
    df = make_dataframe(spark, pairs, "name string, code int")
    assert collect_sorted(df.select(unpack_code(pack_code(df.name, df.code)))) == pairs


def test_pack_code_returns_null_for_null_code_or_unknown_category(spark):
    df = make_dataframe(spark, [("app", None), ("colour", 1)], "name string, code int")
    assert collect_sorted(df.select(pack_code(df.name, df.code))) == [(None,), (None,)]


def test_vector_accessors_agree_on_sparse_and_dense_vectors(spark):
    rows = [(Vectors.dense(0, 2.5, 0, 1),), (Vectors.sparse(4, {1: 2.5, 3: 1}),)]
    df = spark.createDataFrame(rows, ["v"])
    columns = [
        accessor(df.v) for accessor in (vector_size, nonzero_positions, nonzero_entries)
    ]
    assert collect_sorted(df.select(columns)) == [(4, [1, 3], [2.5, 1.0])] * 2
