"""Helpers for comparing Spark results with DuckDB, brute-force references and each other."""

import contextlib
import io
import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clicksieve.catalog import Job, get_equivalent_sql
from clicksieve.schemas import CATEGORIES, NUMERIC_FEATURES


def _connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str | Path, statement: str) -> pd.DataFrame:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with _connect(data_dir) as connection:
        return connection.sql(statement).df()


def load_valid_clicks(data_dir: str | Path, table: str) -> pd.DataFrame:
    """Load a raw table's distinct, complete clicks, computing their numeric features in DuckDB."""
    return query_duckdb(
        data_dir,
        f"""
        SELECT *, click_time::DATE - min(click_time::DATE) OVER () AS time_index,
               second(click_time) AS second_of_minute, minute(click_time) AS minute_of_hour,
               hour(click_time) AS hour_of_day, day(click_time) AS day_of_month,
               ln(count(*) OVER (PARTITION BY ip, device, app)) AS click_count,
               count(*) OVER (PARTITION BY ip) AS ip_click_count
        FROM (SELECT DISTINCT COLUMNS(lambda name: name != 'attributed_time') FROM {table})
        QUALIFY ip + app + device + os + channel IS NOT NULL
        """,
    )


def reference_probabilities(clicks: pd.DataFrame, weights: pd.Series) -> np.ndarray:
    """Compute install probabilities for ``load_valid_clicks`` rows from weights indexed by term."""
    log_odds = weights["intercept"] + sum(
        weights[f] * clicks[f] for f in NUMERIC_FEATURES
    )
    for category in CATEGORIES:
        log_odds += [
            weights.get(f"{category}={code}", 0.0) for code in clicks[category]
        ]
    return 1 / (1 + np.exp(-log_odds.to_numpy(float)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        element_types = [
            getattr(field.type, "value_type", field.type) for field in (left, right)
        ]
        assert element_types[0] == element_types[1], f"{left} is not {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or _is_close(left, right), f"{left} is not {right}"


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str | Path) -> None:
    """Assert that the result matches the job's equivalent SQL run on the tables in ``data_dir``."""
    with _connect(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(job)).to_arrow_table()
    assert_same_table(result.toArrow(), expected)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in ascending order with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_csv_parts(csv_dir: str) -> list[list[str]]:
    """Read the lines of each part file in a CSV output directory."""
    return [
        part.read_text().splitlines() for part in sorted(Path(csv_dir).glob("part-*"))
    ]


def pairwise_auc(labels: Any, scores: Any) -> float:
    """Compute ROC AUC by comparing every positive (install) with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pair_signs = np.sign(scores[labels == 1, None] - scores[None, labels == 0])
    return float((pair_signs + 1).mean() / 2)


def reference_coefficients(
    features: Any, labels: Any, weights: Any = 1.0
) -> np.ndarray:
    """Fit a maximum-likelihood logistic model by Newton's method; return intercept and slopes."""
    design_matrix = np.column_stack(
        [np.ones(len(labels)), np.asarray(features, dtype=float)]
    )
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (weights * (np.asarray(labels) - probs))
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
