"""Builders for small test input tables. All rows, including malformed lines, are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.schemas import (
    CATEGORIES,
    INPUT_TABLES,
    IP_AND_CATEGORIES,
    NUMERIC_FEATURES,
    RAW_TRAIN,
)

Record = dict[str, Any]

# DST starts the next day in the test session time zone (02:00 jumps to 03:00).
START = datetime(2024, 3, 9, 22, 0, 0)
DAY_SECONDS = 86_400


def at(seconds: int) -> datetime:
    """Return ``START`` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def click(seconds: int = 0, **fields: Any) -> Record:
    """Build a raw train or test click record, using defaults for unspecified fields."""
    defaults = {
        "ip": 1,
        "app": 1,
        "device": 1,
        "os": 1,
        "channel": 1,
        "is_attributed": 0,
    }
    return defaults | {"click_time": at(seconds)} | fields


def numbered_lines(texts: Sequence[str | None]) -> list[Record]:
    """Build ``click_lines`` or ``prediction_lines`` records with sequential line IDs."""
    return [
        {"line_id": i, "received_time": START, "line_text": t}
        for i, t in enumerate(texts)
    ]


def click_line(row: Record) -> str:
    """Serialize a labelled record as a CSV line in the collector's format."""
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in RAW_TRAIN.names
    )


def write_rows(path: Path, rows: Sequence[Record], schema: StructType) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_dataframe(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _edge_case_click(rng: random.Random) -> Record:
    """Generate a click at or near the jobs' time boundaries, with low cardinality to force ties."""
    half_hour = rng.choice([*range(14), *range(48, 58), 150])
    row = click(
        1800 * half_hour + rng.choice([-1, 0, 0, 1, 299, 300]),
        ip=rng.choice([7] * 8 + [0, -3, 9, 12, 10**17 + 1, None, *range(100, 106)]),
    )
    codes = [0, 0, 0, 9, 9, 9, 12, 12, 12, 100, -1, 2_000_000_000, None]
    return row | {category: rng.choice(codes) for category in CATEGORIES}


def _edge_case_train(rng: random.Random, size: int) -> list[Record]:
    rows = []
    for _ in range(size):
        row = _edge_case_click(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            label = int(rng.random() < 0.2)
            delay = rng.choice(
                [None, -5, 0, 9, 10, 3600, 90_000] if label else [None] * 9 + [4]
            )
            install_time = (
                None if delay is None else row["click_time"] + timedelta(seconds=delay)
            )
            rows.append(row | {"is_attributed": label, "attributed_time": install_time})
    return rows + [rows[0]] * (len(rows) // 2)


def _bot_clicks() -> list[Record]:
    """Generate clicks for a chain of IPs with no installs.

    IP 505 is one click below the suspect threshold, which breaks the chain.
    """
    rows = []
    for ip in range(500, 509):
        count = 49 if ip == 505 else 50
        rows += [
            click(48 * (ip - 500) + n, ip=ip, device=77, app=ip // 504)
            for n in range(count)
        ]
    return rows + [click(n, ip=600, device=78, os=None) for n in range(50)]


def _edge_case_test(rng: random.Random, size: int) -> list[Record]:
    rows = [_edge_case_click(rng) for _ in range(size)]
    rows += [click(4 * 3600 + 14 * n, ip=555, app=4242) for n in range(45)]
    rows = [row | {"click_id": click_id} for click_id, row in enumerate(rows)]
    rows.append(click(click_id=10**18 - 1))
    return rows + rng.sample(rows, size // 5) + [rows[0]] * (size // 2)


def _edge_case_click_lines(rng: random.Random, train: list[Record]) -> list[Record]:
    install_fields = {"is_attributed": 1, "attributed_time": at(5)}
    attributed_rows = [row | install_fields for row in rng.sample(train, 30)]
    rows = _edge_case_train(rng, 80) + rng.sample(train, 60) + attributed_rows
    valid = "1,2,3,4,5,2024-03-10 02:30:00,,0"
    boundary = [
        ",,,,,1900-01-01 00:00:00,2999-12-31 23:59:59,1",
        "007,0,0,0,0,2000-02-29 00:00:00,,0",
    ]
    malformed = [
        None,
        "",
        ",".join(RAW_TRAIN.names),
        valid + " ",
        valid + ",0",
        valid * 500,
        valid[:-1],
    ]
    invalid_time_edits = [("03-10", "02-30"), (" 02", " 24"), ("2024", "1899")]
    malformed += [valid.replace(*edit) for edit in invalid_time_edits]
    lines = numbered_lines([*map(click_line, rows), valid, *boundary, *malformed])
    for line, row in zip(lines, rows):
        delay = rng.choice([-5, 3, 7200, 7201, 200_000])
        line["received_time"] = row["click_time"] + timedelta(seconds=delay)
    return lines


def _edge_case_prediction_lines(rng: random.Random) -> list[Record]:
    scores = [0, 1e-10, 0.5, 1]
    texts = [f"{rng.randrange(420)},{rng.choice(scores):.10f}" for _ in range(450)]
    texts += ["007,0.2500000000", f"{10**18 - 1},0.9999999999"]
    malformed = [
        None,
        "",
        "click_id,is_attributed",
        "1,nan",
        "1,1.0000000001",
        "1, 0.5000000000",
    ]
    return numbered_lines(
        [*texts, *malformed, "1,0.5", f"{10**18},0.5000000000", "-1,0.5000000000"]
    )


def _edge_case_scores(rng: random.Random) -> list[Record]:
    scorers = {
        "smooth": lambda label: rng.betavariate(2 + label, 3),
        "Smooth ": lambda label: rng.choice([0.0, 0.05, 0.15, 0.3, 0.7, 1.0][label:]),
        "crowded": lambda label: rng.random() ** (40 - 20 * label) * 1e-9,
        "constant": lambda label: 0.5,
        "perfect": lambda label: 0.1 + 0.8 * label,
        "invalid": lambda label: rng.choice(
            [None, float("nan"), -0.1, 1.1, float("inf")]
        ),
    }
    rows = []
    for holdout_id in range(150):
        label = int(rng.random() < 0.3)
        base = {"holdout_id": holdout_id, "is_attributed": label}
        base["channel"] = rng.choice([0, 1, None, 2 + label])
        rows += [
            base | {"model_name": m, "score": scorer(label)}
            for m, scorer in scorers.items()
        ]
        rows.append(base | {"model_name": f"only {label}", "score": rng.random()})
    return rows + rng.sample(rows, 40)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with nulls, ties, hot keys, duplicates, huge IDs and boundary times."""
    rng = random.Random(seed)
    train = _edge_case_train(rng, 700) + _bot_clicks()
    test = _edge_case_test(rng, 350)
    rng.shuffle(train)
    rng.shuffle(test)
    terms = [
        "intercept",
        *NUMERIC_FEATURES[2:],
        "app=12",
        "app=-1",
        "device=0",
        "channel=9",
    ]
    invalid_terms = [
        "App=9",
        "app=09",
        "app= 0",
        "os=+9",
        "os=1=12",
        "channel",
        "Intercept",
    ]
    weights = [
        {"term": t, "weight": rng.uniform(-0.05, 0.05)} for t in terms + invalid_terms
    ]
    base_entry = {"listed_time": at(-90_000)}
    return write_tables(
        data_dir,
        train_clicks=train,
        test_clicks=test,
        train_sample=_edge_case_train(rng, 150),
        test_sample=_edge_case_test(rng, 30),
        click_lines=_edge_case_click_lines(rng, train),
        prediction_lines=_edge_case_prediction_lines(rng),
        holdout_scores=_edge_case_scores(rng),
        ip_blacklist=[
            base_entry | {"ip": 7, "note": "gateway"},
            base_entry | {"ip": 500, "note": " prüfen\t点击 ", "click_total": 3},
            base_entry | {"ip": 505, "note": "", "last_click_time": at(10**6)},
            base_entry | {"ip": 999},
        ],
        device_blacklist=[
            base_entry | {"device": device} for device in (9, 9, None, 77, 4040)
        ],
        model_weights=[*weights, {"term": "ip", "weight": -1e-6}],
        later_clicks=_edge_case_test(rng, 120),
    )


def _learnable_click(rng: random.Random, first_day: int, num_days: int) -> Record:
    """Generate a click whose label depends only on app and channel; low codes favour installs."""
    app, channel = rng.randrange(8), rng.randrange(5)
    log_odds = 1.5 - 0.8 * app - 0.7 * channel
    row = click(
        DAY_SECONDS * first_day + 7200 + rng.randrange(DAY_SECONDS * num_days),
        ip=7 if rng.random() < 1 / 3 else rng.randrange(300),
        app=app,
        channel=channel,
        device=rng.choice([1, 1, 1, 2, 30]),
        os=rng.randrange(4),
        is_attributed=int(rng.random() < 1 / (1 + math.exp(-log_odds))),
    )
    return row | ({rng.choice(IP_AND_CATEGORIES): None} if rng.random() < 0.04 else {})


def write_learnable_tables(data_dir: Path, seed: int = 11) -> str:
    """Write click tables with a learnable signal, nulls, duplicates, a hot IP and unseen codes.

    The train clicks span a month boundary. Test clicks 0 and 1 differ only in their IDs.
    """
    rng = random.Random(seed)

    def make_train_rows(size: int) -> list[Record]:
        rows = [_learnable_click(rng, -11, 3) for _ in range(size)]
        return rows + rng.sample(rows, size // 20)

    def make_test_rows(size: int, unseen_app: int) -> list[Record]:
        unseen_click = click(4 * DAY_SECONDS, app=unseen_app)
        rows = [
            unseen_click,
            unseen_click,
            *(_learnable_click(rng, 3, 1) for _ in range(size)),
        ]
        rows = [row | {"click_id": click_id} for click_id, row in enumerate(rows)]
        return [
            *rows,
            *rows[:20],
            unseen_click | {"click_id": 10**18 - 1, "app": unseen_app + 1},
        ]

    return write_tables(
        data_dir,
        train_clicks=make_train_rows(4000),
        test_clicks=make_test_rows(500, unseen_app=50),
        train_sample=make_train_rows(1200),
        test_sample=make_test_rows(200, unseen_app=60),
        later_clicks=make_test_rows(200, unseen_app=70),
    )
