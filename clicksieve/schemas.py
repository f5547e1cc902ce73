"""Schemas and column groups for the tables that the jobs read and write."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CATEGORIES = ("app", "device", "os", "channel")
IP_AND_CATEGORIES = ("ip", *CATEGORIES)
CLICK_KEY = (*IP_AND_CATEGORIES, "click_time")
LABELLED_CLICK_COLUMNS = (*CLICK_KEY, "is_attributed")

# The log has no user ID, so IP, device type and OS together serve as the closest proxy.
USER_KEY = ("ip", "device", "os")

# Model inputs, in feature vector order.
TIME_FEATURES = (
    "time_index",
    "second_of_minute",
    "minute_of_hour",
    "hour_of_day",
    "day_of_month",
)
COUNT_FEATURES = ("click_count", "ip_click_count")
NUMERIC_FEATURES = ("ip", *TIME_FEATURES, *COUNT_FEATURES)
VECTOR_FEATURES = tuple(f"{category}_vector" for category in CATEGORIES)

# Categories whose click counts can be added as optional features.
OPTIONAL_COUNTS = ("channel", "os", "app")

_CLICK_ID = StructField("click_id", LongType(), nullable=False)
_LABEL = StructField("is_attributed", IntegerType(), nullable=False)
_CLICK_FIELDS = [
    StructField("ip", LongType()),
    *(StructField(category, IntegerType()) for category in CATEGORIES),
    StructField("click_time", TimestampNTZType(), nullable=False),
]
_FEATURE_FIELDS = [
    StructField("ip", LongType()),
    *(StructField(feature, IntegerType(), nullable=False) for feature in TIME_FEATURES),
    StructField("click_count", DoubleType()),
    StructField("ip_click_count", LongType()),
    *(StructField(vector, VectorUDT(), nullable=False) for vector in VECTOR_FEATURES),
]

RAW_TRAIN = StructType(
    [*_CLICK_FIELDS, StructField("attributed_time", TimestampNTZType()), _LABEL]
)
RAW_TEST = StructType([_CLICK_ID, *_CLICK_FIELDS])
CLEAN_TRAIN = StructType([*_CLICK_FIELDS, _LABEL])
PROCESSED_TRAIN = StructType([*_FEATURE_FIELDS, _LABEL])
PROCESSED_TEST = StructType([*_FEATURE_FIELDS, _CLICK_ID])
PREDICTIONS = StructType(
    [_CLICK_ID, StructField("probability", DoubleType(), nullable=False)]
)
SUBMISSION = StructType(
    [_CLICK_ID, StructField("is_attributed", DoubleType(), nullable=False)]
)

CLICK_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("received_time", TimestampNTZType(), nullable=False),
        StructField("line_text", StringType()),
    ]
)
PREDICTION_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("line_text", StringType()),
    ]
)
HOLDOUT_SCORES = StructType(
    [
        StructField("holdout_id", LongType(), nullable=False),
        StructField("model_name", StringType(), nullable=False),
        StructField("channel", IntegerType()),
        _LABEL,
        StructField("score", DoubleType()),
    ]
)
IP_BLACKLIST = StructType(
    [
        StructField("ip", LongType(), nullable=False),
        StructField("listed_time", TimestampNTZType(), nullable=False),
        StructField("last_click_time", TimestampNTZType()),
        StructField("click_total", LongType()),
        StructField("note", StringType()),
    ]
)
DEVICE_BLACKLIST = StructType(
    [
        StructField("device", IntegerType()),
        StructField("listed_time", TimestampNTZType(), nullable=False),
        StructField("note", StringType()),
    ]
)
MODEL_WEIGHTS = StructType(
    [
        StructField("term", StringType(), nullable=False),
        StructField("weight", DoubleType(), nullable=False),
    ]
)

INPUT_TABLES = {
    "train_clicks": RAW_TRAIN,
    "test_clicks": RAW_TEST,
    "train_sample": RAW_TRAIN,
    "test_sample": RAW_TEST,
    "later_clicks": RAW_TEST,
    "click_lines": CLICK_LINES,
    "prediction_lines": PREDICTION_LINES,
    "holdout_scores": HOLDOUT_SCORES,
    "ip_blacklist": IP_BLACKLIST,
    "device_blacklist": DEVICE_BLACKLIST,
    "model_weights": MODEL_WEIGHTS,
}
