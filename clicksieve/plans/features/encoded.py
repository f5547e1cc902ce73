"""Jobs that expose each categorical encoding step: dictionaries, indexes and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clicksieve.functions.rows import any_null
from clicksieve.functions.vectors import nonzero_entries, nonzero_positions, vector_size
from clicksieve.operators.cleaning import distinct_clicks, split_complete
from clicksieve.operators.encoding import (
    CodeIndex,
    assemble_features,
    union_category_codes,
    rank_codes,
)
from clicksieve.operators.features import clicks_with_features
from clicksieve.schemas import CATEGORIES
from clicksieve.sources.reports import quarantine
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import output_folder


def category_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dictionaries that index category codes by frequency across train and test."""
    train = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    test = distinct_clicks(read_table(spark, data_dir, "test_clicks"))
    return rank_codes(union_category_codes(train, test))


def encode_test_with_train_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Encode the test clicks with dictionaries fitted on the train clicks only.

    This matches what a model sees in production. ``status`` flags clicks with a null or unseen
    code; in strict mode they are quarantined and the job fails.
    """
    output_dir = output_folder(spark, output_dir, "encode_test_with_train_labels")
    train = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    test = (
        read_table(spark, data_dir, "test_clicks")
        .select("click_id", *CATEGORIES)
        .distinct()
    )
    index_columns = [f"{category}_index" for category in CATEGORIES]
    status = (
        when(any_null(CATEGORIES), "null_code")
        .when(any_null(index_columns), "unseen_code")
        .otherwise("encoded")
    )
    code_index = CodeIndex.fit(train, f"{output_dir}/train_code_index")
    encoded_df = code_index.add_indexes(test).withColumn("status", status)
    if strict:
        rejected_df = encoded_df.where(col("status") != "encoded")
        quarantine(rejected_df, output_dir, "null_or_unseen_code", strict=True)
    return encoded_df.select("click_id", *index_columns, "status")


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return each test click's feature vector in sparse form: size, non-zero indices and values.

    Clicks with a null feature are dropped; in strict mode they are quarantined and the job fails.
    """
    output_dir = output_folder(spark, output_dir, "assemble_feature_vectors")
    train = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    raw_test = read_table(spark, data_dir, "test_clicks")
    test = distinct_clicks(raw_test)
    if strict:
        _, rejected_df = split_complete(test)
        quarantine(rejected_df, output_dir, "null_feature", strict=True)
    code_index = CodeIndex.fit(
        union_category_codes(train, test), f"{output_dir}/code_index"
    )
    valid_df, _ = split_complete(clicks_with_features(raw_test))
    features = col("features")
    return assemble_features(code_index.add_vectors(valid_df)).select(
        "click_id",
        vector_size(features).alias("vector_size"),
        nonzero_positions(features).alias("positions"),
        nonzero_entries(features).alias("entries"),
    )
