"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns and update ``n_chars`` when the text changes. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, zeroifnull

from clicksieve.llm.decontamination import as_cloze, find_leaks
from clicksieve.llm.expressions import WORD_PATTERN
from clicksieve.llm.jaccard_join import drop_near_duplicates
from clicksieve.llm.line_dedup import remove_repeated_chunks
from clicksieve.llm.packing import pack_sequences, sequence_pieces
from clicksieve.llm.quality import assess_quality
from clicksieve.llm.tables import read_benchmark, read_documents
from clicksieve.sources.workspace import output_folder


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in a pass-through ``row`` struct."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_extra_columns(df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns, replacing ``text`` and recomputing ``n_chars`` if present."""
    row = col("row").withField("text", text)
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", zeroifnull(length(text)).cast("long"))
    return df.select(row.alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents.

    Each row is evaluated independently, even if it is a duplicate or has a null ID.
    """
    return _unpack_extra_columns(
        assess_quality(_pack_extra_columns(docs)).where("kept"), col("clean_text")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen chunks of lines, and drop documents left with no words as a result.

    Texts that were already null or empty are kept, as are duplicate rows and rows with a null ID.
    """
    deduped_df = remove_repeated_chunks(_pack_extra_columns(docs))
    should_keep = (col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return _unpack_extra_columns(deduped_df.where(should_keep), col("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster.

    Texts with no words are not clustered and are kept, as are rows with a null ID.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the ``benchmark`` table.

    Each row is evaluated independently. Null and empty texts are kept.
    """
    flagged_df = find_leaks(
        _pack_extra_columns(docs), as_cloze(read_benchmark(spark, sf_dir))
    )
    return _unpack_extra_columns(flagged_df.where(~col("contaminated")), col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the pieces with their IDs.

    A null or empty text is encoded as a single end-of-text token.
    """
    return sequence_pieces(pack_sequences(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage writes Parquet to a directory named after it, which the next stage reads. Existing
    output is never overwritten. Without ``output_dir``, a new directory is created on shared
    storage.
    """
    base_dir = output_folder(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
