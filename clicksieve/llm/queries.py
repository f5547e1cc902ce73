"""Queries that run each corpus operator on its full table, with one row per document or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from clicksieve.llm import warc
from clicksieve.llm.decontamination import as_cloze, find_leaks
from clicksieve.llm.expressions import text_or_empty
from clicksieve.llm.jaccard_join import jaccard_join
from clicksieve.llm.language_id import identify_languages, train_language_identifier
from clicksieve.llm.line_dedup import remove_repeated_chunks
from clicksieve.llm.lm_scoring import score_documents
from clicksieve.llm.packing import pack_sequences, sequence_pieces
from clicksieve.llm.quality import assess_quality
from clicksieve.llm.secret_scan import BASE_RULES, RULES, Rule, scan_secrets
from clicksieve.llm.sharding import assign_shards, link_exact_duplicates, stored_size
from clicksieve.llm.tables import read_benchmark, read_documents, read_pages
from clicksieve.sources.workspace import checkpoint_rows, output_folder, scratch_folder


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` falls in ``fold`` by the CRC-32 of its string; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, line filter removal counts and ``kept`` flag."""
    return assess_quality(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        *("lost_chars", "punctuation_lines", "navigation_lines", "boilerplate_lines"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard 0.8 over five-word shingles."""
    return jaccard_join(_read_texts(spark, sf_dir))


def balanced_shards(
    spark: SparkSession, sf_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and linking exact duplicates."""
    documents = _read_texts(spark, sf_dir)
    sizes = documents.select(
        "doc_id",
        stored_size(col("text")).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assignments = assign_shards(
        checkpoint_rows(sizes), link_exact_duplicates(documents), num_shards
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(*sizes.columns, "shard", "slot", grown_shard)


def _format_findings(rules: tuple[Rule, ...]) -> Column:
    """Format the rules' findings as ``kind:start:end``, sorted by start offset, then rule order."""

    def with_sort_key(finding: Column) -> Column:
        rule_rank = array_position(lit([rule.kind for rule in rules]), finding["kind"])
        label = concat_ws(":", finding["kind"], finding["start"], finding["end"])
        return when(
            rule_rank > 0, struct(finding["start"], rule_rank, label.alias("label"))
        )

    return array_join(sort_array(transform("findings", with_sort_key))["label"], ",")


def secret_findings(
    spark: SparkSession, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret findings. Given an existing ledger, scan only new texts."""

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    ledger_dir = output_folder(spark, ledger_dir, "secret_ledger")
    return scan_secrets(_read_texts(spark, sf_dir), ledger_dir).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in BASE_RULES),
        sha2(_format_findings(BASE_RULES), 256).alias("base_sha256"),
        _format_findings(RULES).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, sf_dir))


def language_model_scores(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under an attention model and the unigram baseline.

    Both models are trained on 90% of the documents; the rest are flagged ``held_out``.
    """
    documents = _read_texts(spark, sf_dir).withColumn("held_out", _is_in_fold(0, 10))
    return score_documents(documents, ~col("held_out"), tokenizer_path)


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    pieces = sequence_pieces(pack_sequences(_read_texts(spark, sf_dir), tokenizer_path))
    return pieces.drop("ids")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest ``held_out``."""
    documents = read_documents(spark, sf_dir).withColumn("held_out", _is_in_fold(2, 4))
    identifier = train_language_identifier(documents.where(~col("held_out")))
    texts = documents.select("doc_id", "held_out", "text")
    return identify_languages(texts, identifier).drop("text")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to whole-file gzip archives, normalise the archives and read them back."""
    output_dir = output_folder(spark, None, "archives")
    with scratch_folder(spark) as staging_dir:
        warc.normalise_archives(
            warc.write_archives(read_pages(spark, sf_dir), staging_dir), output_dir
        )
    return warc.archived_pages(warc.read_records(warc.read_sidecars(spark, output_dir)))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag and the benchmark items it contains."""
    flagged = find_leaks(
        _read_texts(spark, sf_dir), as_cloze(read_benchmark(spark, sf_dir))
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            zeroifnull(array_max(f"leaks.{metric}")).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )
