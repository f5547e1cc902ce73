"""Tests that every operator returns the same rows when tasks fail midway and Spark retries them.

The shared session allows only one attempt per task, so these run in a subprocess with its own session.
"""

import multiprocessing
import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicksieve.llm import warc
from clicksieve.llm.decontamination import as_cloze, find_leaks
from clicksieve.llm.jaccard_join import jaccard_join
from clicksieve.llm.language_id import identify_languages, train_language_identifier
from clicksieve.llm.line_dedup import remove_repeated_chunks
from clicksieve.llm.lm_scoring import score_documents
from clicksieve.llm.packing import pack_sequences, sequence_pieces
from clicksieve.llm.quality import assess_quality
from clicksieve.llm.secret_scan import scan_secrets
from clicksieve.llm.sharding import assign_shards, link_exact_duplicates, stored_size
from clicksieve.session import run_concurrently
from clicksieve.sources.workspace import output_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents


def new_folder(docs: DataFrame) -> str:
    return output_folder(docs.sparkSession, None, "retried")


def archived(docs: DataFrame) -> DataFrame:
    pages_df = docs.toDF("page_id", "html").withColumn("url", lit(""))
    folder = new_folder(docs)
    warc.normalise_archives(warc.write_archives(pages_df, new_folder(docs)), folder)
    return warc.archived_pages(
        warc.read_records(warc.read_sidecars(docs.sparkSession, folder))
    )


def labelled(docs: DataFrame) -> DataFrame:
    train_df = docs.withColumn("lang", (col("doc_id") % 2).cast("string"))
    return identify_languages(docs, train_language_identifier(train_df))


def sharded(docs: DataFrame) -> DataFrame:
    return assign_shards(
        docs.withColumn("size", stored_size(col("text"))),
        link_exact_duplicates(docs),
        2,
    )


OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sharding": sharded,
    "jaccard_join": jaccard_join,
    "lm_scoring": lambda docs: score_documents(docs, col("doc_id") > 9),
    "warc": archived,
    "language_id": labelled,
    "decontamination": lambda docs: find_leaks(
        docs, as_cloze(docs.toDF("item_id", "text"))
    ),
    "packing": lambda docs: sequence_pieces(pack_sequences(docs)),
    "secret_scan": lambda docs: scan_secrets(docs, new_folder(docs)),
    "line_dedup": remove_repeated_chunks,
    "quality": assess_quality,
}


def inject_task_failures(docs: DataFrame, marker_dir: Path) -> DataFrame:
    """Return the same rows, but fail each task's first attempt mid-batch and write a marker file."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / uuid.uuid4().hex).touch()
                raise OSError("a fault made up for the test")
            yield batch[len(batch) // 2 :]

    marker_dir.mkdir()
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def counted_rows(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> Counter:
    return Counter(
        repr([round(value, 3) if isinstance(value, float) else value for value in row])
        for row in operator(docs).collect()
    )


def run_with_and_without_faults(folder: Path) -> dict[str, tuple[Counter, Counter]]:
    generator = TextGenerator()
    articles = ["\n".join(generator.lines(12)) for _ in range(20)]
    # The password is a dummy test value.
    injected_texts = [
        articles[0],
        generator.edited(articles[1], 1),
        "password = not-a-real-one",
    ]
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with SparkSession.builder.master("local[*, 2]").config(
        map=spark_conf
    ).getOrCreate() as spark:
        path = str(folder / "documents")
        texts = [*EDGE_CASE_TEXTS, *articles, *injected_texts]
        make_documents(spark, enumerate(texts)).coalesce(2).write.parquet(path)
        docs = spark.read.parquet(path)
        jobs = (
            partial(counted_rows, operator, input_df)
            for name, operator in OPERATORS.items()
            for input_df in (inject_task_failures(docs, folder / name), docs)
        )
        outputs = run_concurrently(spark, jobs, at_once=6)
    return dict(zip(OPERATORS, zip(outputs[::2], outputs[1::2])))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("retried")


@pytest.fixture(scope="module")
def results(folder) -> dict[str, tuple[Counter, Counter]]:
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(run_with_and_without_faults, folder).result()


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(results, folder, name):
    with_faults, without_faults = results[name]
    assert any((folder / name).iterdir())
    assert without_faults and with_faults == without_faults
