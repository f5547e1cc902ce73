"""Tests that each pipeline stage applies its filter and leaves clean documents unchanged."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from clicksieve.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, table

BENCHMARK_ITEM = TextGenerator(1).sentence(30)


def write_corpus(
    spark, data_dir, texts: list[tuple], extra_cols: tuple[str, ...] = ()
) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(extra_cols, lit("mine"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_injected_defect_is_removed_by_expected_stage(spark, tmp_path, output_dir):
    gen = TextGenerator()
    article = "\n".join(gen.lines(8))
    paragraph = gen.sentence(200)
    note = gen.sentence()
    texts = {
        1: article,
        2: paragraph,
        3: f"Home | News | Contact\n{note}",
        4: "BUY!! " * 40,
        5: article,
        6: gen.edited(paragraph[:-9], 1) + paragraph[-9:],
        7: f"{gen.sentence()} {BENCHMARK_ITEM}",
    }
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts.items()), output_dir
    )
    outputs = [
        collect_by_id(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [sorted(set(texts) - set(rows)) for rows in outputs[:4]] == [
        [4],
        [4, 5],
        [4, 5, 6],
        [4, 5, 6, 7],
    ]
    expected = {1: article, 2: paragraph, 3: note}
    assert outputs[3] == {
        key: (key, text, None, "web", len(text)) for key, text in expected.items()
    }
    assert set(collect_by_id(pieces)) == set(expected)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 4),
        ("line_dedup", 11),
        ("near_duplicates", 10),
        ("decontamination", 11),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, name, rows_left):
    gen = TextGenerator()
    duplicate = (100, gen.sentence())
    long_doc = (101, gen.sentence(50_000))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        (None, gen.sentence()),
        long_doc,
    ]
    extra_cols = (
        "row",
        "kept",
        "clean_text",
        "removed_lines",
        "class_id",
        "leaks",
        "contaminated",
    )
    data_dir = write_corpus(spark, tmp_path, texts, extra_cols)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    assert len(output_rows) == rows_left and set(output_rows) <= set(docs.collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
