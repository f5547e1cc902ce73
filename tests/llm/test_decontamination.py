"""Tests for block-max WAND against exhaustive scoring, and for benchmark leak detection."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clicksieve.llm.bm25 import BlockMaxIndex
from clicksieve.llm.decontamination import MatchConfig, as_cloze, find_leaks
from clicksieve.llm.queries import benchmark_leaks
from tests.checks import physical_plan, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    read_column_by_key,
    table,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def leaked_ids(df) -> dict:
    return {
        key: [leak.item_id for leak in row.leaks]
        for key, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("threshold", [0.5, 1.2, 2.0])
def test_block_max_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(1, 81)
    weights = (rng.random((700, 80)) < term_probs) * rng.random((700, 80)) ** 6
    query_matrix = rng.random((150, 80)) < 3 * term_probs
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms * -7, entries, weights[entries, terms])
    queries, query_terms = np.nonzero(query_matrix)
    hits = index.search(queries, index.term_numbers(query_terms * -7), threshold)

    scores = query_matrix @ weights.T
    assert sorted(zip(hits.queries, hits.entries)) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert hits.scores == pytest.approx(scores[hits.queries, hits.entries])
    assert (
        0
        < len(hits.scores)
        <= hits.scored
        < np.count_nonzero(scores) / max(threshold, 1)
    )


def test_reported_leaks_match_items_present_in_corpus(spark, medium_dir):
    result = benchmark_leaks(spark, medium_dir)
    items = read_column_by_key(medium_dir, "benchmark")
    assert "Exchange" not in physical_plan(result)
    rows = collect_by_id(result)
    for doc_id, text in read_column_by_key(medium_dir).items():
        contained = {item for item, passage in items.items() if passage in text}
        reported = {int(item) for item in rows[doc_id]["items"].split(",") if item}
        assert contained <= reported and rows[doc_id].contaminated == bool(reported)
        assert all(
            items[item][:25] in text or items[item][-25:] in text for item in reported
        )
    assert any(row.contaminated for row in rows.values())


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(shard_bytes=20_000)])
def test_detects_items_of_any_length_at_any_offset(spark, matching):
    gen = TextGenerator()
    items = [(key, gen.sentence(5 + key), gen.sentence(3)) for key in range(140)]
    texts = [
        f"{gen.sentence(key)} {q} {a} {gen.sentence(key % 70)}" for key, q, a in items
    ]
    docs = make_documents(
        spark, enumerate([*texts, gen.sentence(100_000) + " ".join(["", *texts])])
    )
    expected = {key: [key] for key in range(140)} | {140: list(range(140))}
    assert (
        leaked_ids(find_leaks(docs, table(spark, items, ITEMS_SCHEMA), matching))
        == expected
    )


def test_verifies_questions_and_answers_separately(spark):
    gen = TextGenerator()
    question = gen.sentence(30)
    answer = gen.sentence(20)
    question2 = gen.sentence(30)
    words = question.split()
    reversed_trigrams = [" ".join(words[i : i + 3]) for i in reversed(range(0, 30, 3))]
    cases = {
        f"{question}\n{answer}": [(1, 1.0, 1.0)],
        f"“{question.upper()}”".replace(" ", ",\n"): [(1, 1.0, 0.0)],
        answer: [(1, 0.0, 1.0)],
        " ".join([*words[:10], "x", *words[11:20], "y", *words[21:29]]): [
            (1, 0.9, 0.0)
        ],
        " ".join(words[:15]): [],
        " ".join(reversed_trigrams): [],
        "It is on the river.": [],
        f"{question2} It is on the river.": [(2, 1.0, 1.0)],
    }
    items = table(
        spark,
        [(1, question, answer), (2, question2, "It is on the river.")],
        ITEMS_SCHEMA,
    )
    rows = find_leaks(make_documents(spark, enumerate(cases)), items).collect()
    assert {
        row.text: [(leak[0], *leak[2:]) for leak in row.leaks] for row in rows
    } == cases


@pytest.mark.parametrize("length, asked", [(59, 40), (300, 200)])
def test_detects_long_contiguous_overlap_regardless_of_answer_offset(
    spark, length, asked
):
    gen = TextGenerator()
    words = gen.words(length)
    leaked_spans = [
        words[asked - 27 : asked + 13],
        *(words[start : start + 13] for start in range(asked - 12, asked)),
        *(words[start : start + 16] for start in range(length - 15)),
    ]
    clean_spans = [
        words[asked - 6 : asked + 6],
        words[asked - 15 : asked],
        [*words[asked - 8 : asked + 3], "x", *words[asked : asked + 8]],
    ]
    texts = [
        " ".join(gen.words(30) + span + gen.words(30))
        for span in leaked_spans + clean_spans
    ]
    items = as_cloze(
        table(spark, [(1, " ".join(words))], "item_id bigint, text string")
    )
    actual = leaked_ids(find_leaks(make_documents(spark, enumerate(texts)), items))
    assert actual == dict(
        enumerate([[1]] * len(leaked_spans) + [[]] * len(clean_spans))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = TextGenerator().sentence(20)
    edge_case_items = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    items = as_cloze(table(spark, edge_case_items, "item_id bigint, text string"))
    docs = make_documents(
        spark, [(0, text), (0, text), *enumerate(EDGE_CASE_TEXTS, 1), (None, text)]
    )
    docs = docs.withColumns(dict.fromkeys(["leaks", "contaminated"], lit("mine")))
    actual = find_leaks(docs, items).select("leaks.item_id", "contaminated").collect()
    leak, clean = ([None, 1, 2], True), ([], False)
    assert actual == [leak, leak, *[clean] * len(EDGE_CASE_TEXTS), leak]
    assert find_leaks(make_documents(spark, []), items).count() == 0
    empty_benchmark_result = find_leaks(docs, table(spark, [], ITEMS_SCHEMA))
    assert collect_sorted(empty_benchmark_result.select("contaminated").distinct()) == [
        (False,)
    ]
