"""Tests for quality filtering: line rules, word statistics and keep/drop decisions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm.quality import QualityRules, assess_quality, failed_rule
from clicksieve.llm.queries import document_quality
from tests.checks import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    read_column_by_key,
    words_in,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINES = {
    "The river rose in the night.": None,
    "She asked, “Is it late?”": None,
    "The office opens at nine and closes at five. Write to desk@example.com": None,
    "You will need these things:": None,
    "今天下雨了。": None,
    "Il a dit « oui » hier soir.": None,
    " \t": None,
    f"Our privacy policy {'was argued over at length and ' * 8}then dropped.": None,
    "a heading without an end": "punctuation",
    "BUY!! NOW!! VERY!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
    "Home | Products | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
}


def reference_statistics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def assert_statistics(rows: dict, texts: dict) -> None:
    actual = {
        doc_id: tuple(row[name] for name in STATISTIC_COLUMNS)
        for doc_id, row in rows.items()
    }
    assert actual == {
        doc_id: reference_statistics(text) for doc_id, text in texts.items()
    }


def test_reports_expected_failed_rule_for_each_line(spark):
    result_df = make_documents(spark, enumerate(LINES)).select(
        "text", failed_rule(col("text"))
    )
    assert dict(result_df.collect()) == LINES


def test_statistics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=size)) for size in range(80)
    ]
    long_texts = [
        " ".join(TextGenerator().words(60_000) * 2),
        "ha " * 100_000,
        "!" * 300_000,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, *long_texts]))
    assert_statistics(
        collect_by_id(assess_quality(make_documents(spark, texts.items()))), texts
    )


@pytest.mark.parametrize(("junk_chars", "kept"), [(71, True), (72, False)])
def test_keeps_document_only_if_at_most_half_its_text_is_removed(
    spark, junk_chars, kept
):
    sentence = TextGenerator().sentence(10)
    [row] = assess_quality(
        make_documents(spark, [(1, f"{'x' * junk_chars}\n{sentence}")])
    ).collect()
    assert (row.clean_text, row.lost_chars, row.kept) == (sentence, junk_chars, kept)


def test_removes_failing_lines_and_keeps_blank_lines(spark):
    first, second = TextGenerator().lines(2)
    text = f"Menu\n{first}\n\n{second}\nno end\nAll rights reserved."
    [row] = assess_quality(make_documents(spark, [(1, text)])).collect()
    assert (row.clean_text, row.kept) == (f"{first}\n\n{second}", True)
    assert (row.punctuation_lines, row.navigation_lines, row.boilerplate_lines) == (
        1,
        1,
        1,
    )
    lenient_df = assess_quality(
        make_documents(spark, [(1, text)]), QualityRules(boilerplate_notices=())
    )
    assert lenient_df.first().boilerplate_lines == 0


def test_handles_edge_case_rows_and_column_collisions(spark):
    sentence = TextGenerator().sentence()
    docs_df = make_documents(
        spark, [(None, sentence), (1, sentence), (1, sentence), (2, None)]
    )
    extra_columns = dict.fromkeys(["KEPT", "n_words", "line", "a.b"], lit("mine"))
    result = assess_quality(docs_df.withColumns(extra_columns)).collect()
    assert [(row.kept, row.n_words) for row in result] == [(True, 12)] * 3 + [
        (False, 0)
    ]
    assert {(row.line, row["a.b"]) for row in result} == {("mine", "mine")}
    assert assess_quality(make_documents(spark, [])).count() == 0


def test_corpus_quality_matches_labels_without_shuffle_or_python_udfs(
    spark, medium_dir
):
    result_df = document_quality(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
    rows = collect_by_id(result_df)
    labels = read_column_by_key(medium_dir, "labels", "quality")
    assert_statistics(rows, read_column_by_key(medium_dir))
    matches = [
        rows[doc_id].kept == label
        for doc_id, label in labels.items()
        if not rows[doc_id].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
