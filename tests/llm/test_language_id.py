"""Tests for Kneser-Ney language identification: reference parity, held-out accuracy and rejection."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from clicksieve.llm.language_id import (
    ORDER,
    identify_languages,
    ngram_hashes,
    train_language_identifier,
)
from clicksieve.llm.queries import predicted_languages
from clicksieve.llm.tables import read_documents
from tests.checks import physical_plan
from tests.llm.corpora import collect_by_id, make_documents, read_column_by_key, table

LABELLED_SCHEMA = "lang string, text string"
RHYME = "She sells sea shells, by the sea-shore; the shells she sells are SEA shells!"


def ngrams(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + " ".join(re.findall("[a-z]+", text.lower())) + " "
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / 4096
    backoff_prob = reference_probability(
        ngram[1:], Counter(seen[1:] for seen in counts)
    )
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    if not next_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0) + discount * len(next_counts) * backoff_prob
    ) / sum(next_counts)


@pytest.fixture(scope="module")
def twins(spark):
    """Train an identifier on two languages with identical text, plus rows with no label or letters."""
    rows = [
        ("zz", RHYME),
        ("aa", RHYME),
        ("aa", RHYME),
        (None, "unlabelled"),
        ("xx", None),
    ]
    return train_language_identifier(
        table(spark, [*rows, ("yy", "123")], LABELLED_SCHEMA)
    )


def test_cross_entropy_matches_reference(spark, twins):
    texts = ["sea shells", "She shall see the shore.", "quartz"]
    rows = collect_by_id(
        identify_languages(make_documents(spark, enumerate(texts)), twins)
    )
    for doc_id, text in enumerate(texts):
        neg_log_probs = [
            -math.log(reference_probability(ngram, Counter(ngrams(RHYME))))
            for ngram in ngrams(text)
        ]
        assert rows[doc_id].cross_entropy == pytest.approx(np.mean(neg_log_probs))


@pytest.mark.parametrize("context", ["she s", "qqqqq", "ashe"])
def test_next_character_probabilities_sum_to_one(twins, context):
    ngram_hash = ngram_hashes(pa.array([context])).values[-1]
    assert twins.models[0].chances(
        ngram_hash // 4096 * 4096 + np.arange(4096)
    ).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_shuffle(spark, medium_dir):
    result_df = predicted_languages(spark, medium_dir)
    languages = read_column_by_key(medium_dir, column="lang")
    assert "Exchange" not in physical_plan(result_df)
    rows = collect_by_id(result_df)
    held_out_ids = [
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == set(held_out_ids)
    assert (
        np.mean(
            [rows[doc_id].lang_pred == languages[doc_id] for doc_id in held_out_ids]
        )
        >= 0.98
    )
    assert np.mean([rows[doc_id].rejected for doc_id in held_out_ids]) <= 0.04
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_rejects_unseen_language(spark, medium_dir):
    corpus_df = read_documents(spark, medium_dir)
    identifier = train_language_identifier(
        corpus_df.where("lang != 'de'"), most_chars=150_000
    )
    grouped = identify_languages(corpus_df, identifier).groupBy(col("lang") == "de")
    rejection_rates = dict(grouped.agg(avg(col("rejected").cast("int"))).collect())
    assert rejection_rates[True] > 0.95 and rejection_rates[False] < 0.05


def test_handles_ties_edge_case_rows_and_column_collisions(spark, twins):
    edge_cases = [(1, "sea"), (1, "sea"), (None, "海"), (2, "sea " * 200_000)]
    no_letters = [(3, None), (4, ""), (5, "12 + 3 😀")]
    docs_df = make_documents(spark, edge_cases + no_letters).withColumns(
        dict.fromkeys(["score", "lang"], lit("zz"))
    )
    predictions = [
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, twins).collect()
    ]
    assert twins.languages == ["aa", "zz"]
    assert predictions == [("aa", pytest.approx(0.5))] * 4 + [("und", 0)] * 3
    assert identify_languages(make_documents(spark, []), twins).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    identifier = train_language_identifier(table(spark, [], LABELLED_SCHEMA))
    [row] = identify_languages(
        make_documents(spark, [(1, RHYME)]), identifier
    ).collect()
    assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
        "und",
        0,
        None,
        True,
    )
