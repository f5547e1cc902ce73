"""Tests for near-duplicate clusters and link counts against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from clicksieve.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from clicksieve.llm.queries import near_duplicate_classes
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    read_column_by_key,
    words_in,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_in((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_clusters(texts: dict) -> list[tuple]:
    ngrams = {key: shingles(text) for key, text in texts.items()}
    clusters, link_counts = {key: key for key in texts}, dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(ngrams[left] & ngrams[right])
        if overlap and 5 * overlap >= 4 * (
            len(ngrams[left]) + len(ngrams[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((clusters[left], clusters[right]))
            if low != high:
                clusters = {
                    key: low if label == high else label
                    for key, label in clusters.items()
                }
    return sorted((key, clusters[key], link_counts[key]) for key in texts)


def make_near_duplicates() -> dict:
    """Generate near-duplicate texts keyed by document ID.

    Includes pairs above and below the similarity threshold, exact duplicates, and a chain of
    successive edits.
    """
    gen = TextGenerator()
    original = gen.sentence(150)
    chain = [gen.sentence(100)]
    for _ in range(25):
        chain.append(gen.edited(chain[-1], 2))
    variants = [gen.edited(original, 1 + i % 4) for i in range(160)]
    texts = [*variants, *variants[:20] * 3, *chain]
    gen.random.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_meets_target_recall_with_minimum_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(threshold, recall=recall).banding
    band_miss_prob = 1 - threshold**rows_per_band
    assert band_miss_prob**bands <= 1 - recall < band_miss_prob ** (bands - 1)
    assert bands * rows_per_band <= SimilarityConfig.most_hashes


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        assert SimilarityConfig(0.01, most_hashes=8).banding


def test_corpus_clusters_match_brute_force(spark, small_dir):
    expected = brute_force_clusters(read_column_by_key(small_dir))
    assert collect_sorted(near_duplicate_classes(spark, small_dir)) == expected


def test_tiled_hot_bucket_counts_each_link_exactly_once(spark):
    texts = make_near_duplicates()
    docs = make_documents(spark, texts.items())
    small_tile_config = SimilarityConfig(block_bytes=50_000)
    expected = brute_force_clusters(texts)
    assert collect_sorted(jaccard_join(docs, small_tile_config)) == expected
    representatives = [
        (key, texts[key]) for key, class_id, _ in expected if key == class_id
    ]
    assert (
        collect_sorted(drop_near_duplicates(docs, small_tile_config)) == representatives
    )


def test_counts_large_clique_without_pairwise_comparison(spark):
    # Without the clique optimization, tiles this small would hold 50 million copies of these texts.
    gen, num_docs = TextGenerator(), 30_000
    original = gen.sentence(120)
    docs = make_documents(
        spark, enumerate(gen.edited(original, 1) for _ in range(num_docs))
    )
    clusters = jaccard_join(docs, SimilarityConfig(block_bytes=50_000)).groupBy(
        "class_id", "n_links"
    )
    assert collect_sorted(clusters.count()) == [(0, num_docs - 1, num_docs)]


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    gen = TextGenerator()
    at_threshold = gen.words(14)
    below_threshold = gen.words(13)
    long_text = gen.sentence(80_000)
    pairs = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:12],
            below_threshold,
            below_threshold[:11],
        )
    ]
    texts = [
        *pairs,
        long_text,
        gen.edited(long_text, 50),
        "Two words",
        "two  WORDS",
        *EDGE_CASE_TEXTS * 2,
    ]
    result = collect_sorted(jaccard_join(make_documents(spark, enumerate(texts))))
    assert result[:4] == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]
    assert result == brute_force_clusters(dict(enumerate(texts)))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = TextGenerator().sentence()
    docs = make_documents(
        spark, [(1, text), (1, text), (2, text), (None, text), (3, None)]
    )
    docs = docs.withColumns(dict.fromkeys(["class_id", "address", "row"], lit("mine")))
    assert collect_sorted(jaccard_join(docs)) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    expected = [(1, text), (3, None), (None, text)]
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (*row, *["mine"] * 3) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).count() == 0
