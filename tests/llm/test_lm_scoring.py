"""Tests for LM scoring: attention numerics, sliding windows, training and the unigram baseline."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm import attention
from clicksieve.llm.attention import NUM_SYMBOLS, ForwardPass, ModelShape, WindowBatch
from clicksieve.llm.batches import Ragged, lengths_to_offsets
from clicksieve.llm.lm_scoring import LanguageModel, TrainingConfig, score_documents
from clicksieve.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_column_by_key,
    words_in,
)

IDS, CONTEXT = 3000, 8
BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    """Build an untrained model with enough added noise that every weight affects the output."""
    rng = np.random.default_rng(1)
    base_model = LanguageModel.untrained(
        rng.integers(1, 99, IDS + 1), TrainingConfig(ModelShape(CONTEXT))
    )
    noise = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in base_model.weights.items()
    }
    weights = {
        name: (base_model.weights[name] + noise[name]).astype("f4") for name in noise
    }
    return replace(base_model, weights=weights)


def log_chances(weights: dict, symbols: np.ndarray) -> np.ndarray:
    forward = ForwardPass(
        weights, WindowBatch(symbols, np.ones(symbols[:, 1:].shape, bool))
    )
    return forward.log_chances[np.argsort(forward.positions)].reshape(len(symbols), -1)


def reference_baseline(texts: dict, train_ids: set) -> dict:
    lowercased = {
        doc_id: (text or "").encode().lower().decode() for doc_id, text in texts.items()
    }
    tokens_by_id = {
        doc_id: [*words_in(text), None] for doc_id, text in lowercased.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_id[doc_id])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def extract_baseline(rows: dict) -> dict:
    return {
        doc_id: tuple(row[name] for name in BASELINE_COLUMNS)
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("context_only", [0, 3])
def test_gradients_match_finite_differences(model, context_only):
    rng = np.random.default_rng(2)
    batch = WindowBatch(
        rng.integers(NUM_SYMBOLS, size=(6, CONTEXT + 1)), rng.random((6, CONTEXT)) < 0.8
    )
    batch.counted[:, :context_only] = False
    for name, gradient in ForwardPass(model.weights, batch).gradients().items():
        step = (rng.normal(size=gradient.shape) * 0.003).astype("f4")
        perturbed = (
            model.weights | {name: model.weights[name] + delta}
            for delta in (step, -step)
        )
        f_plus, f_minus = (
            ForwardPass(weights, batch).log_chances.sum(dtype="f8")
            for weights in perturbed
        )
        assert (f_minus - f_plus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=2e-5
        ), name


def test_log_probs_and_gradients_are_finite_with_large_weights(model):
    symbols = np.random.default_rng(4).integers(NUM_SYMBOLS, size=(6, CONTEXT + 1))
    large_weights = {
        name: model.weights[name] * 300 for name in ("query", "trunk", "branch", "twig")
    }
    forward = ForwardPass(
        model.weights | large_weights, WindowBatch(symbols, np.ones((6, CONTEXT), bool))
    )
    assert np.isfinite(forward.log_chances).all()
    assert all(np.isfinite(gradient).all() for gradient in forward.gradients().values())


@pytest.mark.parametrize("name", ["embedding", "query", "trunk", "branch", "twig"])
@pytest.mark.parametrize("factor", [1, 3, 300])
def test_skips_logit_clipping_only_when_output_is_unchanged(model, name, factor):
    symbols = np.random.default_rng(5).integers(NUM_SYMBOLS, size=(50, CONTEXT + 1))
    batch = WindowBatch(symbols, np.ones((50, CONTEXT), bool))
    weights = model.weights | {name: model.weights[name] * factor}
    clipping_tables = attention.Tables(weights)
    clipping_tables.bounds_scores = clipping_tables.bounds_logits = False
    assert (
        ForwardPass(weights, batch).log_chances
        == ForwardPass(weights, batch, clipping_tables).log_chances
    ).all()


def test_scores_and_logits_are_cache_line_aligned(model, monkeypatch):
    offsets, original_exp2 = [], np.exp2

    def spy_exp2(exponents: np.ndarray, out: np.ndarray) -> np.ndarray:
        offsets.append(exponents.ctypes.data % 64)
        return original_exp2(exponents, out=out)

    monkeypatch.setattr(np, "exp2", spy_exp2)
    for num_windows in range(1, 21):
        log_chances(model.weights, np.ones((num_windows, CONTEXT + 1), int))
    assert offsets == [0] * 40


def test_reuses_tables_across_batches_of_long_text(model, monkeypatch):
    instances, tables_cls = [], attention.Tables

    def spy_tables(weights: dict) -> attention.Tables:
        instances.append(tables_cls(weights))
        return instances[-1]

    monkeypatch.setattr(attention, "Tables", spy_tables)
    model.log10_chances(
        Ragged(np.arange(50_000) % IDS, lengths_to_offsets([50_000])), overlap=3
    )
    assert len(instances) == 1


def test_attention_is_causal(model):
    symbols = np.tile(np.arange(CONTEXT + 1) * 7, (2, 1))
    symbols[1, 4] = 999
    original, changed = log_chances(model.weights, symbols)
    assert list(np.abs(original - changed) > 1e-5) == [False] * 3 + [True] * 5


def test_next_token_probabilities_sum_to_one(model):
    symbols = np.tile(np.arange(CONTEXT + 1), (IDS + 1, 1))
    symbols[:, -1] = model.symbols
    probs = np.exp(log_chances(model.weights, symbols)[:, -1] + model.log_shares)
    assert probs.sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("overlap", [0, 3, CONTEXT - 1])
def test_overlapping_windows_score_each_token_once(model, overlap):
    rng = np.random.default_rng(3)
    stride = CONTEXT - overlap
    sequences = [rng.integers(IDS, size=length) for length in [*range(20), 0, 700]]

    def score_token_by_token(token_ids: np.ndarray) -> float:
        padded_ids, total = [IDS, *token_ids, IDS], 0.0
        for i in range(len(padded_ids) - 1):
            start = max(i - overlap, 0) // stride * stride
            window = model.symbols[padded_ids[start : i + 2]]
            total += float(log_chances(model.weights, window[None])[0, -1])
            total += float(model.log_shares[padded_ids[i + 1]])
        return total / math.log(10)

    token_ids = Ragged(
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
    )
    expected = [score_token_by_token(sequence) for sequence in sequences]
    assert model.log10_chances(token_ids, overlap) == pytest.approx(expected, rel=1e-5)


def test_training_learns_context_beyond_previous_token(spark):
    rng = random.Random(1)
    pairs = [("red", "fox"), ("blue", "sky"), ("old", "man"), ("hot", "tea")]

    def generate_text(shift: int) -> str:
        pair_indices = rng.choices(range(4), k=300)
        return " ".join(
            f"{pairs[i][0]} little {pairs[(i + shift) % 4][1]}" for i in pair_indices
        )

    docs_df = make_documents(
        spark,
        enumerate(
            [
                generate_text(0),
                generate_text(1),
                *(generate_text(0) for _ in range(300)),
            ]
        ),
    )
    small_batch_config = TrainingConfig(batch_windows=4)
    scores = collect_by_id(
        score_documents(docs_df, col("doc_id") > 1, training=small_batch_config)
    )
    # The optimal loss is two bits for each of the 300 sampled pairs. A bigram model would need four.
    assert -300 * math.log10(5) < scores[0].score < -290 * math.log10(4)
    assert scores[1].score < 2 * scores[0].score


def test_corpus_baseline_matches_reference(spark, small_dir):
    rows = collect_by_id(language_model_scores(spark, small_dir))
    texts = read_column_by_key(small_dir)
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    assert {doc_id for doc_id, row in rows.items() if not row.held_out} == train_ids
    assert extract_baseline(rows) == reference_baseline(texts, train_ids)
    assert all(-math.inf < row.score < 0 for row in rows.values())


@pytest.mark.parametrize(
    ("most_broadcast_words", "first_trained"), [(0, 6), (4, 6), (4, 99)]
)
def test_baseline_matches_reference_with_join_fallback_or_empty_training_set(
    spark, most_broadcast_words, first_trained
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "The the THE É é x",
        f"{'w' * 99} {'w' * 99} the",
        "x y " * 100_000,
    ]
    texts = dict(enumerate(edge_cases))
    docs_df = make_documents(spark, texts.items())
    is_training = col("doc_id") >= first_trained
    scored_df = score_documents(
        docs_df, is_training, most_broadcast_words=most_broadcast_words
    )
    train_ids = {doc_id for doc_id in texts if doc_id >= first_trained}
    assert extract_baseline(collect_by_id(scored_df)) == reference_baseline(
        texts, train_ids
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    edge_cases = [
        (1, "a b"),
        (1, "a b"),
        (None, "A B"),
        (2, None),
        (3, ""),
        (4, "a b " * 100_000),
    ]
    score_columns = ["score", "base_score"]
    passthrough_columns = ["ids", "row", "instalment", "number"]
    extra_columns = dict.fromkeys(score_columns + passthrough_columns, lit("mine"))
    scored_df = score_documents(
        make_documents(spark, edge_cases).withColumns(extra_columns), col("doc_id") < 4
    )
    assert scored_df.count() == len(edge_cases)
    rows = collect_by_id(scored_df)
    for column in score_columns:
        assert rows[1][column] == pytest.approx(rows[None][column], rel=1e-5)
        assert (
            rows[4][column]
            < rows[2][column]
            == pytest.approx(rows[3][column], rel=1e-5)
        )
    assert {row[name] for row in rows.values() for name in passthrough_columns} == {
        "mine"
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_preserves_row_count_when_corpus_has_no_words(spark, rows):
    assert score_documents(make_documents(spark, rows), lit(True)).count() == len(rows)
