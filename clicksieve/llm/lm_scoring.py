"""Log-probabilities of whole texts under a causal self-attention model of the corpus.

The model trains on every token of every training text. The texts are split across a few training
rounds (the ``instalment`` column). In each round, all tasks run gradient descent on their own texts
from the same initial weights, and Spark averages the results (federated averaging; McMahan et al.,
"Communication-efficient learning of deep networks from decentralized data", 2017). Only the
fixed-size weights are broadcast and collected.

The network operates on symbols: frequent subword ids each have a dedicated symbol, and rare ids
share the rest. An id's probability is its symbol's probability times its share of that symbol's
occurrences in the corpus, so the probabilities of all ids sum to one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from clicksieve.llm import attention
from clicksieve.llm.attention import NUM_SYMBOLS, ModelShape, Weights, WindowBatch
from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    map_slices,
    concat_ranges,
    slice_batches,
)
from clicksieve.llm.subwords import SLICE_BYTES, STORED_ID_DTYPE, SubwordTokenizer
from clicksieve.llm.unigram import (
    BASELINE_COLUMNS,
    LOOKUP_RESULT_TYPE,
    MAX_BROADCAST_WORDS,
    UnigramModel,
)
from clicksieve.llm.workers import broadcast_with_library
from clicksieve.sources.tables import write_table
from clicksieve.sources.workspace import checkpoint_rows, scratch_folder

_DEDICATED_SYMBOLS = NUM_SYMBOLS * 3 // 4
_UNSEEN_COUNT = 0.1
_ID_SLICE_BYTES = 2 * MEBIBYTE
_SCORING_BATCH_WINDOWS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    shape: ModelShape = ModelShape()
    overlap: int = 8
    """Tokens shared by consecutive scoring windows, so predictions have more context than this."""
    instalments: tuple[tuple[int, float], ...] = ((1, 0.02), (3, 0.01), (12, 0.003))
    """The relative data size and learning rate of each training round. Early rounds are small,
    so that the tasks learn a shared representation before their weights can diverge."""
    epochs: int = 1
    batch_windows: int = 128
    seed: int = 1234


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, with each id's symbol and log share of it. The last id is end-of-text."""

    weights: Weights
    symbols: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls, id_counts: np.ndarray, training: TrainingConfig
    ) -> "LanguageModel":
        """Initialise a model that predicts each id from its smoothed count alone."""
        counts = id_counts + _UNSEEN_COUNT
        frequent, rare = np.split(
            np.argsort(-counts, stable=True), [_DEDICATED_SYMBOLS]
        )
        symbols = np.empty(len(counts), np.uint16)
        symbols[frequent] = np.arange(len(frequent))
        cumulative_share = (np.cumsum(counts[rare]) - counts[rare]) / counts[rare].sum()
        symbols[rare] = _DEDICATED_SYMBOLS + cumulative_share * (
            NUM_SYMBOLS - _DEDICATED_SYMBOLS
        )
        totals = np.bincount(symbols, counts, NUM_SYMBOLS)
        weights = attention.init_weights(
            training.shape, totals / totals.sum(), training.seed
        )
        return cls(
            weights, symbols, np.log(counts / totals[symbols]).astype(np.float32)
        )

    def windows(self, ids: Ragged, overlap: int) -> tuple[WindowBatch, np.ndarray]:
        """Return windows that count each id and end-of-text token once, and their text indices."""
        context = len(self.weights["distance"])
        if not 0 <= overlap < context:
            raise ValueError(
                f"the overlap must lie below the context of {context} tokens"
            )
        # The end-of-text token also starts the next text and pads the last window.
        eos_positions = np.append(ids.offsets, np.full(context, ids.offsets[-1]))
        stream = np.insert(
            self.symbols.take(ids.values), eos_positions, self.symbols[-1]
        )
        stride = context - overlap
        target_counts = ids.lengths + 1
        window_counts = np.maximum(-((overlap - target_counts) // stride), 1)
        text_indices = np.repeat(np.arange(len(ids)), window_counts)
        starts = concat_ranges(0, window_counts) * stride
        prefix_masks = np.tri(context + 1, context, -1, dtype=bool)
        target_mask = prefix_masks[
            np.minimum(target_counts[text_indices] - starts, context)
        ]
        target_mask[starts > 0, :overlap] = False
        symbols = sliding_window_view(stream, context + 1)[
            ids.offsets[text_indices] + text_indices + starts
        ]
        return WindowBatch(symbols, target_mask), text_indices

    def log10_chances(self, ids: Ragged, overlap: int) -> np.ndarray:
        """Return each text's log10 probability, including its end-of-text token."""
        windows, text_indices = self.windows(ids, overlap)
        window_log_probs = np.zeros(len(text_indices))
        tables = attention.Tables(self.weights)
        # Batch the texts' first windows together, since only they score their leading positions.
        order = np.argsort(windows.counted[:, 0], stable=True)
        for batch_indices in np.array_split(
            order, math.ceil(len(order) / _SCORING_BATCH_WINDOWS)
        ):
            batch = WindowBatch(
                windows.symbols[batch_indices], windows.counted[batch_indices]
            )
            forward = attention.ForwardPass(self.weights, batch, tables)
            token_log_probs = np.zeros(batch.counted.shape)
            token_log_probs.ravel()[forward.positions] = forward.log_chances
            window_log_probs[batch_indices] = token_log_probs.sum(axis=1)
        log_share_sums = ids.holding(self.log_shares.take(ids.values)).reduce(
            dtype=np.float64
        )
        return (
            np.bincount(text_indices, window_log_probs)
            + log_share_sums
            + self.log_shares[-1]
        ) / math.log(10)


def _id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
    for batch in slice_batches(batches, "ids", _ID_SLICE_BYTES):
        yield Ragged.from_binary(batch["ids"], STORED_ID_DTYPE)


def _sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task ``vector`` arrays in Spark, so that only the total is collected."""
    entries = vectors.select(posexplode("vector").alias("index", "value"))
    sums = (
        entries.where(col("value") != 0).groupBy("index").agg(F.sum("value")).toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), length)


def _count_ids(texts: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size + 1)
        for ids in _id_slices(batches):
            counts += np.append(
                np.bincount(ids.values, minlength=vocabulary_size), len(ids)
            )
        yield pa.record_batch({"vector": [counts]})

    vectors = texts.select("ids").mapInArrow(count_partition, "vector array<double>")
    return _sum_vectors(vectors, vocabulary_size + 1)


def _train_round(
    model: LanguageModel,
    texts: DataFrame,
    learning_rate: float,
    training: TrainingConfig,
) -> LanguageModel:
    """Train one pass on each partition, then average the models, weighted by token count."""
    broadcast = broadcast_with_library(texts.sparkSession, model)

    def iter_shuffled_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[WindowBatch]:
        rng = np.random.default_rng(training.seed)
        for ids in _id_slices(batches):
            windows, text_indices = broadcast.value.windows(ids, overlap=0)
            steps = math.ceil(len(text_indices) / training.batch_windows)
            for batch_indices in np.array_split(
                rng.permutation(len(text_indices)), steps
            ):
                yield WindowBatch(
                    windows.symbols[batch_indices], windows.counted[batch_indices]
                )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector, tokens = attention.run_adam_steps(
            broadcast.value.weights, iter_shuffled_batches(batches), learning_rate
        )
        yield pa.record_batch({"vector": [np.append(vector, 1.0) * tokens]})

    vectors = texts.select("ids").mapInArrow(train_partition, "vector array<double>")
    sums = _sum_vectors(vectors, len(attention.flatten(model.weights)) + 1)
    if not sums[-1]:
        return model
    mean_weights = (sums[:-1] / sums[-1]).astype(np.float32)
    return replace(model, weights=attention.unflatten(mean_weights, model.weights))


def _analyse_text(
    documents: DataFrame, tokenizer: SubwordTokenizer, baseline: UnigramModel
) -> Column:
    """Split ``text`` once to get both its subword ``ids`` and its unigram counts (``found``)."""
    broadcast = broadcast_with_library(
        documents.sparkSession, (tokenizer, baseline.frequent)
    )

    def analyse_slice(texts: pa.Array) -> pa.Array:
        worker_tokenizer, frequent_words = broadcast.value
        split = worker_tokenizer.split(pc.ascii_lower(texts))
        ids = worker_tokenizer.encode_split(split).to_binary().cast(pa.binary())
        return pa.StructArray.from_arrays(
            [ids, frequent_words.look_up(split)], ["ids", "found"]
        )

    @arrow_udf(f"ids binary, found {LOOKUP_RESULT_TYPE}")
    def analyse(texts: pa.Array) -> pa.Array:
        return map_slices(analyse_slice, texts, SLICE_BYTES)

    return inline(array(analyse("text")))


def assign_instalment(text_hash: Column, sizes: Sequence[int]) -> Column:
    """Map a text's hash to a training round, in proportion to the rounds' relative sizes."""
    bucket_to_round = [
        round_index for round_index, size in enumerate(sizes) for _ in range(size)
    ]
    return lit(bucket_to_round)[pmod(text_hash, lit(len(bucket_to_round))).cast("int")]


def train_language_model(
    texts: DataFrame, vocabulary_size: int, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all rows of a materialised table with ``ids`` and ``instalment`` columns.

    With empty input, the model assigns equal probability to all ids.
    """
    model = LanguageModel.untrained(_count_ids(texts, vocabulary_size), training)
    for _ in range(training.epochs):
        for round_index, (_, learning_rate) in enumerate(training.instalments):
            model = _train_round(
                model,
                texts.where(col("instalment") == round_index),
                learning_rate,
                training,
            )
    return model


def model_score(
    texts: DataFrame, model: LanguageModel, overlap: int = TrainingConfig.overlap
) -> Column:
    """Return the log10 probability of each row's ``ids``."""
    broadcast = broadcast_with_library(texts.sparkSession, model)

    def score_slice(ids: pa.Array) -> pa.Array:
        return pa.array(
            broadcast.value.log10_chances(
                Ragged.from_binary(ids, STORED_ID_DTYPE), overlap
            )
        )

    @arrow_udf("double")
    def score(ids: pa.Array) -> pa.Array:
        return map_slices(score_slice, ids, _ID_SLICE_BYTES)

    return score("ids")


def score_documents(
    documents: DataFrame,
    is_training: Column,
    tokenizer_path: str | None = None,
    training: TrainingConfig = TrainingConfig(),
    most_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and replace each row's ``text`` with scores.

    ``score`` is the log10 probability of the whole ASCII-lowercased text and its end-of-text token.
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` come from the ``UnigramModel``;
    ``most_broadcast_words`` does not affect them. As with any gradient descent, the network's
    weights vary slightly with the input's partitioning.

    A null text is treated as empty and scored as just an end-of-text token. A null ``is_training``
    is treated as false. Duplicate rows are each trained on and get equal scores. Empty input gives
    empty output. Other columns pass through, unless they share a name with an added column.
    """
    tokenizer = SubwordTokenizer(tokenizer_path)
    round_index = assign_instalment(
        xxhash64("text"), [size for size, _ in training.instalments]
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        training_documents = documents.where(is_training)
        baseline = UnigramModel(
            training_documents, f"{scratch_dir}/counts", most_broadcast_words
        )
        texts = documents.select(
            struct("*").withField("text", lit("")).alias("row"),
            when(is_training, round_index).otherwise(-1).alias("instalment"),
            _analyse_text(documents, tokenizer, baseline),
        )
        texts = texts.withColumn("number", monotonically_increasing_id())
        texts = write_table(texts, f"{scratch_dir}/texts", ["instalment"])
        model = train_language_model(
            texts.where(col("instalment") >= 0), len(tokenizer), training
        )

        score = model_score(texts, model, training.overlap).alias("score")
        lookup_results = texts.select("number", "found.*")
        scored, row = baseline.add_scores(
            texts.select("number", "row", score), lookup_results
        ), col("row")
        for name in (*BASELINE_COLUMNS, "score"):
            row = row.withField(name, col(name))
        return checkpoint_rows(
            scored.select(row.alias("row")).select("row.*").drop("text")
        )
