"""A unigram model with additive smoothing, used as the baseline for language-model scores.

A text's tokens are its ASCII-lowercased words plus one end-of-text token. Counts for all training
tokens are stored in a table. Frequent words, which are the hot keys, are looked up in a
size-limited broadcast; the few remaining tokens get their counts through a join.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    log10,
    octet_length,
    size,
    zeroifnull,
)

from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    hash_strings,
    slice_batches,
    split_words,
)
from clicksieve.llm.subwords import SplitTexts
from clicksieve.llm.workers import ship_library
from clicksieve.sources.tables import write_table

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1_000_000

BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
LOOKUP_RESULT_TYPE = "struct<words: bigint, logs: double, others: array<string>>"

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_BROADCAST_WORD_LENGTH = 32
_SLICE_BYTES = 16 * MEBIBYTE


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, pre-aggregating per batch before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            lowercased = pc.ascii_lower(batch["text"])
            words, counts = pc.value_counts(split_words(lowercased).values).flatten()
            yield pa.record_batch({"token": words, "count": counts})
            yield pa.record_batch(
                {"token": pa.array([_END_TOKEN], words.type), "count": [len(batch)]}
            )

    ship_library(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_per_batch, "token string, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _min_count_threshold(histogram: list, max_words: int) -> int:
    """Return the lowest power-of-two count threshold that at most ``max_words`` tokens meet."""
    cumulative_tokens = 0
    for bucket in sorted(histogram, reverse=True):
        cumulative_tokens += bucket.tokens
        if cumulative_tokens > max_words:
            return 2**bucket.bits
    return 1


class FrequentWords:
    """A word count lookup table keyed by hash, with a byte comparison to rule out collisions."""

    def __init__(self, counts: pa.Table):
        self._words = counts["token"].combine_chunks()
        self._logs = np.append(np.log10(counts["count"].to_numpy() + SMOOTHING), 0)

    @cached_property
    def _hashes(self) -> pd.Index:
        return pd.Index(hash_strings(self._words))

    def _places(self, words: pa.Array) -> np.ndarray:
        if not self._hashes.is_unique:
            return pc.index_in(words, self._words).fill_null(-1).to_numpy()
        indices = self._hashes.get_indexer(hash_strings(words))
        candidates = self._words.take(pa.array(indices, mask=indices < 0))
        return np.where(pc.equal(candidates, words).fill_null(False), indices, -1)

    def look_up(self, texts: SplitTexts) -> pa.Array:
        """Look up the words of each lowercased text.

        Return its word count, the summed log counts of its frequent words, and its unmatched words.
        """
        words = split_words(texts.distinct.cast(pa.string()))
        segment_ids = texts.numbers
        indices = self._places(words.values)
        rare_by_segment = words.holding(np.arange(len(indices))).where(indices < 0)
        segments_with_rare = segment_ids.where(
            (rare_by_segment.lengths > 0).take(segment_ids.values)
        )
        rare_indices = rare_by_segment.take(segments_with_rare.values)
        log_sums = np.bincount(words.row_numbers, self._logs[indices], len(words))
        fields = [
            segment_ids.holding(words.lengths.take(segment_ids.values)).reduce(),
            segment_ids.holding(log_sums.take(segment_ids.values)).reduce(
                dtype=np.float64
            ),
            Ragged(
                words.values.take(rare_indices.values),
                rare_indices.offsets[segments_with_rare.offsets],
            ).to_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "logs", "others"])


class UnigramModel:
    """A unigram model trained on ``documents``, with its token counts stored in ``counts_dir``.

    A text's score is the sum of ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over its tokens, where c
    is the token's training count, N is the number of training tokens and V is the vocabulary size.
    """

    def __init__(
        self, documents: DataFrame, counts_dir: str, most_broadcast_words: int
    ):
        count, token = col("count"), col("token")
        counts = write_table(count_tokens(documents), counts_dir)
        histogram = counts.groupBy(length(F.bin(count)).alias("bits"))
        histogram = histogram.agg(
            F.count("*").alias("tokens"), F.sum(count).alias("total")
        ).collect()
        self._total = sum(bucket.total for bucket in histogram)
        self._distinct = sum(bucket.tokens for bucket in histogram)
        is_short = octet_length(token) <= _MAX_BROADCAST_WORD_LENGTH
        is_frequent = (
            count >= _min_count_threshold(histogram, most_broadcast_words)
        ) & is_short
        frequent = counts.where(is_frequent | (token == _END_TOKEN)).toArrow()
        self._ends = sum(
            frequent.filter(pc.field("token") == _END_TOKEN)["count"].to_pylist()
        )
        self._rare = counts.where(~is_frequent)
        self.frequent = FrequentWords(frequent)

    def add_scores(self, df: DataFrame, lookups: DataFrame) -> DataFrame:
        """Add ``BASELINE_COLUMNS``, computed from each text's ``FrequentWords.look_up`` result.

        Both DataFrames identify a text by the join key ``number``. A token is known if its training
        count is nonzero.
        """
        rare = lookups.select("number", explode("others").alias("token")).join(
            self._rare, "token"
        )
        rare_log_sum = F.sum(log10(col("count") + SMOOTHING)).alias("rare_logs")
        rare = rare.groupBy("number").agg(F.count("*").alias("rare"), rare_log_sum)
        lookups = lookups.withColumn("others", size("others")).join(
            rare, "number", "left"
        )

        num_tokens = col("words") + 1
        num_unknown = col("others") - zeroifnull("rare")
        log_sum = (
            col("logs") + zeroifnull("rare_logs") + num_unknown * math.log10(SMOOTHING)
        )
        log_denominator = math.log10(self._total + SMOOTHING * (self._distinct + 1))
        score = (
            log_sum + math.log10(self._ends + SMOOTHING) - num_tokens * log_denominator
        )
        num_known = num_tokens - num_unknown - int(not self._ends)
        num_train_tokens = lit(self._total).cast("long")
        scores = lookups.select(
            "number", num_tokens, num_known, num_train_tokens, score
        ).toDF("number", *BASELINE_COLUMNS)
        return df.join(scores, "number")
