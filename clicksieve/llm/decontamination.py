"""Detect benchmark contamination in training documents with BM25 retrieval and verification.

Questions and answers are split into segments, which are indexed by word bigram. Each document is
split into passages of twice the segment length with 50% overlap, so any copied segment falls
entirely within one passage. Each passage is a query, and block-max WAND returns all segments for
which it reaches a given fraction of the maximum score. Retrieved items are then verified word by
word against the full document.

A long contiguous match also counts as a leak, however small a fraction of the item it covers. Such
matches may score below the retrieval threshold, so they are looked up in an n-gram hash index.

The index is broadcast in size-checked shards, so searching it never shuffles the documents. A
benchmark that needs several shards costs one corpus scan per shard.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    hash_strings,
    hash_windows,
    map_slices,
    lengths_to_offsets,
    run_offsets,
    split_words,
)
from clicksieve.llm.bm25 import BlockMaxIndex, idf_ratio, saturated_tf, count_pairs
from clicksieve.llm.expressions import content_hash, let, text_or_empty, extract_words
from clicksieve.llm.workers import broadcast_with_library, ship_library
from clicksieve.sources.workspace import checkpoint_rows

LEAKS_TYPE = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"

_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64()}
    | dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64())
)
_PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‘’…–—。、，！？"
_TERM_WORDS = 2
_SLICE_BYTES = 4 * MEBIBYTE


@dataclass(frozen=True)
class MatchConfig:
    """Settings for retrieving benchmark items and flagging them as leaked."""

    segment_words: int = 64
    least_score: float = 0.35
    """Minimum fraction of a segment's own BM25 score that a passage needs to retrieve it."""
    ngram_words: int = 4
    """An item's word matches if it is in an n-gram of this size that the document also contains."""
    least_overlap: float = 0.7
    """Minimum fraction of words that must match in either the question or the answer."""
    least_words: int = 8
    """Minimum number of matched words, so a short answer alone never flags a document."""
    shard_bytes: int = 8 * MEBIBYTE
    """Bytes of item text per broadcast shard. Its BM25 index is about twelve times as large."""
    crossing_words: int = 13
    """A contiguous match of this many words across the question/answer boundary is a leak."""
    run_words: int = 16
    """The equivalent threshold within either part, where stock phrases are more likely."""


def as_cloze(items: DataFrame) -> DataFrame:
    """Split each ``text`` into a ``question`` and an ``answer`` (the last third of its words)."""

    def split_question_answer(words: Column) -> Column:
        question_len = ceil(size(words) * 2 / 3).cast("int")
        return struct(
            array_join(F.slice(words, 1, question_len), " ").alias("question"),
            array_join(F.slice(words, question_len + 1, size(words)), " ").alias(
                "answer"
            ),
        )

    return items.select(
        "item_id",
        inline(array(let(extract_words(text_or_empty()), split_question_answer))),
    )


def _normalised_words(texts: pa.Array) -> Ragged:
    return split_words(pc.utf8_lower(texts), _PUNCTUATION)


def _hash_words(words: Ragged) -> Ragged:
    return words.holding(hash_strings(words.values))


def _terms(hashes: Ragged, width: int = _TERM_WORDS) -> Ragged:
    terms = hash_windows(hashes, width)
    return terms.holding(terms.values.view(np.int64))


def _runs(words: list[str], width: int) -> zip:
    return zip(*(words[offset:] for offset in range(width)))


def _ngram_set(words: list[str], width: int) -> set[tuple]:
    return set(_runs(words, width))


def _build_segments(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each segment's ``terms``. A short question or answer is extended into the other."""

    @arrow_udf("array<bigint>")
    def extract_terms(segments: pa.Array) -> pa.Array:
        return _terms(_hash_words(split_words(segments))).to_lists()

    words = col("words")
    question_len = col("asked")
    min_words = config.least_words
    question = F.slice(words, 1, greatest(question_len, lit(min_words)))
    answer = F.slice(
        words, least(question_len, size(words) - min_words) + 1, size(words)
    )
    parts = items.select(
        "item", "shard", explode(array(question, answer)).alias("part")
    )
    part_len = size("part")
    width = config.segment_words
    last_start = greatest(part_len - width, lit(0))
    segments = transform(
        sequence(lit(0), part_len - 1, lit(width)),
        lambda start: array_join(
            F.slice("part", least(start, last_start) + 1, width), " "
        ),
    )
    segments_df = parts.select("item", "shard", explode(segments).alias("segment"))
    segments_df = segments_df.select(
        "item", "shard", extract_terms("segment").alias("terms")
    )
    return checkpoint_rows(
        segments_df.withColumn("segment", monotonically_increasing_id())
    )


def _build_postings(segments: DataFrame) -> DataFrame:
    """Compute BM25 weights from global segment statistics, normalised to sum to 1 per segment."""
    num_segments, mean_length = segments.agg(count("*"), avg(size("terms"))).first()
    relative_length = (size("terms") / lit(mean_length)).alias("length")
    postings = segments.select(
        "item", "shard", "segment", relative_length, explode("terms").alias("term")
    )
    postings = checkpoint_rows(
        postings.groupBy(postings.columns).agg(count("*").alias("frequency"))
    )
    doc_freqs = checkpoint_rows(
        postings.groupBy("term").agg(count("*").alias("holders"))
    )
    weight = log(idf_ratio(col("holders"), num_segments)) * saturated_tf(
        col("frequency"), col("length")
    )
    normalised_weight = weight / F.sum(weight).over(Window.partitionBy("segment"))
    weighted = postings.join(doc_freqs, "term").withColumn("weight", normalised_weight)
    return checkpoint_rows(
        weighted.select("shard", "item", "segment", "term", "weight")
    )


class _NgramIndex:
    """Inverted index from word n-gram hashes to the items that contain them."""

    def __init__(self, words: pa.Array, width: int):
        self._width = width
        lengths = pc.list_value_length(words).to_numpy()
        ngrams = _terms(
            _hash_words(Ragged(words.flatten(), lengths_to_offsets(lengths))), width
        )
        unique_hashes, ngram_ids = np.unique(ngrams.values, return_inverse=True)
        ngram_ids, item_indices, _ = count_pairs(ngram_ids, ngrams.row_numbers)
        self._runs = pd.Index(unique_hashes)
        self._holders = Ragged(item_indices, run_offsets(ngram_ids))

    def matches(self, hashes: Ragged) -> Iterator[tuple[int, int]]:
        """Yield each (text index, item index) pair that shares an n-gram hash."""
        ngrams = _terms(hashes, self._width)
        ngram_ids = self._runs.get_indexer(ngrams.values)
        matched_ids = ngrams.holding(ngram_ids).where(ngram_ids >= 0)
        for text_idx in np.flatnonzero(matched_ids.lengths):
            for item_idx in np.unique(
                self._holders.take(np.unique(matched_ids[text_idx])).values
            ):
                yield text_idx, item_idx


class _BenchmarkShard:
    """A shard of benchmark items with its BM25 segment index and n-gram index."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: MatchConfig):
        self._matching = config
        self._items = items.sort_by("item").combine_chunks()
        item, segment, term, weight = (column.to_numpy() for column in postings.columns)
        _, first_indices, segment_indices = np.unique(
            segment, return_index=True, return_inverse=True
        )
        self._item_of = np.searchsorted(
            self._items["item"].to_numpy(), item[first_indices]
        )
        self._index = BlockMaxIndex(term, segment_indices, weight)
        min_match_words = min(config.crossing_words, config.run_words)
        self._run_index = _NgramIndex(
            self._items["words"].combine_chunks(), min_match_words
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items found in each text."""
        words = _normalised_words(texts)
        hashes = _hash_words(words)
        candidates = self._retrieve(_terms(hashes))
        for text_idx, item_idx in self._run_index.matches(hashes):
            candidates.setdefault(text_idx, {}).setdefault(item_idx, 0.0)
        leaks = [[] for _ in range(len(texts))]
        for text_idx, scores in candidates.items():
            get_doc_ngrams = cache(partial(_ngram_set, words[text_idx].to_pylist()))
            verified = (
                self._verify(item_idx, score, get_doc_ngrams)
                for item_idx, score in scores.items()
            )
            leaks[text_idx] = list(filter(None, verified))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _retrieve(self, terms: Ragged) -> dict[int, dict[int, float]]:
        """Return the items retrieved for each text, with their best score across its passages."""
        stride = self._matching.segment_words
        passage_offsets = lengths_to_offsets(
            np.maximum((terms.lengths - 1) // stride, 1)
        )
        term_ids = self._index.term_numbers(terms.values)
        positions = np.flatnonzero(term_ids >= 0)
        term_rows = np.searchsorted(terms.offsets, positions, side="right") - 1
        passage_ids = (
            passage_offsets[term_rows]
            + (positions - terms.offsets[term_rows]) // stride
        )
        query_ids = np.clip(
            [passage_ids - 1, passage_ids],
            passage_offsets[term_rows],
            passage_offsets[term_rows + 1] - 1,
        ).ravel()
        hits = self._index.search(
            query_ids, np.tile(term_ids[positions], 2), self._matching.least_score
        )
        text_indices = np.searchsorted(passage_offsets, hits.queries, side="right") - 1
        best_scores: dict[int, dict[int, float]] = {}
        for score, text_idx, item_idx in sorted(
            zip(hits.scores, text_indices, self._item_of[hits.entries])
        ):
            best_scores.setdefault(text_idx, {})[item_idx] = score
        return best_scores

    def _shares_long_run(
        self, item: dict, get_doc_ngrams: Callable[[int], set]
    ) -> bool:
        words = item["words"]
        question_len = item["asked"]
        radius = self._matching.crossing_words - 1
        boundary_words = words[max(question_len - radius, 0) : question_len + radius]
        return any(
            not get_doc_ngrams(width).isdisjoint(_runs(span, width))
            for span, width in [
                (boundary_words, radius + 1),
                (words, self._matching.run_words),
            ]
        )

    def _verify(
        self, item_idx: int, score: float, get_doc_ngrams: Callable[[int], set]
    ) -> tuple | None:
        """Check a candidate item against the document's n-grams. Return a leak record or None."""
        [item], config = self._items.slice(item_idx, 1).to_pylist(), self._matching
        doc_ngrams = get_doc_ngrams(config.ngram_words)
        is_shared = [
            ngram in doc_ngrams for ngram in _runs(item["words"], config.ngram_words)
        ]
        is_matched = np.convolve(is_shared, np.ones(config.ngram_words)) > 0
        overlaps = [
            part.sum() / max(len(part), 1)
            for part in np.split(is_matched, [item["asked"]])
        ]
        if is_matched.sum() < config.least_words:
            return None
        if max(overlaps) < config.least_overlap and not self._shares_long_run(
            item, get_doc_ngrams
        ):
            return None
        return item["item_id"], min(score, 1.0), *overlaps


def _prepare_items(items: DataFrame, config: MatchConfig) -> tuple[DataFrame, int]:
    """Return the usable items with their ``words`` (question first), and the number of shards."""

    @arrow_udf("array<string>")
    def tokenise(texts: pa.Array) -> pa.Array:
        return _normalised_words(texts).to_lists()

    tokenised = items.select(
        "item_id",
        tokenise("question").alias("question"),
        tokenise("answer").alias("answer"),
    )
    words = concat("question", "answer")
    items = tokenised.select(
        "item_id", words.alias("words"), size("question").alias("asked")
    )
    items = checkpoint_rows(
        items.distinct().withColumn("item", monotonically_increasing_id())
    )
    items = items.where(size("words") >= max(config.least_words, config.ngram_words))
    total_bytes = (
        items.agg(F.sum(octet_length(array_join("words", " ")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / config.shard_bytes)
    return (
        items.withColumn("shard", pmod(xxhash64("item"), lit(num_shards))),
        num_shards,
    )


def _search_shard(spark: SparkSession, shard: _BenchmarkShard) -> Column:
    broadcast_shard = broadcast_with_library(spark, shard)

    @arrow_udf(LEAKS_TYPE)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return map_slices(broadcast_shard.value.leaks, texts, _SLICE_BYTES)

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it again.
    return detect_leaks.asNondeterministic()("text")


def find_leaks(
    documents: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks`` (the benchmark items found in ``text``) and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer``; see ``as_cloze``. Each leak has the
    ``item_id``, its best retrieval ``score``, and the fractions of matched words:
    ``question_overlap`` and ``answer_overlap``. Case, line breaks and punctuation around words are
    ignored. All leaked items are listed, including ties, sorted by id. An item retrieved only by a
    long contiguous match has a score of 0.

    Null texts, questions and answers are treated as empty. Items with fewer than ``least_words``
    words are never flagged, and duplicate items are listed once. If ``items`` is empty, no row is
    contaminated. Rows are evaluated independently, regardless of their other columns, and long
    texts are not truncated. Existing ``leaks`` and ``contaminated`` columns are overwritten.
    """
    spark = documents.sparkSession
    ship_library(spark)
    items, num_shards = _prepare_items(items, config)
    postings = _build_postings(_build_segments(items, config))

    def build_leaks_column(shard_id: int) -> Column:
        shard_dfs = (
            df.where(col("shard") == shard_id).drop("shard") for df in (items, postings)
        )
        return _search_shard(
            spark, _BenchmarkShard(*(df.toArrow() for df in shard_dfs), config)
        )

    if num_shards == 1:
        with_leaks = documents.withColumn("leaks", sort_array(build_leaks_column(0)))
    else:
        with_leaks = _join_leaks(
            documents, [build_leaks_column(shard_id) for shard_id in range(num_shards)]
        )
    return with_leaks.withColumn("contaminated", size("leaks") > 0)


def _join_leaks(documents: DataFrame, shard_searches: list[Column]) -> DataFrame:
    """Join in the leaks from all shards, using one scan each so that no task holds two shards."""
    # Name the join key after a column that will be overwritten anyway, to avoid a name collision.
    text_hash = content_hash(text_or_empty()).alias("contaminated")
    scans = (documents.select(text_hash, explode(leaks)) for leaks in shard_searches)
    leaks_by_hash = (
        reduce(DataFrame.union, scans)
        .toDF("contaminated", "leak")
        .groupBy("contaminated")
    )
    leaks_by_hash = checkpoint_rows(
        leaks_by_hash.agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    keyed = documents.drop("leaks").withColumn("contaminated", text_hash)
    joined = keyed.join(leaks_by_hash, "contaminated", "left").drop("contaminated")
    return joined.withColumn("leaks", coalesce("leaks", array().cast(LEAKS_TYPE)))
