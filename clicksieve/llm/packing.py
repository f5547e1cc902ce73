"""Packing of documents into training sequences, grouping documents that share rare words.

Documents are routed to shards by the MinHash of their words, so related ones tend to be co-located.
Each shard builds a BM25 inverted index using corpus-wide statistics. A sequence's seed document
queries the index with all its words, and the top-scoring unused neighbours fill the sequence. The
document that overflows is split and seeds the next sequence (Staniszewski et al., "Structured
packing in LLM training improves long context utilization", 2023). Only a shard's last sequence can
be incomplete.

To handle skew, a hot routing bucket (``route``) is split into sub-buckets (``lane``) by a second
MinHash, and a hot sub-bucket by a hash of the whole text. Only a bucket that is still large, such
as one with many duplicates, is distributed row by row.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    floor,
    inline,
    pmod,
    substr,
    when,
    xxhash64,
)

from clicksieve.functions.rows import deterministic_uniform
from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from clicksieve.llm.bm25 import idf_ratio, saturated_tf, count_pairs
from clicksieve.llm.subwords import SLICE_BYTES, STORED_ID_DTYPE, SubwordTokenizer
from clicksieve.llm.workers import broadcast_with_library
from clicksieve.session import shuffle_partition_count
from clicksieve.sources.workspace import checkpoint_rows

PACKED_ID_DTYPE = np.dtype("<u4")

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>"
_SEQUENCES_SCHEMA = f"sequence_id bigint, ids binary, pieces array<{_PIECE_TYPE}>"

# Term counting and document routing use fixed numbers of hash buckets. This bounds the size of
# the broadcast statistics regardless of corpus size.
_TERM_BUCKETS = 2**18
_ROUTING_BUCKETS = 2**16

# A bucket up to this fraction of a shard is never split, so a shard may be oversized by as much.
_MAX_UNSPLIT_BUCKET_FRACTION = 1 / 4

# A posting list covering this fraction of a shard's documents is faster to sum as a dense row.
_DENSE_FRACTION = 1 / 8

# Neighbours are ranked in batches that grow by this factor, so even tiny texts need few batches.
_RANKING_BATCH_SIZE = 16

_SEQUENCES_PER_SHARD = 2**32
_ID_SLICE_BYTES = 2 * MEBIBYTE


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the output sequences and the neighbour search."""

    sequence_tokens: int = 2048
    end_id: int = 1
    """The end-of-text id appended to every document."""
    shard_tokens: int = 4_000_000
    """Target size of an index shard, in tokens. A task needs about 40 bytes per token."""


class _Lexicon:
    """Derives case-insensitive word hashes from a text's subword ids."""

    def __init__(self, tokenizer: SubwordTokenizer):
        normalised = [
            spelling.removeprefix(b" ").lower() for spelling in tokenizer.spellings
        ]
        self._is_wordy = np.array(
            [subword.isalnum() or not subword.isascii() for subword in normalised]
        )
        self._is_spaced = np.array(
            [spelling[:1] == b" " for spelling in tokenizer.spellings]
        )
        self._hashes = (
            hash_strings(pa.array(normalised)).astype(np.uint32) * self._is_wordy
        )

    def terms(self, ids: Ragged) -> Ragged:
        """Return a 31-bit hash of each word, computed from the sum of its subword hashes."""
        is_word_part = self._is_wordy.take(ids.values)
        is_boundary = np.append(self._is_spaced.take(ids.values), True)
        is_boundary[1:] |= ~is_word_part
        is_boundary[ids.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_part)
        prefix_sums = np.cumulative_sum(
            self._hashes.take(ids.values), dtype="u4", include_initial=True
        )
        hashes = np.diff(prefix_sums[starts], append=prefix_sums[-1]) >> 1
        return Ragged(hashes, np.searchsorted(starts, ids.offsets))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by index."""
    threshold = np.partition(scores, -k)[-k]
    indices = np.append(
        np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)[:k]
    )
    return indices[np.argsort(-scores[indices], stable=True)[:k]]


class ShardIndex:
    """A BM25 inverted index over one shard that tracks which documents are still unused."""

    def __init__(self, terms: Ragged, idf: np.ndarray, mean_length: float):
        term_ids, doc_indices, term_freqs = count_pairs(terms.values, terms.row_numbers)
        doc_freqs = np.diff(run_offsets(term_ids))
        # Drop terms that occur in only one document, since they cannot match a neighbour.
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        term_ids = term_ids[is_shared]
        self._documents = doc_indices[is_shared]
        term_freqs = term_freqs[is_shared]
        relative_lengths = terms.lengths[self._documents] / mean_length
        self._weights = idf[term_ids % len(idf)] * saturated_tf(
            term_freqs, relative_lengths
        )
        posting_lists = Ragged(self._documents, run_offsets(term_ids))
        self._list_offsets = posting_lists.offsets
        list_ids = posting_lists.row_numbers

        is_dense = posting_lists.lengths >= _DENSE_FRACTION * len(terms)
        list_to_row = np.cumsum(is_dense) - 1
        dense_mask = is_dense[list_ids]
        self._rows = np.zeros((is_dense.sum(), len(terms)), np.float32)
        self._rows[list_to_row[list_ids[dense_mask]], self._documents[dense_mask]] = (
            self._weights[dense_mask]
        )

        lists_by_doc = np.sort(self._documents << 32 | list_ids) & 0xFFFFFFFF
        forward_index = Ragged(
            lists_by_doc,
            lengths_to_offsets(np.bincount(self._documents, minlength=len(terms))),
        )
        self._lists_of = forward_index.where(~is_dense[lists_by_doc])
        self._rows_of = forward_index.holding(list_to_row[lists_by_doc]).where(
            is_dense[lists_by_doc]
        )
        self.is_unused = np.ones(len(terms), bool)

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's words as the query."""
        list_ids = self._lists_of[seed]
        num_docs = len(self.is_unused)
        starts = self._list_offsets[list_ids]
        postings = concat_ranges(starts, self._list_offsets[list_ids + 1] - starts)
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], num_docs
        )
        return sparse_scores + self._rows[self._rows_of[seed]].sum(axis=0)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents by descending score, then by index, marking each as used."""
        scores = self.scores(seed)
        batch_size = _RANKING_BATCH_SIZE
        while (unused := np.flatnonzero(self.is_unused)).size:
            for neighbour in unused[
                _top_k_indices(scores[unused], min(batch_size, len(unused)))
            ].tolist():
                self.is_unused[neighbour] = False
                yield neighbour
            batch_size *= _RANKING_BATCH_SIZE


def packing_order(
    index: ShardIndex, token_counts: list[int], packing: PackingConfig
) -> list[int]:
    """Return the order in which documents of the given lengths fill successive sequences."""
    order, filled_tokens = [], 0
    while len(order) < len(token_counts):
        if filled_tokens == 0:
            order.append(int(index.is_unused.argmax()))
            index.is_unused[order[-1]] = False
            filled_tokens = token_counts[order[-1]]
        else:
            for neighbour in index.neighbours(order[-1]):
                order.append(neighbour)
                filled_tokens += token_counts[neighbour]
                if filled_tokens >= packing.sequence_tokens:
                    break
        filled_tokens %= packing.sequence_tokens
    return order


def _split_into_sequences(
    doc_ids: pa.Array, ids: Ragged, first_id: int, packing: PackingConfig
) -> pa.RecordBatch:
    """Concatenate the documents, each followed by ``end_id``, and split them into sequences."""
    stream = np.insert(
        ids.values.astype(PACKED_ID_DTYPE), ids.offsets[1:], packing.end_id
    )
    doc_offsets = lengths_to_offsets(ids.lengths + 1)
    sequence_offsets = np.append(
        np.arange(0, len(stream), packing.sequence_tokens), len(stream)
    )
    piece_offsets = np.union1d(doc_offsets, sequence_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    fields = [
        doc_ids.take(doc_indices),
        starts - doc_offsets[doc_indices],
        np.diff(piece_offsets),
        np.diff(doc_offsets)[doc_indices],
        starts % packing.sequence_tokens,
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequence_offsets) - 1),
            "ids": Ragged(stream, sequence_offsets).to_binary().cast(pa.binary()),
            "pieces": Ragged(
                pieces, np.searchsorted(piece_offsets, sequence_offsets)
            ).to_lists(),
        }
    )


def _split_oversized_shard(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one batch, or as several if duplicate rows have made it far too large."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "ids", max_bytes):
        buffer.append(batch)
        buffered_bytes += batch["ids"].nbytes
        if buffered_bytes >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenise(
    documents: DataFrame, tokenizer: SubwordTokenizer, lexicon: _Lexicon
) -> DataFrame:
    """Compute each document's ``ids``, token and word counts, and ``route``/``fork`` MinHashes."""
    broadcast = broadcast_with_library(documents.sparkSession, (tokenizer, lexicon))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer, worker_lexicon = broadcast.value
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = worker_tokenizer.encode(batch["text"])
            terms = worker_lexicon.terms(ids)
            rehashed = terms.holding(mix64(terms.values))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids.to_binary().cast(pa.binary()),
                    "tokens": ids.lengths + 1,
                    "words": terms.lengths,
                    "route": (
                        mix64(terms.reduce(np.minimum)) % _ROUTING_BUCKETS
                    ).astype(np.int32),
                    "fork": (
                        mix64(rehashed.reduce(np.minimum)) % _ROUTING_BUCKETS
                    ).astype(np.int32),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenise,
        "doc_id bigint, ids binary, tokens bigint, words bigint, route int, fork int",
    )


def _holders(documents: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Return the document frequency of each term bucket."""
    broadcast = broadcast_with_library(documents.sparkSession, lexicon)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_TERM_BUCKETS, np.int64)
        for batch in slice_batches(batches, "ids", _ID_SLICE_BYTES):
            terms = broadcast.value.terms(
                Ragged.from_binary(batch["ids"], STORED_ID_DTYPE)
            )
            _, buckets, _ = count_pairs(terms.row_numbers, terms.values % _TERM_BUCKETS)
            doc_freqs += np.bincount(buckets, minlength=_TERM_BUCKETS)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = documents.select("ids").mapInArrow(
        count_doc_freqs, "bucket bigint, holders bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("holders")).toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), _TERM_BUCKETS)


def _join_bucket_stats(
    documents: DataFrame, bucket_tokens: np.ndarray, **stats: np.ndarray
) -> DataFrame:
    """Broadcast-join per-bucket statistics on ``lane``. Literals would bloat every task."""
    buckets = np.flatnonzero(bucket_tokens)
    table = pa.table(
        {"lane": buckets} | {name: values[buckets] for name, values in stats.items()}
    )
    return documents.join(
        F.broadcast(documents.sparkSession.createDataFrame(table)), "lane"
    )


def _split_buckets(
    documents: DataFrame, bucket_tokens: np.ndarray, key: Column
) -> tuple[DataFrame, np.ndarray]:
    """Split each ``lane`` bucket by key, in proportion to its size, and recount tokens per bucket.

    This adds at most ``_ROUTING_BUCKETS`` buckets.
    """
    split_counts = np.ceil(
        bucket_tokens / max(bucket_tokens.sum(), 1) * _ROUTING_BUCKETS
    ).astype(np.int64)
    documents = _join_bucket_stats(
        documents,
        bucket_tokens,
        first=lengths_to_offsets(split_counts),
        parts=split_counts,
    )
    sub_bucket = col("first") + pmod(key, col("parts"))
    documents = documents.withColumn("lane", sub_bucket).drop("first", "parts")
    buckets, token_counts = (
        documents.groupBy("lane").agg(F.sum("tokens")).toArrow().columns
    )
    return documents, np.bincount(
        buckets.to_numpy(), token_counts.to_numpy(), 1
    ).astype(np.int64)


def _assign_shards(
    documents: DataFrame, route_tokens: np.ndarray, packing: PackingConfig
) -> DataFrame:
    """Range-partition the buckets into evenly sized shards; a hot bucket spans several shards."""
    documents = documents.withColumnRenamed("route", "lane")
    bucket_tokens = route_tokens
    for key in (col("fork"), xxhash64("ids")):
        documents, bucket_tokens = _split_buckets(documents, bucket_tokens, key)
    offsets = lengths_to_offsets(bucket_tokens)
    num_shards = max(1, -(-int(offsets[-1]) // packing.shard_tokens))
    edges = offsets / max(offsets[-1], 1) * num_shards
    documents = _join_bucket_stats(
        documents, bucket_tokens, low=edges, width=np.diff(edges)
    )
    low, width = col("low"), col("width")
    uniform_sample = deterministic_uniform(["doc_id", "ids"], seed=0)
    relative_position = when(
        width > _MAX_UNSPLIT_BUCKET_FRACTION, uniform_sample
    ).otherwise(0.5)
    shard = floor(low + relative_position * width).cast("int")
    routed = documents.select(shard.alias("shard"), "doc_id", "ids")
    # Hash partitioning on so few keys would give some tasks several shards and others none.
    return routed.repartitionById(
        min(num_shards, shuffle_partition_count(documents.sparkSession)), "shard"
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into training sequences with ``sequence_id``, ``ids`` and ``pieces`` columns.

    ``ids`` holds unpadded little-endian 32-bit token ids. A piece is a contiguous span of one
    document: its ``doc_id``, ``start`` in that document, ``length``, the document's ``doc_tokens``,
    and its ``offset`` in the sequence. Every token of every document, including its end-of-text id,
    belongs to exactly one piece. Sequence ids are unique but not consecutive.

    A null or empty text yields only its end-of-text id, and a long one spans as many sequences as
    needed. Every row is packed, even duplicates and rows with a null ``doc_id``. Ties between
    neighbours are broken by ``doc_id``. Empty input gives no sequences. Other columns are ignored.
    """
    tokenizer = SubwordTokenizer(tokenizer_path)
    lexicon = _Lexicon(tokenizer)
    tokenised = checkpoint_rows(_tokenise(documents, tokenizer, lexicon))
    route_stats = (
        tokenised.groupBy("route")
        .agg(F.sum("tokens"), F.sum("words"), count("*"))
        .toArrow()
    )
    routes, token_counts, word_counts, doc_counts = (
        column.to_numpy() for column in route_stats.columns
    )
    idf = np.log(idf_ratio(_holders(tokenised, lexicon), doc_counts.sum())).astype(
        np.float32
    )
    mean_length = max(word_counts.sum(), 1) / max(doc_counts.sum(), 1)
    broadcast = broadcast_with_library(documents.sparkSession, (lexicon, idf))
    max_bytes = 2 * packing.shard_tokens * np.dtype(STORED_ID_DTYPE).itemsize

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (worker_lexicon, worker_idf), num_sequences = broadcast.value, 0
        for batch in _split_oversized_shard(batches, max_bytes):
            ids = Ragged.from_binary(batch["ids"], STORED_ID_DTYPE)
            index = ShardIndex(worker_lexicon.terms(ids), worker_idf, mean_length)
            order = np.array(packing_order(index, (ids.lengths + 1).tolist(), packing))
            del index
            first_id = batch["shard"][0].as_py() * _SEQUENCES_PER_SHARD + num_sequences
            sequences = _split_into_sequences(
                batch["doc_id"].take(order), ids.take(order), first_id, packing
            )
            num_sequences += len(sequences)
            yield sequences

    route_tokens = np.bincount(routes, token_counts, _ROUTING_BUCKETS).astype(np.int64)
    shards = _assign_shards(tokenised, route_tokens, packing)
    # Sort deterministically so that a retried task produces the same sequences.
    sorted_shards = shards.sortWithinPartitions("shard", "doc_id", "ids")
    return sorted_shards.groupBy("shard").applyInArrow(pack_shard, _SEQUENCES_SCHEMA)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode to one row per piece, with its ``sequence_id``, own ``ids`` and ``ids_crc32``."""
    bytes_per_id = PACKED_ID_DTYPE.itemsize
    ids = substr(
        col("ids"), col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        *("doc_id", "start", "length", crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", ids.alias("ids")),
    )
