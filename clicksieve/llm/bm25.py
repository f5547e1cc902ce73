"""BM25 weights and an inverted index for score-threshold retrieval with block-max WAND.

See Robertson and Zaragoza, "The probabilistic relevance framework: BM25 and beyond" (2009), and
Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column

from clicksieve.llm.batches import Ragged, concat_ranges, run_offsets

Numbers = TypeVar("Numbers", np.ndarray, Column)

# Standard values for the BM25 parameters k1 and b.
SATURATION, LENGTH_EFFECT = 1.2, 0.75

BLOCK_POSTINGS = 16

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_TOLERANCE = 1e-6


def idf_ratio(doc_freq: Numbers, num_docs: int) -> Numbers:
    """Return the ratio whose logarithm is a term's inverse document frequency; always above 1."""
    return (num_docs + 1) / (doc_freq + 0.5)


def saturated_tf(term_freq: Numbers, relative_length: Numbers) -> Numbers:
    """Apply BM25 saturation and document length normalisation to a term frequency."""
    length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
    return term_freq * (SATURATION + 1) / (term_freq + length_norm)


def count_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs = np.sort(rows.astype(np.int64) << 32 | values)
    offsets = run_offsets(pairs)
    unique_pairs = pairs[offsets[:-1]]
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, np.diff(offsets)


class Hits(NamedTuple):
    """Query-document pairs that meet the threshold, and the total number of pairs scored."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray
    scored: int


class BlockMaxIndex:
    """An inverted index that stores the maximum weight of each posting list and each block.

    Postings are given as parallel arrays of 64-bit terms, 0-based doc IDs and positive weights.
    """

    def __init__(self, terms: np.ndarray, doc_ids: np.ndarray, weights: np.ndarray):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(vocabulary)
        # End each posting list with a sentinel above all doc IDs to mark exhausted cursors.
        self._beyond = int(doc_ids.max(initial=-1)) + 1
        term_ids = np.append(term_ids, np.arange(len(vocabulary)))
        keys = term_ids << 32 | np.append(
            doc_ids, np.full(len(vocabulary), self._beyond)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = keys[order] & 0xFFFFFFFF
        self._weights = np.append(weights, np.zeros(len(vocabulary)))[order]
        postings = Ragged(self._weights, run_offsets(term_ids[order]))
        self._list_starts = postings.offsets[:-1]
        self._list_max = postings.reduce(np.maximum)
        block_starts = np.flatnonzero(
            concat_ranges(0, postings.lengths) % BLOCK_POSTINGS == 0
        )
        blocks = Ragged(self._weights, np.append(block_starts, len(keys)))
        self._block_max = blocks.reduce(np.maximum)
        self._block_ends = self._keys[blocks.offsets[1:] - 1]

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's ID, or -1 if the term is not in the index."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Find all documents whose weights for a query's distinct terms sum to at least the threshold.

        ``query_ids`` and ``term_ids`` are parallel arrays. The search is vectorised across queries,
        so each loop iteration runs one step of block-max WAND for every query.
        """
        query, term, _ = count_pairs(query_ids, term_ids)
        doc = self._entries[self._list_starts[term]]
        min_bound = threshold - _TOLERANCE
        results = [(query[:0], doc[:0], np.zeros(0))]
        num_scored = 0
        while (active := np.flatnonzero(doc < self._beyond)).size:
            order = active[np.argsort(query[active] << 32 | doc[active])]
            query = query[order]
            term = term[order]
            doc = doc[order]
            cursors = Ragged(doc, run_offsets(query))
            query_idx = cursors.row_numbers

            # The pivot is the first document whose cumulative upper bound reaches the threshold.
            prefix_sums = np.cumsum(self._list_max[term])
            upper_bound = (
                prefix_sums - np.append(0, prefix_sums)[cursors.offsets[query_idx]]
            )
            pivots = np.where(upper_bound >= min_bound, doc, self._beyond)
            pivots = cursors.holding(pivots).reduce(np.minimum)
            is_leading = doc <= pivots[query_idx]
            next_docs = cursors.holding(np.where(is_leading, self._beyond, doc)).reduce(
                np.minimum
            )
            doc[pivots[query_idx] == self._beyond] = self._beyond
            leading = np.flatnonzero(is_leading & (doc < self._beyond))
            query_idx = query_idx[leading]
            term_bits = term[leading] << 32

            # The block maxima at the pivot give a tighter upper bound without reading any postings.
            blocks = np.searchsorted(self._block_ends, term_bits | pivots[query_idx])
            is_candidate = (
                np.bincount(query_idx, self._block_max[blocks], len(cursors))
                >= min_bound
            )
            np.minimum.at(
                next_docs, query_idx, (self._block_ends[blocks] & 0xFFFFFFFF) + 1
            )

            should_score = is_candidate[query_idx]
            lookup_keys = term_bits[should_score] | pivots[query_idx[should_score]]
            postings = np.searchsorted(self._keys, lookup_keys)
            weights = self._weights[postings] * (self._keys[postings] == lookup_keys)
            scores = np.bincount(query_idx[should_score], weights, len(cursors))
            hits = np.flatnonzero(is_candidate & (scores >= threshold))
            results.append((query[cursors.offsets[hits]], pivots[hits], scores[hits]))
            num_scored += int(is_candidate.sum())

            targets = np.where(is_candidate, pivots + 1, next_docs)
            doc[leading] = self._entries[
                np.searchsorted(self._keys, term_bits | targets[query_idx])
            ]
        return Hits(*map(np.concatenate, zip(*results)), num_scored)
