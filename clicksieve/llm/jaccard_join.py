"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Identical texts are deduplicated, so many exact copies cost no more than a single document.
2. Each text's MinHash signature is split into bands, and the band hashes are shuffled. Texts that
   share a bucket are candidates.
3. A text is shuffled once to each of its *anchors*, the smallest ids in its buckets. Near-duplicates
   share many buckets but few anchors, so this avoids shuffling their texts once per band.
4. Each anchor's texts are verified on their full n-gram sets, in tiles of bounded size. A pair is
   counted only in the first band where it collides. Each tile returns link counts and a spanning
   forest, so the row count scales with the number of texts rather than the number of pairs.
5. A large group of near-duplicates would need quadratically many tiles, so its texts are first
   compared with the group's centre. Those close enough to it are provably linked to each other:
   they form a *clique*, whose link counts follow from its size and need no tiles.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.llm.batches import (
    MEBIBYTE,
    Ragged,
    hash_strings,
    hash_windows,
    map_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_words,
)
from clicksieve.llm.expressions import content_hash, text_or_empty
from clicksieve.llm.workers import ship_library
from clicksieve.operators.components import component_roots, local_component_roots
from clicksieve.sources.workspace import checkpoint_rows

# Per-text overhead in bytes for block sizing. This bounds a tile's pair count as well as its size.
_TEXT_WEIGHT = 2048

# A group's centre is the set of n-grams found in a majority of this many representative texts.
_CENTRE_TEXTS = 5

# Number of n-grams that a tile compares in one matrix multiplication.
_NGRAM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, target recall and resource limits for the join."""

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    """Probability of finding a pair at the threshold. It is higher for more similar pairs."""
    most_hashes: int = 192
    block_bytes: int = 2 * MEBIBYTE
    """Block size; a tile holds two blocks. Bounds task memory without affecting results."""

    @cached_property
    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) meeting the recall, maximising rows to reduce false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows_per_band in range(self.most_hashes, 0, -1):
            for num_bands in range(1, self.most_hashes // rows_per_band + 1):
                if (1 - self.threshold**rows_per_band) ** num_bands <= 1 - self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _pad_short_texts(words: Ragged, width: int) -> Ragged:
    """Zero-pad short texts so that they produce one n-gram. Empty texts stay empty."""
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    offsets = lengths_to_offsets(lengths)
    values = np.zeros(offsets[-1], words.values.dtype)
    values[concat_ranges(offsets[:-1], words.lengths)] = words.values
    return Ragged(values, offsets)


def band_hashes(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return one hash per LSH band for each text, or an empty list for a text without words."""
    num_bands, rows_per_band = similarity.banding
    words = split_words(pc.utf8_lower(texts))
    width = similarity.ngram_words
    ngrams = hash_windows(
        _pad_short_texts(words.holding(hash_strings(words.values)), width), width
    )
    has_ngrams = ngrams.lengths > 0
    values = ngrams.values.astype(np.uint32)
    starts = ngrams.offsets[:-1][has_ngrams]
    permutations = (
        mix64(np.arange(2 * num_bands * rows_per_band)).astype(np.uint32).reshape(-1, 2)
    )
    signatures = np.empty((num_bands * rows_per_band, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for min_hashes, (factor, shift) in zip(signatures, permutations):
        np.multiply(values, factor | np.uint32(1), out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, starts, out=min_hashes)
    hashes = mix64(np.arange(num_bands))[:, None]
    for row in signatures.reshape(rows_per_band, num_bands, len(starts)):
        hashes = mix64(hashes ^ row)
    return Ragged(
        hashes.T.ravel().view(np.int64), lengths_to_offsets(has_ngrams * num_bands)
    ).to_lists()


def _ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (n-gram id, text index) pairs sorted by n-gram. Ids are exact, not hashes."""
    words = split_words(pc.utf8_lower(texts))
    words = _pad_short_texts(
        words.holding(words.values.dictionary_encode().indices.to_numpy() + 1), width
    )
    ngram_counts = words.lengths - width + 1
    windows = words.values[
        concat_ranges(words.offsets[:-1], ngram_counts)[:, None] + np.arange(width)
    ]
    ngram_bytes = Ragged(
        windows.ravel(), np.arange(len(windows) + 1) * width
    ).to_binary()
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.sort(
        ngram_ids * len(texts) + np.repeat(np.arange(len(texts)), ngram_counts)
    )
    return np.divmod(pairs[run_offsets(pairs)[:-1]], len(texts))


def jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity matrix between the ``left`` and ``right`` texts."""
    ngram_ids, text_indices = _ngram_sets(texts, width)
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    postings = Ragged(text_indices, run_offsets(ngram_ids))
    shared_ngrams = np.flatnonzero(postings.lengths > 1)
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_ngrams), _NGRAM_BATCH_SIZE):
        batch = postings.take(shared_ngrams[start : start + _NGRAM_BATCH_SIZE])
        incidence = np.zeros((len(texts), len(batch)), np.float32)
        incidence[batch.values, batch.row_numbers] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked text's link count and component root (smallest id) within the tile."""
    doc_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    anchored_bands = tile["anchored_bands"].combine_chunks()
    is_anchored = np.zeros(bands.shape, bool)
    is_anchored[anchored_bands.value_parent_indices(), anchored_bands.flatten()] = True

    band_matches = bands[left, None] == bands[right]
    is_link = (
        band_matches.any(axis=2)
        & is_anchored[left[:, None], band_matches.argmax(axis=2)]
    )
    is_link &= (blocks[left, None] != blocks[right]) | (
        doc_ids[left, None] < doc_ids[right]
    )
    clique_ids = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_link &= (clique_ids[left, None] != clique_ids[right]) | (clique_ids[right] < 0)
    if is_link.any():
        texts = tile["text"].combine_chunks()
        is_link &= (
            jaccard(texts, left, right, similarity.ngram_words) >= similarity.threshold
        )

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_link @ copies[right]
    link_counts[right] += copies[left] @ is_link
    edges = np.nonzero(is_link)
    roots = doc_ids[
        local_component_roots(len(tile), np.stack([left[edges[0]], right[edges[1]]]))
    ]
    return pa.table({"doc_id": doc_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _filter_near_centre(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep the texts close enough to the centre that they are guaranteed to be pairwise linked.

    If two texts lack m and m' of the centre's c n-grams and add a and a', their similarity is at
    least (c - m - m') / (c + a + a'). That exceeds t if each has m + t * a below (1 - t) * c / 2.
    """
    ngram_ids, text_indices = _ngram_sets(
        block["text"].combine_chunks(), similarity.ngram_words
    )
    is_representative = block["votes"].to_numpy()
    in_centre = (
        2 * np.bincount(ngram_ids, is_representative[text_indices])
        > is_representative.sum()
    )
    num_shared = np.bincount(text_indices, in_centre[ngram_ids])
    num_missing = in_centre.sum() - num_shared
    num_extra = np.bincount(text_indices) - num_shared
    tolerance = (1 - similarity.threshold) * in_centre.sum() / 2
    is_close = num_missing + similarity.threshold * num_extra < tolerance
    return block.filter(is_close & ~is_representative).select(
        ["doc_id", "clique", "copies"]
    )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: band_hashes(chunk, similarity), texts, MEBIBYTE // 2
        )

    weight = octet_length("text").cast("long") + _TEXT_WEIGHT
    return documents.withColumns({"weight": weight, "bands": sketch("text")}).drop(
        "text"
    )


def _assign_anchors(texts: DataFrame) -> DataFrame:
    """Return one row per candidate text and anchor, with the bands that map to that anchor.

    Buckets are counted before the shuffle and checkpointed, so AQE can split the skewed ones.
    """
    band_entries = texts.select(
        "doc_id", "weight", posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("texts")
    )
    shared_buckets = checkpoint_rows(buckets.where(col("texts") > 1).drop("texts"))
    assignments = band_entries.join(shared_buckets, "bucket").groupBy(
        "anchor", "doc_id", "weight"
    )
    return assignments.agg(collect_list("band").alias("anchored_bands"))


def _block_count(weight: Column, similarity: SimilarityConfig) -> Column:
    return ceil(weight / similarity.block_bytes).cast("int")


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col)).cast("int")


def _explode_range(count: Column) -> Column:
    return explode(F.slice(sequence(lit(0), count), 1, count))


def _find_cliques(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``clique`` to each text near the centre of a group that spans multiple blocks."""

    def filter_block(block: pa.Table) -> pa.Table:
        return _filter_near_centre(block, similarity)

    num_blocks = _block_count(F.sum("weight"), similarity).alias("blocks")
    hot_anchors = checkpoint_rows(
        assignments.groupBy("anchor").agg(num_blocks).where(col("blocks") > 1)
    )
    if hot_anchors.isEmpty():
        return candidates.select(
            "doc_id", col("doc_id").alias("clique"), "copies"
        ).limit(0)
    hot_anchor_docs = assignments.join(hot_anchors, "anchor").groupBy("doc_id")
    hot_anchor_docs = hot_anchor_docs.agg(
        F.min("anchor").alias("clique"),
        min_by("blocks", "anchor").alias("blocks"),
        F.sum(size("anchored_bands")).alias("crowded_bands"),
    )
    members = hot_anchor_docs.join(candidates.drop("bands"), "doc_id")
    rank_window = Window.partitionBy("clique").orderBy(desc("crowded_bands"), "doc_id")
    ranked = members.withColumn("votes", row_number().over(rank_window))
    representatives = ranked.where(col("votes") <= _CENTRE_TEXTS).withColumn(
        "votes", lit(True)
    )
    representatives = representatives.withColumn("block", _explode_range(col("blocks")))
    block_members = members.withColumns(
        {"votes": lit(False), "block": _assign_block("blocks")}
    )
    groups = block_members.unionByName(representatives).groupBy("clique", "block")
    schema = "doc_id bigint, clique bigint, copies bigint"
    return checkpoint_rows(groups.applyInArrow(filter_block, schema))


def _clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return cliques.join(checkpoint_rows(totals), "clique").select(
        "doc_id", "root", link_count
    )


def _tile_links(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each anchor's texts into blocks and verify each block pair as its own group.

    In a multi-block group, the largest clique gets the last blocks, which are only compared with
    the preceding ``open`` blocks.
    """

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("doc_id"), similarity)

    clique_weights = assignments.groupBy("anchor", "clique").agg(
        F.sum("weight").alias("weight")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    closed_clique = when(F.sum("weight") > similarity.block_bytes, largest_clique)
    layouts = clique_weights.groupBy("anchor").agg(
        closed_clique["clique"].alias("closed_clique"),
        _block_count(zeroifnull(closed_clique["weight"]), similarity).alias("closed"),
        _block_count(
            F.sum("weight") - zeroifnull(closed_clique["weight"]), similarity
        ).alias("open"),
    )
    is_closed = col("clique") == col("closed_clique")
    num_open = col("open")
    block = when(is_closed, num_open + _assign_block("closed")).otherwise(
        _assign_block("open")
    )
    other_block = _explode_range(
        when(is_closed, num_open).otherwise(num_open + col("closed"))
    )
    assigned_texts = assignments.join(checkpoint_rows(layouts), "anchor").join(
        candidates, "doc_id"
    )
    tiles = assigned_texts.select(
        "*", block.alias("block"), other_block.alias("partner")
    ).select(
        *("anchor", "anchored_bands", "clique", "block", *candidates.columns),
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        verify, "doc_id bigint, root bigint, links bigint"
    )


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their lower-cased word n-gram sets meets
    the threshold. A text shorter than the n-gram size is treated as a single n-gram. ``n_links``
    counts the other documents linked to this one, including exact duplicates. ``class_id`` is the
    smallest ``doc_id`` in the document's connected component.

    A null text, or one without words, has no links and forms its own component. Rows that share a
    ``doc_id`` are treated as one document, using the text with the smallest SHA-256. Rows with a
    null ``doc_id`` are dropped. Long texts are not truncated; other columns are ignored.
    """
    ship_library(documents.sparkSession)
    docs_with_id = documents.where(col("doc_id").isNotNull())
    text_hash = content_hash(text_or_empty()).alias("address")
    docs_with_id = docs_with_id.select(col("doc_id").cast("long"), text_hash, "text")
    join_keys = ["doc_id", "address"]

    sketches = checkpoint_rows(_compute_sketches(docs_with_id, similarity))
    doc_hashes = checkpoint_rows(
        sketches.groupBy("doc_id").agg(F.min("address").alias("address"))
    )
    canonical_docs = doc_hashes.groupBy("address").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    unique_texts = checkpoint_rows(
        sketches.where(size("bands") > 0)
        .dropDuplicates(join_keys)
        .join(canonical_docs, join_keys)
    )

    assignments = checkpoint_rows(_assign_anchors(unique_texts))
    assigned_texts = unique_texts.join(
        assignments.select("doc_id"), "doc_id", "left_semi"
    )
    candidates = checkpoint_rows(
        assigned_texts.join(docs_with_id.dropDuplicates(join_keys), join_keys).drop(
            "address", "weight"
        )
    )
    cliques = _find_cliques(assignments, candidates, similarity)
    assignments = assignments.join(cliques.drop("copies"), "doc_id", "left")
    links = checkpoint_rows(
        _tile_links(assignments, candidates, similarity).union(_clique_links(cliques))
    )

    roots = component_roots(links.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = (
        unique_texts.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "address",
            coalesce("root", "doc_id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
    )
    return doc_hashes.join(
        checkpoint_rows(components.where(col("n_links") > 0)), "address", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component of near-duplicates.

    All columns are preserved, regardless of their names. Null and empty texts are kept, as are rows
    with a null ``doc_id``. Rows that share a ``doc_id`` are deduplicated to one.
    """
    components = jaccard_join(documents, similarity)
    duplicate_ids = components.where(col("doc_id") != col("class_id")).select("doc_id")
    canonical_row = min_by(struct("*"), content_hash(text_or_empty()))
    docs_with_id = (
        documents.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(canonical_row.alias("row"))
    )
    deduplicated = docs_with_id.join(duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(documents.where(col("doc_id").isNull()))
