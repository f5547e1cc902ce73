"""Corpus-wide deduplication of repeated blocks of lines.

A rolling hash runs over each document's line hashes, and a chunk ends at each local minimum of that
hash (Bjørner et al., "Content-dependent chunking for differential compression,
the local maximum approach", 2010). A boundary depends only on nearby lines, so a block is split
at the same points wherever it occurs.

The chunks at a block's edges also include surrounding lines, so the shortest passages that start
and end at each line are treated as chunks too. Together they cover all the words of any repeated
passage of whole lines, regardless of its context.

For most chunks, only fingerprints are shuffled. Chunks that share a fingerprint are compared
byte by byte, so a hash collision never removes any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    get,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clicksieve.llm.expressions import (
    WORD_PATTERN,
    add_fields,
    count_matches,
    let,
    text_or_empty,
)
from clicksieve.session import shuffle_partition_count

# The version is a content hash that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_COLUMNS = (*_DOCUMENT_KEY, "start", "lines")


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting documents into chunks of lines."""

    window_lines: int = 2
    """Window size of the rolling hash, in lines."""
    horizon: int = 1
    """Local-minimum radius. A chunk has more lines than this, ``2 * horizon + 1`` on average."""
    passage_words: int | None = 50
    """A run of one or more lines with more words than this is a passage."""
    fingerprint_bits: int = 64
    """Fingerprint width. Fewer bits mean more byte comparisons but do not change the result."""


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute a cyclic polynomial hash over the window of lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window(line_hash: Column, i: Column) -> Column:
        previous = (
            rotate_left(get(hashes, i - lag), lag) for lag in range(1, window_lines)
        )
        return reduce(
            Column.bitwiseXOR,
            (coalesce(value, lit(0)) for value in previous),
            line_hash,
        )

    return transform(hashes, hash_window)


def _chunk_starts(hashes: Column, horizon: int) -> Column:
    """Return 0 and the index of every line after a strict local minimum of the rolling hash."""

    def follows_minimum(start: Column) -> Column:
        offsets = [offset for offset in range(-horizon, horizon + 1) if offset]
        is_lower = (
            get(hashes, start - 1) < get(hashes, start - 1 + offset)
            for offset in offsets
        )
        return (start == 0) | reduce(
            Column.__and__, is_lower, start < size(hashes) - horizon
        )

    return F.filter(sequence(lit(0), size(hashes) - 1), follows_minimum)


def _slice_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["start"] + 1, chunk["lines"])


def _pack_span(start: Column, line_count: Column) -> Column:
    """Pack a span into one long, since ``array_union`` takes quadratic time on struct arrays."""
    return shiftleft(start.cast("long"), 32) + line_count


def _block_spans(lines: Column, chunking: ChunkingConfig) -> Column:
    """Return the spans of content-defined chunks with at least two non-blank lines."""

    def to_span(start: Column, end: Column) -> Column:
        non_blank = F.filter(
            F.slice(lines, start + 1, end - start),
            lambda line: line.rlike(WORD_PATTERN),
        )
        return when(size(non_blank) >= 2, _pack_span(start, end - start))

    def build_spans(starts: Column) -> Column:
        ends = F.slice(array_append(starts, size(lines)), 2, size(starts))
        return array_compact(zip_with(starts, ends, to_span))

    line_hashes = transform(lines, lambda line: xxhash64(line))
    rolling_hashes = let(
        line_hashes, lambda hashes: _rolling_hashes(hashes, chunking.window_lines)
    )
    return let(
        let(rolling_hashes, lambda hashes: _chunk_starts(hashes, chunking.horizon)),
        build_spans,
    )


def _passage_spans(lines: Column, passage_words: int) -> Column:
    """Return the shortest spans over ``passage_words`` that start or end at each non-blank line."""

    def repeat_index_per_word(line: Column, i: Column) -> Column:
        is_passage = line.rlike(rf"^\s*+(?:\S++\s++){{{passage_words}}}\S")
        count = when(is_passage, passage_words + 1).otherwise(
            count_matches(line, WORD_PATTERN)
        )
        return array_repeat(i, count.cast("int"))

    def build_spans(word_to_line: Column) -> Column:
        def span_from_word(last_line: Column, word_index: Column) -> Column:
            first_line = get(word_to_line, word_index)
            starts_line = ~first_line.eqNullSafe(get(word_to_line, word_index - 1))
            ends_line = ~last_line.eqNullSafe(
                get(word_to_line, word_index + (passage_words + 1))
            )
            return when(
                starts_line | ends_line,
                _pack_span(first_line, last_line - first_line + 1),
            )

        last_lines = F.slice(word_to_line, passage_words + 1, size(word_to_line))
        return array_compact(transform(last_lines, span_from_word))

    return let(flatten(transform(lines, repeat_index_per_word)), build_spans)


def _fingerprint_spans(
    lines: Column, spans: Column, chunking: ChunkingConfig
) -> Column:
    def to_chunk(span: Column) -> Column:
        start = shiftright(span, 32).cast("int")
        line_count = (span % 2**32).cast("int")
        unused_bits = 64 - chunking.fingerprint_bits
        fingerprint = shiftright(
            xxhash64(F.slice(lines, start + 1, line_count)), unused_bits
        )
        return struct(
            start.alias("start"),
            line_count.alias("lines"),
            fingerprint.alias("fingerprint"),
        )

    return transform(spans, to_chunk)


def line_chunks(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return a text's content-defined chunks: ``start`` (0-based), ``lines`` and ``fingerprint``.

    Only chunks with at least two non-blank lines are included.
    """

    def build_chunks(lines: Column) -> Column:
        return _fingerprint_spans(lines, _block_spans(lines, chunking), chunking)

    return let(split(text, "\n"), build_chunks)


def removable_chunks(
    text: Column, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the distinct union of ``line_chunks`` and the shortest passages, which may overlap."""
    if chunking.passage_words is None:
        return line_chunks(text, chunking)

    def build_chunks(lines: Column) -> Column:
        passages = _passage_spans(lines, chunking.passage_words)
        spans = array_union(_block_spans(lines, chunking), passages)
        return _fingerprint_spans(lines, spans, chunking)

    return let(split(text, "\n"), build_chunks)


def _flag_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the duplicate flags ``has_earlier`` and ``has_twin`` to each chunk.

    ``has_twin`` means another chunk shares the key; ``has_earlier`` means an earlier,
    non-overlapping one does.

    Rows are first compared within window partitions salted by document. Only each partition's first
    row, and the few that overlap it, are then compared across partitions. This avoids skew: no task
    receives all the copies of a frequent chunk.
    """
    salt = pmod(
        xxhash64(*_DOCUMENT_KEY), lit(shuffle_partition_count(df.sparkSession))
    ).cast("int")
    window = Window.partitionBy(*key_columns, "cell").orderBy(*_POSITION_COLUMNS)
    end = struct(*_DOCUMENT_KEY, (col("start") + col("lines")).alias("start"))
    first_end = first(end).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    has_earlier = col("has_earlier") | (struct(*_DOCUMENT_KEY, "start") >= first_end)
    adjacent_start = coalesce(F.lag("start").over(window), lead("start").over(window))
    flags = {
        "has_earlier": has_earlier,
        "has_twin": col("has_twin") | adjacent_start.isNotNull(),
    }
    df = df.withColumns({"cell": salt} | dict.fromkeys(flags, lit(False))).withColumns(
        flags
    )
    return df.withColumn("cell", when(col("has_earlier"), col("cell"))).withColumns(
        flags
    )


def _group_by_document(chunks: DataFrame) -> DataFrame:
    chunk_list = collect_list(struct("start", "lines", "fingerprint"))
    return chunks.groupBy(_DOCUMENT_KEY).agg(chunk_list.alias("chunks"))


def _find_duplicate_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the chunks that are exact duplicates of an earlier chunk in the corpus."""

    def extract_contents(lines: Column) -> Column:
        def add_content(chunk: Column) -> Column:
            return chunk.withField(
                "content", array_join(_slice_lines(lines, chunk), "\n")
            )

        return transform("chunks", add_content)

    chunks = texts.select(
        *_DOCUMENT_KEY, inline(removable_chunks(text_or_empty(), chunking))
    )
    candidates = _group_by_document(
        _flag_duplicates(chunks, ["fingerprint"]).where("has_twin")
    )
    contents = texts.join(candidates, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, inline(let(split(text_or_empty(), "\n"), extract_contents))
    )
    return _flag_duplicates(contents, ["fingerprint", "content"]).where("has_earlier")


def _remove_chunks(text: Column, chunks: Column) -> Column:
    """Return the text without the chunks' lines, plus counts of removed chunks and lines."""

    def get_line_indices(chunk: Column) -> Column:
        return sequence(chunk["start"], chunk["start"] + chunk["lines"] - 1)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    def size_or_zero(values: Column) -> Column:
        return coalesce(array_size(values), lit(0)).cast("long")

    removed_indices = array_distinct(flatten(transform(chunks, get_line_indices)))
    cleaned = when(chunks.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
    return struct(
        cleaned.alias("text"),
        size_or_zero(chunks).alias("removed_chunks"),
        size_or_zero(removed_indices).alias("removed_lines"),
    )


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``removed_chunks`` and ``removed_lines``.

    Every row is returned. A chunk's first occurrence, by ``doc_id`` and then by line, is kept, so
    no line disappears from the corpus. An occurrence that overlaps the first is not a duplicate.
    A short line repeated on its own is not a chunk and is kept. Overlapping chunks each count as
    removed, but their lines are counted once.

    Null and empty texts are unchanged, as are rows with a null ``doc_id``. Rows with the same id
    and text are a single document, not duplicates of each other. Different texts with the same id
    are treated as separate documents, ordered by hash. Long texts are not truncated.
    Other columns pass through, unless they share a name with an added column.
    """
    with_id = documents.where(col("doc_id").isNotNull())
    version = xxhash64("text")
    # The texts are shuffled only once, here. Both joins below reuse that shuffle.
    texts = with_id.groupBy("doc_id", version.alias("version")).agg(
        F.min("text").alias("text")
    )
    flagged = texts.join(
        _group_by_document(_find_duplicate_chunks(texts, chunking)),
        _DOCUMENT_KEY,
        "left",
    )
    cleaned = flagged.select(*_DOCUMENT_KEY, _remove_chunks(col("text"), col("chunks")))

    # The version and result struct temporarily reuse the names of columns that will be overwritten.
    rows = with_id.drop("removed_lines").withColumn("text", version)
    rows = rows.join(
        cleaned.toDF("doc_id", "text", "removed_lines"), ["doc_id", "text"]
    )
    zero_counts = dict.fromkeys(
        ["removed_chunks", "removed_lines"], lit(0).cast("long")
    )
    without_id = documents.where(col("doc_id").isNull()).withColumns(zero_counts)
    return without_id.unionByName(add_fields(rows, col("removed_lines")))
