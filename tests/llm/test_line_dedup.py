"""Tests for line deduplication: shift-resistant chunk boundaries and exact duplicate removal."""

import re

import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm.expressions import text_or_empty
from clicksieve.llm.line_dedup import (
    ChunkingConfig,
    line_chunks,
    remove_repeated_chunks,
)
from clicksieve.llm.queries import deduplicated_lines
from tests.checks import physical_plan, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    read_column_by_key,
    words_in,
)


def collect_chunks(
    spark, texts: dict, chunking: ChunkingConfig = ChunkingConfig()
) -> dict:
    chunks_df = make_documents(spark, texts.items()).select(
        "doc_id", line_chunks(text_or_empty(), chunking)
    )
    return {
        doc_id: sorted(chunk[:2] for chunk in chunks)
        for doc_id, chunks in chunks_df.collect()
    }


def shortest_passages(lines: list[str]) -> set[tuple[int, int]]:
    word_counts = [len(words_in(line)) for line in lines]
    passages = set()
    for anchor in (i for i, count in enumerate(word_counts) if count):
        for scan_range in (range(anchor, len(lines)), range(anchor, -1, -1)):
            total_words = 0
            for i in scan_range:
                if (total_words := total_words + word_counts[i]) > 50:
                    passages.add((min(anchor, i), abs(i - anchor) + 1))
                    break
    return passages


def reference_line_dedup(spark, texts: dict) -> dict:
    first_occurrence_ends, deduped = {}, {}
    for doc_id, chunks in sorted(collect_chunks(spark, texts).items()):
        lines, removed_indices = texts[doc_id].split("\n"), set()
        for start, count in sorted({*chunks, *shortest_passages(lines)}):
            content = tuple(lines[start : start + count])
            if first_occurrence_ends.setdefault(content, (doc_id, start + count)) <= (
                doc_id,
                start,
            ):
                removed_indices.update(range(start, start + count))
        deduped[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduped


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window_lines=3, horizon=2)]
)
def test_chunks_cover_text_with_shift_resistant_boundaries(spark, chunking):
    generator = TextGenerator()
    block = generator.lines(120)
    texts = {shift: "\n".join(generator.lines(shift) + block) for shift in range(5)}
    inner_boundaries = set()
    for shift, chunks in collect_chunks(spark, texts, chunking).items():
        ends = [start + num_lines for start, num_lines in chunks]
        assert [start for start, _ in chunks] + [120 + shift] == [0, *ends]
        assert min(num_lines for _, num_lines in chunks) > chunking.horizon
        inner_boundaries.add(tuple(end - shift for end in ends if end - shift > 5))
    assert len(inner_boundaries) == 1 and len(inner_boundaries.pop()) > 15


def test_removes_duplicate_block_from_later_documents_at_any_offset(spark):
    generator = TextGenerator()
    block = generator.lines(60)
    unique_lines = [(generator.lines(shift), generator.lines(3)) for shift in range(6)]
    texts = ["\n".join(before + block + after) for before, after in unique_lines]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    )
    assert rows[0].text == texts[0]
    for doc_id, (before, after) in list(enumerate(unique_lines))[1:]:
        remaining_lines = rows[doc_id].text.split("\n")
        assert [line for line in remaining_lines if line not in block] == before + after
        assert rows[doc_id].removed_lines == 63 + doc_id - len(remaining_lines) >= 48


def test_removes_single_duplicate_line_only_above_word_threshold(spark):
    generator = TextGenerator()
    short_line = generator.sentence(50)
    passage = generator.sentence(51)
    unique_lines = [generator.lines(3) for _ in range(2)]
    texts = [
        "\n".join([first, short_line, second, passage, third])
        for first, second, third in unique_lines
    ]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    )
    assert [rows[0].text, rows[1].text] == [
        texts[0],
        texts[1].replace(f"{passage}\n", ""),
    ]


def test_removes_entire_multiline_passage_regardless_of_surrounding_lines(spark):
    generator = TextGenerator()
    texts = []
    expected = []
    uniform_counts = [[50 // num_lines + 1] * num_lines for num_lines in range(2, 7)]
    for word_counts in [
        *uniform_counts,
        [45, 10, 3],
        [3, 10, 45],
        [2, 60, 2],
        [30, 0, 21],
        [1] * 51,
    ]:
        passage = [" ".join(generator.words(count)) for count in word_counts]
        for copy_index in range(6):
            before = generator.lines(copy_index)
            after = generator.lines(5 - copy_index)
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == expected


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    line_a, line_b = TextGenerator().lines(2)
    texts = ["\n".join(lines) for lines in ([line_a] * 7, [line_a] * 8, [line_b] * 30)]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    )
    assert [rows[doc_id].text for doc_id in range(3)] == [
        texts[0],
        "",
        "\n".join([line_b] * 5),
    ]


def test_corpus_matches_reference_and_shuffles_text_once(spark, medium_dir):
    result_df = deduplicated_lines(spark, medium_dir)
    texts = read_column_by_key(medium_dir)
    deduped = {doc_id: row.text for doc_id, row in collect_by_id(result_df).items()}
    assert deduped == reference_line_dedup(spark, texts) != texts
    distinct_lines = [
        set("\n".join(corpus.values()).split("\n")) - {""}
        for corpus in (deduped, texts)
    ]
    assert distinct_lines[0] == distinct_lines[1]
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"partial_min\(text", final_plan)) == 1


def test_matches_reference_with_fingerprint_collisions_and_skew(spark):
    generator = TextGenerator()
    texts = ["\n".join(generator.lines(6)) for _ in range(60)]
    texts = dict(
        enumerate([*texts, *texts[:1] * 200, "\n".join(generator.lines(10_000) * 2)])
    )
    result_df = remove_repeated_chunks(
        make_documents(spark, texts.items()), ChunkingConfig(fingerprint_bits=1)
    )
    deduped = {doc_id: row.text for doc_id, row in collect_by_id(result_df).items()}
    assert deduped == reference_line_dedup(spark, texts)


def test_distinct_texts_with_same_id_keep_their_unique_lines(spark):
    generator = TextGenerator()
    passage = generator.sentence(60)
    unique_lines = generator.lines(2)
    texts = [*(f"{line}\n{passage}" for line in unique_lines), "", None]
    docs_df = make_documents(spark, [(7, text) for text in texts]).withColumn(
        "version", col("text")
    )
    deduped = {
        row.version: row.text for row in remove_repeated_chunks(docs_df).collect()
    }
    assert (deduped.pop(""), deduped.pop(None)) == ("", None)
    assert all(before.startswith(after) for before, after in deduped.items())
    assert sorted("\n".join(deduped.values()).split("\n")) == sorted(
        [*unique_lines, passage]
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    block = "first line\nsecond line"
    unchanged_rows = [
        (1, block),
        (1, block),
        *enumerate(EDGE_CASE_TEXTS * 2, 3),
        (None, block),
    ]
    docs_df = make_documents(spark, [*unchanged_rows, (2, block)])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["chunks", "removed_lines"], lit("mine"))
    )
    deduped_df = remove_repeated_chunks(docs_df)
    result = collect_sorted(
        deduped_df.select("doc_id", "text", "removed_lines", "chunks")
    )
    assert result.pop(2) == (2, "", 2, "mine")
    assert result == [(*row, 0, "mine") for row in unchanged_rows]
    assert remove_repeated_chunks(make_documents(spark, [])).count() == 0
