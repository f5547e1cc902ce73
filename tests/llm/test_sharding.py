"""Tests that shards stay balanced while label propagation co-locates linked documents."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm.queries import balanced_shards
from clicksieve.llm.sharding import assign_shards, link_exact_duplicates, stored_size
from tests.checks import collect_sorted
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents,
    read_column_by_key,
    table,
)

NODES = "doc_id bigint, size bigint"
LINKS = "doc_id bigint, neighbour bigint"


def assert_shards_balanced(rows: list, num_shards: int, slack: float = 0.0) -> None:
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert sum(map(len, rows_by_shard)) == len(rows)
    for shard_rows in rows_by_shard:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - target_size)
            <= max_row_size + slack * target_size
        )


def test_balances_corpus_shards_and_colocates_duplicates(spark, medium_dir):
    rows = collect_by_id(balanced_shards(spark, medium_dir))
    texts = read_column_by_key(medium_dir)
    assert_shards_balanced(list(rows.values()), 24)
    shards_by_text = defaultdict(set)
    for doc_id, text in texts.items():
        row, content = rows[doc_id], text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shards_by_text[text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_swaps_documents_between_full_shards_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    links = [
        (node, node // 8 * 8 + rng.randrange(8))
        for node in range(800)
        for _ in range(3)
    ]
    nodes_df = table(
        spark, [(node, rng.randint(50, 150)) for node in range(800)], NODES
    )

    def compute_edge_cut(max_passes: int) -> int:
        rows = collect_by_id(
            assign_shards(
                nodes_df, table(spark, links, LINKS), 4, most_passes=max_passes
            )
        )
        assert_shards_balanced(list(rows.values()), 4, slack=0.03)
        return sum(rows[src].shard != rows[dst].shard for src, dst in links)

    assert compute_edge_cut(8) < 0.3 * compute_edge_cut(0)


def test_oversized_duplicate_group_fills_one_shard_and_overflows(spark):
    texts = ["A third of all rows hold this text."] * 300 + TextGenerator().lines(600)
    docs_df = make_documents(spark, enumerate(texts)).withColumn(
        "size", stored_size(col("text"))
    )
    assignments = assign_shards(docs_df, link_exact_duplicates(docs_df), 8).collect()
    assert_shards_balanced(assignments, 8)
    group_shards = [row.shard for row in assignments if row.doc_id < 300]
    assert 150 < max(map(group_shards.count, range(8))) < 300


def test_edge_case_row_assignments_are_independent_of_partitioning(spark):
    nodes = [
        (1, 10),
        (1, 10),
        (None, 10),
        (None, 10),
        (2, None),
        *((n, 10) for n in range(3, 40)),
    ]
    extra_columns = dict.fromkeys(["shard", "slot", "rows"], lit("mine"))
    nodes_df = table(spark, nodes, NODES).withColumns(extra_columns)
    links_df = table(spark, [(1, 3), (3, 1), (1, 1), (None, 2), (4, 999)], LINKS)
    columns = ["doc_id", "shard", "slot", "rows"]
    assignments = collect_sorted(assign_shards(nodes_df, links_df, 3).select(columns))
    assert assignments == collect_sorted(
        assign_shards(nodes_df.repartition(5), links_df, 3).select(columns)
    )
    assert len({row[1:3] for row in assignments}) == len(nodes)
    assert len({shard for doc_id, shard, *_ in assignments if doc_id in (1, 3)}) == 1


def test_handles_empty_input_and_rejects_zero_shards(spark):
    nodes_df = table(spark, [], NODES)
    links_df = table(spark, [], LINKS)
    assert assign_shards(nodes_df, links_df, 24).count() == 0
    with pytest.raises(ValueError, match="shards"):
        assign_shards(nodes_df, links_df, 0)
