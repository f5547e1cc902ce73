"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. Each pass proposes moving a document to the shard with
the largest share of its edge weight, and capacity quotas limit how many moves are approved (Ugander
and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013). Documents
without links skip propagation and fill the remaining capacity at the end.

Only ids and sizes are shuffled, and the driver collects only totals per shard pair. The edges of
high-degree nodes are salted to avoid skew. Every pass ends in a checkpoint.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clicksieve.functions.constants import typed_literal
from clicksieve.llm.expressions import content_hash
from clicksieve.operators.ordered import add_edge_rank, add_running_totals
from clicksieve.session import shuffle_partition_count
from clicksieve.sources.workspace import checkpoint_rows

# Storage overhead per document in bytes, on top of its text.
RECORD_OVERHEAD = 8

MAX_SHARDS = 1024

# Moves are approved in batches. This caps the number of batches across all shard pairs.
MAX_MOVE_BATCHES = MAX_SHARDS**2

_EDGES_PER_SALT = 32
_GAIN_BUCKETS = 8
_BATCHES_PER_GAIN_BUCKET = 16
_RANGE_BITS = 12


class _MoveBatch(NamedTuple):
    """Proposed moves from one shard to another; a lower rank means a higher gain per document."""

    rank: int
    shard: int
    target: int
    size: int


def stored_size(text: Column) -> Column:
    """Return a document's stored size in bytes; a null text counts only the record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest ``doc_id`` with the same text, ignoring null texts."""
    texts = documents.dropna(subset=["doc_id", "text"])
    hashes = checkpoint_rows(
        texts.select("doc_id", content_hash(col("text")).alias("address"))
    )
    groups = hashes.groupBy("address").agg(
        F.min("doc_id").alias("neighbour"), count("*").alias("copies")
    )
    canonical_ids = groups.where(col("copies") > 1).drop("copies")
    links = hashes.join(checkpoint_rows(canonical_ids), "address").select(
        "doc_id", "neighbour"
    )
    return links.where(col("doc_id") != col("neighbour"))


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    weight = col("weight") if "weight" in links.columns else lit(1)
    links = links.select("doc_id", "neighbour", weight.cast("long").alias("weight"))
    links = links.where((col("doc_id") != col("neighbour")) & (col("weight") > 0))
    reverse_edge = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    return links.select(
        inline(array(struct("doc_id", "neighbour"), reverse_edge)), "weight"
    )


def _salt_graph(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return linked nodes with their salt count (``cells``), and edges with a salt per endpoint.

    The inputs of the two endpoint joins are checkpointed so that AQE can split skewed partitions.
    """
    edges = checkpoint_rows(_symmetrise_edges(links))
    num_salts = least(
        ceil(count("*") / _EDGES_PER_SALT),
        lit(shuffle_partition_count(nodes.sparkSession)),
    )
    linked = checkpoint_rows(
        nodes.join(edges.groupBy("doc_id").agg(num_salts.alias("cells")), "doc_id")
    )
    salt = pmod(xxhash64("doc_id", "neighbour"), col("cells"))
    for endpoint in ("doc_id", "neighbour"):
        edges = edges.join(
            linked.select(col("doc_id").alias(endpoint), "cells"), endpoint
        )
        edges = edges.withColumn(f"{endpoint}_cell", salt).drop("cells")
    return linked, checkpoint_rows(edges)


def _join_node_values(
    endpoint: str, edges: DataFrame, nodes: DataFrame, *values: Column | str
) -> DataFrame:
    """Join node values to one endpoint of each edge, replicating each node across its salts."""
    salt = explode(sequence(lit(0), col("cells") - 1)).alias(f"{endpoint}_cell")
    return edges.join(
        nodes.select(col("doc_id").alias(endpoint), salt, *values),
        [endpoint, f"{endpoint}_cell"],
    )


def _add_shuffled_running_totals(
    nodes: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add running totals of ``value_col`` in a deterministic pseudorandom order."""
    id_hash = xxhash64("doc_id")
    ordered = nodes.withColumn("order", struct(id_hash, "doc_id"))
    return add_running_totals(
        ordered, keys, "order", shiftright(id_hash, 64 - _RANGE_BITS), [value_col]
    )


def _distribute_nodes(nodes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign nodes so that shard bytes are proportional to ``weights``, to within one node."""
    boundaries = [cumulative / sum(weights) for cumulative in accumulate(weights[:-1])]
    midpoint = try_divide(col("size_before") + col("size") / 2, col("size_total"))
    with_midpoints = _add_shuffled_running_totals(nodes, [], "size").withColumn(
        "middle", midpoint
    )
    ranked = add_edge_rank(
        with_midpoints,
        "middle",
        typed_literal(boundaries, "array<double>"),
        len(boundaries),
    )
    return ranked.select(*nodes.columns, col("edge_rank").alias("shard"))


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``target`` and ``gain`` for each document with more edge weight in another shard."""
    shard_weights = _join_node_values(
        "neighbour", edges, assignments, col("shard").alias("target")
    )
    shard_weights = shard_weights.groupBy("doc_id", "target").agg(
        F.sum("weight").alias("pull")
    )
    local_weight = F.sum(when(col("target") == col("shard"), col("pull")).otherwise(0))
    best_target = max_by("target", struct("pull", xxhash64("doc_id", "target")))
    candidates = (
        shard_weights.join(assignments, "doc_id")
        .groupBy("doc_id", "shard", "size", "cells")
        .agg(best_target.alias("target"), (F.max("pull") - local_weight).alias("gain"))
    )
    return candidates.where(col("gain") > 0)


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, priority: Column
) -> DataFrame:
    """Drop the lower-priority move when a node targets the shard that its neighbour is leaving.

    Any subset of the remaining moves achieves at least its estimated gain, so the edge cut never
    grows.
    """
    move = struct("shard", "target", priority.alias("priority"))
    pairs = _join_node_values("doc_id", edges, proposals, move.alias("own"))
    pairs = _join_node_values("neighbour", pairs, proposals, move.alias("other"))
    own, other = col("own"), col("other")
    is_conflict = (own["target"] == other["shard"]) | (own["shard"] == other["target"])
    deferred = pairs.where(is_conflict & (own["priority"] < other["priority"]))
    return proposals.join(deferred.select("doc_id").distinct(), "doc_id", "left_anti")


def _move_batch_rank(num_shards: int, iteration: int) -> Column:
    gain_bucket = _GAIN_BUCKETS - 1 - least(floor(log2("gain")), lit(_GAIN_BUCKETS - 1))
    hash_bucket = pmod(
        xxhash64("doc_id", lit(iteration)), lit(_BATCHES_PER_GAIN_BUCKET)
    )
    scale = min(
        1.0,
        MAX_MOVE_BATCHES // num_shards**2 / (_GAIN_BUCKETS * _BATCHES_PER_GAIN_BUCKET),
    )
    return floor((gain_bucket * _BATCHES_PER_GAIN_BUCKET + hash_bucket) * scale).cast(
        "int"
    )


def _loads_after_moves(
    batches: Sequence[_MoveBatch], loads: Sequence[int]
) -> list[int]:
    loads = list(loads)
    for batch in batches:
        loads[batch.shard] -= batch.size
        loads[batch.target] += batch.size
    return loads


def _approve_moves(
    batches: Sequence[_MoveBatch],
    loads: Sequence[int],
    min_load: float,
    max_load: float,
) -> list[_MoveBatch]:
    """Approve all batches, then revoke the lowest-gain ones until no shard moves out of bounds.

    Starting with every batch approved lets full shards swap documents.
    """
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for batch in sorted(batches):
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)
    approved = set(batches)
    planned_loads = _loads_after_moves(batches, loads)
    unchecked = list(range(len(loads)))
    while unchecked:
        shard = unchecked[-1]
        if planned_loads[shard] > max(max_load, loads[shard]):
            batch = incoming[shard].pop()
        elif planned_loads[shard] < min(min_load, loads[shard]):
            batch = outgoing[shard].pop()
        else:
            unchecked.pop()
            continue
        if batch in approved:
            approved.remove(batch)
            planned_loads[batch.shard] += batch.size
            planned_loads[batch.target] -= batch.size
            unchecked += [batch.shard, batch.target]
    return sorted(approved)


def _apply_moves(
    assignments: DataFrame,
    moves: DataFrame,
    approved: Sequence[_MoveBatch],
    num_shards: int,
) -> DataFrame:
    """Apply the approved batches, which are those up to a cutoff rank for each shard pair."""
    max_ranks = [[-1] * num_shards for _ in range(num_shards)]
    for batch in approved:
        max_ranks[batch.shard][batch.target] = batch.rank
    rank_cutoff = typed_literal(max_ranks, "array<array<int>>")[col("shard")][
        col("target")
    ]
    approved_moves = moves.where(col("rank") <= rank_cutoff).select("doc_id", "target")
    updated = assignments.join(approved_moves, "doc_id", "left").withColumn(
        "shard", coalesce("target", "shard")
    )
    return updated.drop("target")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    target_load: float,
    slack: float,
    most_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Move linked nodes until convergence or ``most_passes``; return them and bytes per shard."""
    totals = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    loads = [totals.get(shard, 0) for shard in range(num_shards)]
    mean_load = sum(loads) / num_shards
    # If there are enough unlinked documents to balance the shards, no slack is needed.
    has_headroom = mean_load + slack * target_load <= target_load
    min_load, max_load = (
        (0, target_load)
        if has_headroom
        else (mean_load - slack * target_load, mean_load + slack * target_load)
    )
    saturated_shards: set[int] = set()
    for iteration in range(most_passes):
        proposals = checkpoint_rows(_propose_moves(assignments, edges))
        if proposals.isEmpty():
            break
        has_capacity = ~col("target").isin(sorted(saturated_shards))
        priority = struct(
            has_capacity, "gain", xxhash64("doc_id", lit(iteration)), "doc_id"
        )
        moves = _drop_conflicting_moves(proposals, edges, priority).withColumn(
            "rank", _move_batch_rank(num_shards, iteration)
        )
        moves = checkpoint_rows(moves)
        batch_sizes = moves.groupBy("rank", "shard", "target").agg(F.sum("size"))
        batches = [_MoveBatch(*row) for row in batch_sizes.collect()]
        approved = _approve_moves(batches, loads, min_load, max_load)
        rejected_targets = {batch.target for batch in set(batches) - set(approved)}
        if not approved and rejected_targets <= saturated_shards:
            break
        saturated_shards |= rejected_targets
        assignments = checkpoint_rows(
            _apply_moves(assignments, moves, approved, num_shards)
        )
        loads = _loads_after_moves(approved, loads)
    return assignments, loads


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.03,
    most_passes: int = 30,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based index within the shard.

    ``documents`` has ``doc_id`` and ``size``; see ``stored_size``. ``links`` has ``doc_id``,
    ``neighbour`` and an optional integer ``weight``. Links are undirected and the weights of
    duplicates are summed. Self-links and links to null or unknown ids are ignored.

    Shards are equal in bytes to within one document. If unlinked documents make up less than
    ``slack`` of the bytes, sizes may deviate by that additional fraction. A group larger than a
    shard is split. Ties are broken by id hashes, so the result is deterministic.

    Rows that share a ``doc_id``, including null, get the same shard and consecutive slots. A null
    size counts as 0. Empty input gives empty output. Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(
            f"shards must lie between 1 and {MAX_SHARDS}, not {num_shards}"
        )
    size = coalesce(F.sum("size"), lit(0)).alias("size")
    nodes = checkpoint_rows(
        documents.groupBy("doc_id").agg(size, count("*").alias("rows"))
    )
    target_load = (nodes.agg(F.sum("size")).first()[0] or 0) / num_shards

    linked, edges = _salt_graph(nodes, links)
    assignments = checkpoint_rows(_distribute_nodes(linked, [1] * num_shards))
    assignments, loads = _propagate_labels(
        assignments, edges, num_shards, target_load, slack, most_passes
    )
    free_capacity = [max(target_load - load, 0) for load in loads]
    unlinked = checkpoint_rows(nodes.join(linked, "doc_id", "left_anti"))
    unlinked_assignments = _distribute_nodes(
        unlinked, free_capacity if any(free_capacity) else [1] * num_shards
    )
    assignments = checkpoint_rows(
        assignments.drop("cells").unionByName(unlinked_assignments)
    )

    # A struct makes the join key null-safe. It reuses the name "slot", which is overwritten anyway.
    join_key = struct("doc_id")
    offsets = _add_shuffled_running_totals(assignments, ["shard"], "rows")
    offsets = offsets.select(
        join_key.alias("slot"), struct("shard", "rows_before").alias("shard")
    )
    joined = documents.drop("shard").withColumn("slot", join_key).join(offsets, "slot")
    duplicate_index = row_number().over(Window.partitionBy("slot").orderBy("size")) - 1
    slot = col("shard.rows_before") + duplicate_index
    return joined.withColumns({"shard": col("shard.shard"), "slot": slot})
