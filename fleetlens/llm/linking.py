"""Cluster hash bucket members into near-duplicate classes without materializing candidate pairs.

A hashing scheme assigns each *node*, a distinct text or vector, to several buckets. Then:

1. :func:`find_candidate_groups` finds the connected components of each bucket using a cheap similarity check.
2. :func:`verify_links` compares the members of these groups exactly. Each node belongs to one block, so a pair is
   compared in only one task however many buckets it shares, and that task can count the link without emitting it.
3. :func:`assign_duplicate_classes` merges the tasks' spanning trees and joins the result back to all input rows.

A bucket or group that is too large for one task is split into blocks, and each pair of blocks is a unit of work called
a *tile*. No bucket is truncated, and a task's memory is bounded by two blocks.

Counting the links in a dense cluster takes a number of tiles quadratic in its size. When only the classes are needed,
:func:`cluster_by_pivots` first connects most of the cluster through a few central nodes, forming a pivot cluster (the
``part`` column). Steps 1 and 2 then skip tiles within a pivot cluster, since its nodes are already connected.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import columns
from fleetlens.llm.tasks import Batches, map_groups
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.graph import connected_components
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import top_n_per_group
from fleetlens.storage.scratch import materialize

# Takes two arrays of row indices and returns a boolean matrix marking the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from the payloads of one tile.
PairPredicateFactory = Callable[[pa.Array], PairPredicate]

BUCKET_ROWS = 4096
BLOCK_ROWS = 1024
BLOCK_BYTES = 2**21

# Bucket size above which pivot clustering is worthwhile, and the number of pivots per cluster.
LARGE_BUCKET_ROWS = 256
_NUM_PIVOTS = 8

_PAIRS_PER_BATCH = 2**16


def digest(column: str) -> Column:
    """Return a 128-bit hash of a string or binary column. Nulls hash the same as empty values."""
    return F.unhex(
        F.left(
            F.sha2(F.coalesce(F.col(column).cast("binary"), F.lit(b"")), 256), F.lit(32)
        )
    )


def build_distinct_nodes(rows: DataFrame, *payload: str) -> DataFrame:
    """Materialize one ``node`` per non-null ``digest``, with its row count (``copies``), ``first_id`` and payload."""
    nodes = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            *(F.first(c).alias(c) for c in payload),
        )
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def find_candidate_buckets(
    members: DataFrame, kept_apart: Column | None = None
) -> DataFrame:
    """Materialize each ``bucket`` that has more than one node, with its ``size``.

    Similar nodes share many buckets, so buckets with identical members are deduplicated unless ``kept_apart`` is true.
    """
    signature = F.expr("bit_xor(xxhash64(node))")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), signature.alias("signature"))
        .filter("size > 1")
    )
    if kept_apart is not None:
        buckets = buckets.withColumn(
            "signature",
            F.when(kept_apart, F.col("bucket")).otherwise(F.col("signature")),
        )
    return materialize(
        buckets.groupBy("signature", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("signature")
    )


def cluster_by_pivots(
    members: DataFrame,
    nodes: DataFrame,
    payloads: DataFrame,
    similarity: PairPredicateFactory,
    block_rows: int,
) -> DataFrame:
    """Return ``node`` and ``part``, a pivot reachable through verified links. Nodes that reach none are omitted.

    A node's centrality (``standing``) is the total size of its buckets, which peaks at the centre of a cluster. Nodes
    are partitioned by ``home``, the most central node in their buckets, and compared only with that partition's most
    central members, the pivots. Each payload is therefore shuffled once, and each pivot's once per block.
    """

    def link_to_pivots(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        for block in (batch[start:stop] for start, stop in pairwise(bounds)):
            node, pivot_no = columns(block, "node", "pivot_no")
            pivots = np.flatnonzero(pivot_no <= _NUM_PIVOTS)
            adjacency = similarity(block["payload"])(np.arange(len(node)), pivots)
            reachable = adjacency[:, 0]
            for _ in pivots[1:]:
                reachable = adjacency[:, adjacency[reachable].any(axis=0)].any(axis=1)
            yield pa.record_batch(
                {"node": node, "part": np.full_like(node, node[0])}
            ).filter(reachable)

    centrality = members.groupBy("node").agg(F.sum("size").alias("standing"))
    central_nodes = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.expr("max(struct(standing, node)) AS leader"))
    )
    members_by_node = join_lookups(
        members, Lookup(materialize(central_nodes), "bucket"), how="inner"
    ).groupBy("node")
    assignments = members_by_node.agg(
        F.expr("max(leader).node AS home"), F.sum("size").alias("standing")
    )
    assignments = _add_block_counts(assignments, nodes, block_rows)
    pivots = top_n_per_group(
        assignments, ["home"], [F.desc("standing"), "node"], _NUM_PIVOTS, "pivot_no"
    )
    replicated_pivots = pivots.filter(
        f"pivot_no = 1 OR bytes <= {BLOCK_BYTES // _NUM_PIVOTS}"
    ).selectExpr(
        "node", "home", "explode(sequence(0, blocks - 1)) AS block", "pivot_no"
    )
    block_members = assignments.selectExpr(
        "node",
        "home",
        "pmod(xxhash64(node), blocks) AS block",
        f"{_NUM_PIVOTS + 1} AS pivot_no",
    )
    blocks = union_by_name([replicated_pivots, block_members]).join(payloads, "node")
    parts = map_groups(
        blocks, ["home", "block"], ["pivot_no"], link_to_pivots, "node long, part long"
    )
    return materialize(parts.distinct())


def find_candidate_groups(
    members: DataFrame,
    payloads: DataFrame,
    similarity: PairPredicateFactory,
    bucket_rows: int,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Return ``node`` and ``root`` such that any two similar nodes in a bucket share a root or a pivot cluster.

    ``members`` has ``bucket``, ``size`` and ``node``; ``payloads`` has ``node`` and ``payload``.
    """

    def search_buckets(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        (nodes,) = columns(batch, "node")
        roots = np.concatenate(
            [
                start
                + _find_component_roots(
                    stop - start, similarity(batch["payload"][start:stop])
                )
                for start, stop in pairwise(bounds)
            ]
        )
        is_linked = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"node": nodes[is_linked], "root": nodes[roots[is_linked]]}
        )

    tiles = (
        _assign_bucket_blocks(members, bucket_rows, parts)
        .join(payloads, "node")
        .withColumn("other", F.expr("explode(sequence(0, meets - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "node",
            "payload",
        )
    )
    return materialize(
        map_groups(
            tiles, ["tile"], ["node"], search_buckets, "node long, root long"
        ).distinct()
    )


def _assign_bucket_blocks(
    members: DataFrame, bucket_rows: int, parts: DataFrame | None
) -> DataFrame:
    """Assign each member a block in its bucket (``own``) and the number of leading blocks to compare with (``meets``).

    Members of a bucket's largest pivot cluster fill the trailing blocks and are compared only with the remaining
    members. Their blocks are as small as possible without shuffling more remaining members than cluster members.
    Buckets that lie entirely within one pivot cluster are skipped.
    """
    if parts is None:
        num_blocks_sql = f"ceil(size / {bucket_rows})"
        return members.selectExpr(
            "bucket",
            "node",
            f"pmod(xxhash64(node), {num_blocks_sql}) AS own",
            f"{num_blocks_sql} AS meets",
        )
    cluster_sizes = members.join(parts, "node").groupBy("bucket", "part").count()
    largest_clusters = materialize(
        cluster_sizes.groupBy("bucket").agg(
            F.expr("max(struct(count, part)) AS largest")
        )
    )
    return (
        join_lookups(members, Lookup(parts, "node"), Lookup(largest_clusters, "bucket"))
        .withColumns(
            {
                "rest": F.expr("size - zeroifnull(largest.count)"),
                "inside": F.expr("part = largest.part"),
            }
        )
        .filter("rest > 0")
        .withColumn("first", F.expr(f"ceil(rest / {bucket_rows})"))
        .withColumn(
            "last",
            F.expr(
                f"ceil((size - rest) / least(greatest(rest, {LARGE_BUCKET_ROWS}), {bucket_rows}))"
            ),
        )
        .selectExpr(
            "bucket",
            "node",
            "if(inside, first + pmod(xxhash64(node), last), pmod(xxhash64(node), first)) AS own",
            "if(inside, first, first + last) AS meets",
        )
    )


def verify_links(
    groups: DataFrame,
    nodes: DataFrame,
    payloads: DataFrame,
    similarity: PairPredicateFactory,
    block_rows: int,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Compare all nodes that share a root. Return ``node``, ``links`` and ``root`` per tile where a node has a link.

    Summing ``links`` over a node's rows gives its degree, weighted by each neighbour's ``copies``. ``nodes`` provides
    the ``copies`` and payload size (``bytes``) of each ``node``. With ``parts``, a single link replaces all of a
    node's links within its pivot cluster, so the classes are correct but the link counts are not.
    """

    def compare_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        node, own_block, other_block, copies = columns(
            batch, "node", "own", "other", "copies"
        )
        links = np.zeros_like(node)
        roots = np.zeros_like(node)
        for tile in (slice(*span) for span in pairwise(bounds)):
            adjacency = _link_matrix(
                own_block[tile], other_block[tile], similarity(batch["payload"][tile])
            )
            links[tile] = adjacency @ copies[tile]
            roots[tile] = node[tile][
                _find_component_roots(
                    len(adjacency), lambda left, right: adjacency[left][:, right]
                )
            ]
        yield pa.record_batch({"node": node, "links": links, "root": roots}).filter(
            links > 0
        )

    tiles = (
        _assign_block_pairs(groups, nodes, block_rows, parts)
        .join(payloads, "node")
        .selectExpr("node", "copies", "payload", "own", "explode(others) AS other")
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
    )
    links = map_groups(
        tiles,
        ["low", "high"],
        ["node"],
        compare_blocks,
        "node long, links long, root long",
    )
    return materialize(
        links if parts is None else links.union(parts.selectExpr("node", "1L", "part"))
    )


def _assign_block_pairs(
    groups: DataFrame, nodes: DataFrame, block_rows: int, parts: DataFrame | None
) -> DataFrame:
    """Assign each grouped node a block (``own``) and the blocks to compare with (``others``), including its own.

    A node's partition key (``home``) is its smallest root, which nearly all members of a dense cluster share. A dense
    cluster therefore fills a few full blocks, while a node in a long chain is compared only with small adjacent
    partitions. Each pivot cluster is a separate partition with a negative key, and only these skip self-comparison.
    """
    assignments = groups.groupBy("node").agg(F.min("root").alias("home"))
    if parts is not None:
        assignments = assignments.join(parts, "node", "left").selectExpr(
            "node", "coalesce(-1 - part, home) AS home"
        )
    assignments = _add_block_counts(assignments, nodes, block_rows)
    partitions_by_root = (
        groups.join(assignments, "node").select("root", "home", "blocks").distinct()
    )
    candidate_partitions = (
        join_lookups(groups, Lookup(partitions_by_root, "root"), how="inner")
        .groupBy("node")
        .agg(F.expr("collect_set(struct(home, blocks)) AS partners"))
    )
    partitions_to_compare = F.expr("filter(partners, p -> home >= 0 OR p.home != home)")
    return (
        candidate_partitions.join(assignments, "node")
        .withColumn("partners", partitions_to_compare)
        .selectExpr(
            "node",
            "copies",
            "xxhash64(home, pmod(xxhash64(node), blocks)) AS own",
            "flatten(transform(partners, p -> transform(sequence(0, p.blocks - 1), b -> xxhash64(p.home, b)))) AS others",
        )
    )


def _add_block_counts(
    assignments: DataFrame, nodes: DataFrame, block_rows: int
) -> DataFrame:
    """Add each node's ``copies``, ``bytes`` and the number of ``blocks`` in its ``home`` partition, and materialize."""
    assignments = materialize(
        assignments.join(nodes.select("node", "copies", "bytes"), "node")
    )
    block_fraction = F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / block_rows))
    block_counts = assignments.groupBy("home").agg(
        F.ceil(F.sum(F.least(block_fraction, F.lit(1.0)))).alias("blocks")
    )
    return materialize(
        join_lookups(assignments, Lookup(block_counts, "home"), how="inner")
    )


def _link_matrix(
    own_block: np.ndarray, other_block: np.ndarray, is_similar: PairPredicate
) -> np.ndarray:
    """Return a tile's adjacency matrix: the links between its two blocks, or within the block if it has only one."""
    low = np.flatnonzero(own_block <= other_block)
    high = np.flatnonzero(own_block >= other_block)
    adjacency = np.zeros((len(own_block), len(own_block)), bool)
    adjacency[low[:, None], high] = is_similar(low, high)
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _find_component_roots(size: int, is_similar: PairPredicate) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using breadth-first search.

    Rows are compared only against unvisited rows, so a dense cluster takes close to linear time.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = _PAIRS_PER_BATCH // len(unvisited) + 1
            is_adjacent = is_similar(frontier[:batch_size], unvisited).any(axis=0)
            roots[unvisited[is_adjacent]] = root
            frontier = np.concatenate([frontier[batch_size:], unvisited[is_adjacent]])
            unvisited = unvisited[~is_adjacent]
    return roots


def assign_duplicate_classes(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` (other rows linked directly), ``class_id`` and ``class_digest`` to rows of ``id`` and ``digest``.

    A class is represented by its row with the smallest id, with ties broken by smallest digest. Null ids sort last.
    Rows with a null digest are singletons.
    """
    components = connected_components(links.selectExpr("node AS src", "root AS dst"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        nodes.select("node", "digest", "copies", "first_id")
        .join(degrees.join(components, "node"), "node", "left")
        .withColumns(
            {
                "n_links": F.expr("copies - 1 + zeroifnull(links)"),
                "component": F.nvl("component", "node"),
            }
        )
        .filter("n_links > 0")
        .select("digest", "first_id", "n_links", "component")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.expr("min(struct(first_id IS NULL, first_id, digest)) AS leader")
    )
    classes = join_lookups(linked_nodes, Lookup(representatives, "component")).select(
        "digest", "n_links", "leader"
    )
    return (
        join_lookups(rows, Lookup(materialize(classes), "digest"))
        .withColumns(
            {
                "n_links": F.zeroifnull("n_links"),
                "class_id": F.coalesce("leader.first_id", "id"),
                "class_digest": F.coalesce("leader.digest", "digest"),
            }
        )
        .drop("leader")
    )
