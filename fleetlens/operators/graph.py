"""Graph algorithms over an edge DataFrame with bigint columns ``src`` and ``dst``.

Iterations are materialized to shared storage, which truncates lineage and tolerates executor loss.
A high-degree node is never collected in one task: its neighbors are aggregated and its joins are salted.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.storage.scratch import materialize

# Number of search iterations, and of random walk steps, that one plan may accumulate before being checkpointed.
_SEARCH_CHECKPOINT_INTERVAL = 6
_WALK_CHECKPOINT_INTERVAL = 5


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, shortcuts_after: int = 12
) -> DataFrame:
    """Run a multi-source breadth-first search from ``seeds`` (one column, ``node``), with no depth limit.

    Returns ``node``, ``hops`` and ``seed``, the smallest seed at that distance. Only nodes with outgoing
    edges can extend a route, so the search iterates over those and reaches sink nodes in one final step.
    If it has not converged after ``shortcuts_after`` iterations, it applies pointer jumping along chains.
    """
    edges = materialize(
        edges.select("src", "dst").distinct().withColumn("length", F.expr("1L"))
    )
    src_lookup = Lookup(edges.selectExpr("src AS dst").distinct(), "dst")
    inner_edges = materialize(join_lookups(edges, src_lookup, how="left_semi"))
    frontier = visited = materialize(
        seeds.selectExpr("node", "struct(0L AS hops, node AS seed) AS route")
    )
    for iteration in count(1):
        candidate_routes = _select_shortest_routes(
            _extend_routes(inner_edges, frontier)
        )
        known_routes = visited.toDF("known_node", "known_route")
        frontier = materialize(
            candidate_routes.join(
                known_routes,
                F.expr("node = known_node AND route >= known_route"),
                "left_anti",
            )
        )
        if frontier.isEmpty():
            break
        visited = union_by_name([visited, frontier])
        if iteration % _SEARCH_CHECKPOINT_INTERVAL == 0:
            visited = materialize(_select_shortest_routes(visited))
        if iteration >= shortcuts_after:
            inner_edges = materialize(_add_shortcut_edges(inner_edges, visited))
    routes = _select_shortest_routes(
        union_by_name([visited, _extend_routes(edges, visited)])
    )
    return routes.selectExpr("node", "int(route.hops) AS hops", "route.seed")


def _extend_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    outgoing_edges = join_lookups(
        edges, Lookup(routes.toDF("src", "route"), "src"), how="inner"
    )
    return outgoing_edges.selectExpr(
        "dst AS node", "struct(route.hops + length AS hops, route.seed) AS route"
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node").agg(F.expr("min(route) AS route"))


def _add_shortcut_edges(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Rewire the outgoing edges of each unvisited node with in-degree 1 to start at its predecessor.

    The edge count never grows. In a cycle that no seed reaches, lengths would double indefinitely, so edges
    longer than any real distance are dropped.
    """
    sole_predecessors = (
        edges.groupBy(F.expr("dst AS node"))
        .agg(
            F.expr("count(*) AS ways"),
            F.expr("min(src) AS origin"),
            F.expr("min(length) AS approach"),
        )
        .filter("ways = 1")
        .join(visited, "node", "left_anti")
    )
    return (
        join_lookups(
            edges, Lookup(sole_predecessors.withColumnRenamed("node", "src"), "src")
        )
        .selectExpr(
            "coalesce(origin, src) AS src",
            "dst",
            "length + coalesce(approach, 0) AS length",
        )
        .filter(F.col("length") < 2**31)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign an arbitrary ``component`` label to each ``node`` connected to another. Edge direction is ignored.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Every node merges into a leader among its
    neighbors, so the graph shrinks by a constant factor in each iteration, even if it is one long chain.
    """
    leader_mappings = []
    edges = materialize(_to_undirected_edges(edges, "src", "dst"))
    for iteration in count():
        leaders = _choose_leaders(edges, iteration)
        leader_mappings.append(leaders)
        leader_lookups = (
            Lookup(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
            for endpoint in ("src", "dst")
        )
        edges = materialize(
            _to_undirected_edges(
                join_lookups(edges, *leader_lookups), "src_leader", "dst_leader"
            )
        )
        if edges.isEmpty():
            break

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = join_lookups(
            leaders, Lookup(components.toDF("leader", "component"), "leader")
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = edges.select(
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    )
    return canonical_edges.filter("src != dst").distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's leader: whichever of itself and its neighbors has the lowest hash in this iteration.

    On even iterations, a node of degree 1 always picks its neighbor, which contracts a star in one step.
    """
    neighbors = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
    min_hash_neighbors = neighbors.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({iteration}, neighbour)) AS best"),
        F.expr("count(*) AS degree"),
    )
    should_merge = F.expr(f"xxhash64({iteration}, best) < xxhash64({iteration}, node)")
    if iteration % 2 == 0:
        should_merge |= F.col("degree") == 1
    return min_hash_neighbors.select(
        "node",
        F.when(should_merge, F.col("best")).otherwise(F.col("node")).alias("leader"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank for ``iterations`` from a uniform start, and return ``node``, ``in_degree`` and ``rank``.

    The rank of dangling nodes is redistributed uniformly. Each iteration therefore propagates rank along the
    edges and adds the same teleport term to every node, so the final rank is a weighted sum over walks of each
    length. The walks need no global total from the previous iteration, and after the first step they use only
    edges whose source has incoming edges.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(edges.select("src", "dst").distinct())
    nodes = materialize(
        edges.selectExpr("stack(2, src, 1, dst, 0) AS (node, leaves)")
        .groupBy("node")
        .agg(
            F.expr("sum(leaves) AS out_degree"), F.expr("sum(1 - leaves) AS in_degree")
        )
    )
    src_lookup = Lookup(
        nodes.filter("out_degree > 0").withColumnRenamed("node", "src"), "src"
    )
    weighted_edges = join_lookups(edges, src_lookup).withColumn(
        "share", damping / F.col("out_degree")
    )
    walks = _compute_walk_flows(weighted_edges, iterations)
    flow_totals = {
        0: nodes.count(),
        **dict(walks.groupBy("length").sum("flow").collect()),
    }
    teleport_rank, *weights = _compute_walk_weights(
        [flow_totals.get(length, 0.0) for length in range(iterations + 1)]
    )
    weighted_flow = F.col("flow") * F.element_at(F.lit(weights), F.col("length"))
    contributions = walks.groupBy("node").agg(F.sum(weighted_flow).alias("received"))
    return nodes.join(contributions, "node", "left").select(
        "node", "in_degree", (F.zeroifnull("received") + teleport_rank).alias("rank")
    )


def _compute_walk_flows(weighted_edges: DataFrame, max_length: int) -> DataFrame:
    """Compute the ``flow`` reaching each ``node`` over walks of each ``length``, with every node initialized to 1."""
    first_step = weighted_edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("share").alias("flow")
    )
    checkpoints = [materialize(first_step.withColumn("length", F.lit(1)))]
    onward_edges = materialize(
        weighted_edges.filter("in_degree > 0").selectExpr("src AS node", "dst", "share")
    )
    for start_length in range(1, max_length, _WALK_CHECKPOINT_INTERVAL):
        steps = [checkpoints[-1].filter(F.col("length") == start_length)]
        for length in range(
            start_length + 1,
            min(start_length + _WALK_CHECKPOINT_INTERVAL, max_length) + 1,
        ):
            flows_by_dst = join_lookups(
                onward_edges, Lookup(steps[-1], "node"), how="inner"
            ).groupBy(F.col("dst").alias("node"))
            steps.append(
                flows_by_dst.agg(
                    F.expr("sum(flow * share) AS flow"), F.lit(length).alias("length")
                )
            )
        checkpoints.append(materialize(union_by_name(steps[1:])))
    return union_by_name(checkpoints)


def _compute_walk_weights(flow_totals: list[float]) -> list[float]:
    """Compute the weight of each walk length from the total flow per length.

    Each weight is one iteration's teleport term, which brings the sum of all ranks back to 1. The latest
    applies to walks of length 0, the previous one to length 1, and so on back to the uniform start.
    """
    node_count = max(flow_totals[0], 1)
    weights = []
    for _ in flow_totals:
        propagated_rank = sum(
            weight * total for weight, total in zip(weights, flow_totals[1:])
        )
        weights.insert(0, (1 - propagated_rank) / node_count)
    return weights
