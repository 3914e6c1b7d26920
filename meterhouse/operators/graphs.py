"""Graph algorithms over edges ``(src, dst)``.

The algorithms repeat joins until convergence, with no iteration limit. Each iteration is
checkpointed to the shared scratch directory, which truncates lineage and survives executor loss.
A checkpoint is released as soon as the next one is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.scratch import broadcast_if_small, materialize, passes, workspace

# Virtual node for PageRank teleportation. Its ID cannot collide with any 32-bit node ID.
_HUB_NODE_ID = -(2**62)
_STEPS_PER_PASS = 8
_TOLERANCE = 1e-10


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    The walk teleports to a random node with probability ``1 - damping``, and always from a
    dangling node. Uses power iteration; routing teleports through one hub makes every step the
    same join and aggregation. ``edges`` is read twice.
    """
    out_weights = edges.selectExpr(
        "stack(2, src, weight, dst, 0L) AS (src, weight)"
    ).groupBy("src")
    target = expr("dst AS node")
    incoming_score = expr("sum(score * chance) AS score")
    with workspace() as materialize_temp, passes() as checkpoint:
        nodes = materialize_temp(out_weights.agg(expr("sum(weight) AS outflow")))
        num_nodes = max(nodes.count(), 1)
        transitions = broadcast_if_small(
            materialize_temp(_build_transitions(edges, nodes, num_nodes, damping))
        )

        def propagate_scores(current_scores: DataFrame) -> DataFrame:
            return (
                current_scores.join(transitions, "node")
                .groupBy(target)
                .agg(incoming_score)
            )

        scores = nodes.selectExpr(
            "CAST(src AS BIGINT) AS node", f"1 / {num_nodes} AS score"
        )
        residual = 1.0
        while residual * damping / (1 - damping) > _TOLERANCE:
            for _ in range(_STEPS_PER_PASS):
                scores = propagate_scores(scores)
            scores = checkpoint(scores)
            score_pairs = scores.join(
                propagate_scores(scores).withColumnRenamed("score", "next_score"),
                "node",
            )
            residual = score_pairs.selectExpr(
                "coalesce(sum(abs(next_score - score)), 0)"
            ).first()[0]
        non_hub_scores = scores.filter(f"node <> {_HUB_NODE_ID}")
        normalized_score = col("score") / non_hub_scores.agg(F.sum("score")).scalar()
        return materialize(
            non_hub_scores.select("node", normalized_score.alias("score"))
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return transition probabilities (``chance``) from ``node`` to ``dst``, including the hub."""
    edge_transitions = edges.join(nodes, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / outflow"
    )
    teleports = nodes.selectExpr(f"""stack(3,
        CAST(src AS BIGINT), {_HUB_NODE_ID}, if(outflow = 0, 1D, {1 - damping}D),
        {_HUB_NODE_ID}, CAST(src AS BIGINT), {damping}D / {num_nodes},
        {_HUB_NODE_ID}, {_HUB_NODE_ID}, {1 - damping}D / {num_nodes})""")
    return teleports.union(edge_transitions).toDF("node", "dst", "chance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a long chain takes a logarithmic number of iterations.
    """
    oriented_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst)", "least(src, dst)"
    )
    with passes() as checkpoint:
        current_edges = checkpoint(oriented_edges.toDF("node", "other").distinct())
        while not _is_star_forest(current_edges):
            symmetric_edges = current_edges.selectExpr(
                "stack(2, node, other, other, node) AS (node, other)"
            )
            min_neighbours = symmetric_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS least")
            )
            large_star = (
                symmetric_edges.filter("other > node")
                .join(min_neighbours, "node")
                .select("other", "least")
            )
            large_star = large_star.toDF("node", "other").distinct()
            min_neighbours = large_star.groupBy("node").agg(expr("min(other) AS least"))
            small_star = large_star.join(min_neighbours, "node").selectExpr(
                "if(other = least, node, other)", "least"
            )
            current_edges = checkpoint(small_star.toDF("node", "other").distinct())
        return materialize(current_edges.withColumnRenamed("other", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` per connected ``src`` and ``dst``, breaking ties by fewest ``legs``.

    Costs must be positive. Uses path doubling: each iteration extends the best paths at the
    current maximum hop count with another best path.
    """
    with passes() as checkpoint:
        paths = checkpoint(
            edges.selectExpr("src", "dst", "CAST(cost AS BIGINT) AS cost", "1 AS legs")
        )
        max_hops = 1
        while not paths.filter(f"legs = {max_hops}").isEmpty():
            frontier = paths.filter(f"legs = {max_hops}").selectExpr(
                "src", "dst AS via", "cost AS to_via"
            )
            extended = frontier.join(
                paths.withColumnRenamed("src", "via"), "via"
            ).filter("src <> dst")
            candidates = paths.union(
                extended.selectExpr("src", "dst", "to_via + cost", f"{max_hops} + legs")
            )
            min_costs = candidates.groupBy("src", "dst", "legs").agg(
                expr("min(cost) AS cost")
            )
            best_paths = min_costs.groupBy("src", "dst").agg(
                expr("min(struct(cost, legs)) AS best")
            )
            paths, max_hops = (
                checkpoint(best_paths.select("src", "dst", "best.*")),
                max_hops * 2,
            )
        return materialize(paths)
