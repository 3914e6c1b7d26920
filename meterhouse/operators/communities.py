"""Modularity-based community detection on weighted graphs, run on Spark regardless of graph size.

The first phase merges mutual best pairs of communities in parallel until no merge improves
modularity. Gains are normalized by the size of both communities (Schuetz and Caflisch, 2008), so
that a hub does not absorb its neighbours one iteration at a time. The second phase moves individual
nodes to neighbouring communities while modularity improves. All sums use integers, so the result
is deterministic.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from meterhouse.scratch import (
    Materializer,
    broadcast_if_small,
    materialize,
    materialized,
    passes,
)

_WIDE_DECIMAL = "DECIMAL(19,0)"
# Moves are scored independently and can conflict, in which case a stricter filter is tried.
_MOVE_FILTERS = ("true", "to_larger", "best")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by its smallest node ID.

    ``edges`` has ``src``, ``dst`` and an integer ``weight``. Direction and self-loops are ignored.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    with materialized(
        _sum_edge_weights(symmetric_edges.filter("src <> dst"))
    ) as adjacency, passes() as checkpoint:
        total_degree = adjacency.selectExpr("coalesce(sum(weight), 0)").first()[0]
        members = checkpoint(
            _degrees(adjacency).selectExpr("src AS node", "degree", "src AS community")
        )
        members = _move_nodes(
            adjacency,
            _merge_pairs(adjacency, members, total_degree, checkpoint),
            total_degree,
            checkpoint,
        )
        labels = members.groupBy("community").agg(F.min("node"))
        return materialize(_relabel(members, "community", labels))


def _merge_pairs(
    edges: DataFrame, members: DataFrame, total_degree: int, checkpoint: Materializer
) -> DataFrame:
    """Merge mutual best pairs of communities until none remain.

    The globally best pair is always mutual, so every iteration merges at least one pair.
    """
    with passes() as checkpoint_edges:
        while True:
            with materialized(_find_mutual_best_pairs(edges, total_degree)) as merges:
                if merges.isEmpty():
                    return members
                merges = broadcast_if_small(merges)
                members = checkpoint(_relabel(members, "community", merges))
                edges = checkpoint_edges(
                    _sum_edge_weights(
                        _relabel(_relabel(edges, "src", merges), "dst", merges)
                    )
                )


def _find_mutual_best_pairs(edges: DataFrame, total_degree: int) -> DataFrame:
    """Return (larger ID, smaller ID) for communities that are each other's best merge candidate."""
    degrees = _degrees(edges)
    pairs = (
        edges.filter("src <> dst")
        .join(degrees, "src")
        .join(degrees.toDF("dst", "other"), "dst")
    )
    gains = pairs.selectExpr(
        "*", f"{_modularity_gain(total_degree, 'weight', 'degree', 'other')} AS gain"
    )
    # Break ties by hash; otherwise an equal-weight chain merges from one end, one pair per iteration.
    pair_key = "greatest(src, dst), least(src, dst)"
    sort_key = (
        f"struct(gain / sqrt(double(degree) * other), xxhash64({pair_key}), {pair_key})"
    )
    best_partners = (
        gains.filter("gain > 0")
        .groupBy("src")
        .agg(expr(f"max_by(dst, {sort_key}) AS dst"))
    )
    grouped_pairs = best_partners.groupBy(
        expr("greatest(src, dst) AS old"), expr("least(src, dst) AS new")
    )
    return grouped_pairs.count().filter("count = 2").drop("count")


def _move_nodes(
    edges: DataFrame, members: DataFrame, total_degree: int, checkpoint: Materializer
) -> DataFrame:
    """Move nodes between communities until no move improves modularity.

    Applying only the best move always improves modularity, so every iteration makes progress.
    """
    current_modularity = _modularity(edges, members, total_degree)
    while True:
        with materialized(_find_best_moves(edges, members, total_degree)) as moves:
            if moves.isEmpty():
                return members
            best_node = moves.selectExpr("max_by(node, struct(gain, node))").first()[0]
            candidates = members.join(moves, "node", "left").selectExpr(
                "*", f"node = {best_node} AS best"
            )
            for move_filter in _MOVE_FILTERS:
                community = (
                    f"if({move_filter} AND gain > 0, target, community) AS community"
                )
                updated_members = candidates.selectExpr("node", "degree", community)
                if (
                    new_modularity := _modularity(edges, updated_members, total_degree)
                ) > current_modularity:
                    break
            members, current_modularity = checkpoint(updated_members), new_modularity


def _find_best_moves(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> DataFrame:
    """Return the best ``target`` and ``gain`` for each ``node`` whose move alone improves modularity."""
    volumes = members.groupBy(col("community").alias("dst")).agg(
        F.sum("degree").alias("volume")
    )
    own_community_edges = members.selectExpr(
        "node AS src", "community AS dst", "0L AS weight"
    )
    community_edges = _relabel(
        edges, "dst", members.select("node", "community")
    ).unionByName(own_community_edges)
    gain_sql = _modularity_gain(
        total_degree, "weight", "degree", "volume - if(dst = community, degree, 0)"
    )
    candidates = (
        _sum_edge_weights(community_edges)
        .join(members, col("src") == col("node"))
        .join(volumes, "dst")
        .selectExpr("*", f"struct({gain_sql} AS fit, volume, dst) AS option")
    )
    best_and_current = candidates.groupBy("node").agg(
        expr("max(option) AS best"),
        expr("max(option) FILTER (WHERE dst = community) AS home"),
    )
    return best_and_current.filter("best.fit > home.fit").selectExpr(
        "node",
        "best.dst AS target",
        "best.fit - home.fit AS gain",
        "(best.volume, best.dst) > (home.volume, home.dst) AS to_larger",
    )


def _modularity(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> Decimal | None:
    """Return the modularity of a community assignment, scaled by ``total_degree`` squared."""
    labels = members.select("node", "community")
    communities = _relabel(_relabel(edges, "src", labels), "dst", labels).groupBy("src")
    community_weights = communities.agg(
        expr("sum(if(src = dst, weight, 0)) AS inside"), expr("sum(weight) AS volume")
    )
    return community_weights.selectExpr(
        f"sum({_modularity_gain(total_degree, 'inside', 'volume', 'volume')})"
    ).first()[0]


def _modularity_gain(
    total_degree: int, weight: str, degree: str, other_degree: str
) -> str:
    """Build SQL for observed minus expected edge weight, scaled by ``total_degree``."""
    return f"CAST({weight} AS {_WIDE_DECIMAL}) * {total_degree} - CAST({degree} AS {_WIDE_DECIMAL}) * ({other_degree})"


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(expr("sum(weight) AS degree"))


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")
