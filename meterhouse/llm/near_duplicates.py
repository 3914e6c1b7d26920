"""Cluster exact and near-duplicate texts using ProbMinHash, LSH banding and exact verification.

1. Each row is sketched without a shuffle, and identical texts are collapsed into one *node*.
2. Nodes that match in a band share a bucket. Buckets with the same minimum node, their *pivot*,
   form a *candidate group*, so a text is shuffled once per group rather than per band or pair.
3. Groups are verified in tiles of bounded size. A tile emits only edges that merge two clusters;
   candidate pairs are never materialized as rows.
4. A large group is split into tiles that each include the pivot, which merges a dense cluster in
   linear time. Nodes still outside the group's largest cluster are then compared with all group
   members, tile by tile, so the result is the same as verifying every candidate pair.
5. If many such nodes remain, as when texts share boilerplate, their shingles are counted first.
   The fraction of a text's shingles found in no other cluster rules out most comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm import probminhash
from meterhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_long_list_array,
    iter_text_slices,
)
from meterhouse.llm.components import connected_components, relabel
from meterhouse.llm.corpus import (
    select_with_digest,
    limit_arrow_batch_size,
    semi_join_keys,
    prefilter_by_keys,
    anti_join_keys,
    sanitize_text,
)
from meterhouse.llm.words import shingles
from meterhouse.scratch import Materializer, broadcast_if_small, materialize, workspace

_EPSILON = 1e-9
# First-pass tiles are smaller by this factor, since their total cost is linear anyway.
_INITIAL_TILES = 4
# Counting a text's shingles costs about as much as shuffling it to this many tiles.
_DIRECT_CHUNKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and tiling settings for near-duplicate detection.

    Two texts match if they share a band and their shingles of ``shingle_words`` words have a
    probability Jaccard similarity of at least ``threshold``. With the defaults, banding misses a
    pair exactly at the threshold with probability 1 in 17,000. ``tile_texts`` and ``tile_shingles``
    set the size of each side of a tile; they bound memory use and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    tile_texts: int = 512
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.bands <= 64):
            raise ValueError("threshold must be in (0, 1] and bands from 1 to 64")


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each row of ``doc_id`` and ``text``.

    A cluster is a connected component of matching texts, and ``class_id`` is its minimum
    ``doc_id``. One row with that id is canonical; all others, including identical rows, are
    duplicates. Null text is treated as empty, and a text without words matches only its exact
    duplicates. Null ids sort last, rows that share an id are each evaluated on their own text,
    and empty input produces empty output.
    """
    with workspace() as persist:
        return materialize(
            _cluster_documents(docs, config, persist).drop("digest", "repeats_kept")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`find_duplicate_clusters`."""
    with workspace() as persist:
        duplicates = _cluster_documents(docs, config, persist).filter("is_duplicate")
        duplicates = materialize(duplicates.select("doc_id", "digest", "repeats_kept"))
    unique_docs = anti_join_keys(docs, duplicates)
    repeated_keys = duplicates.filter("repeats_kept")
    if repeated_keys.isEmpty():
        return unique_docs
    groups = semi_join_keys(docs, repeated_keys).groupBy(
        "doc_id", sanitize_text(col("text"))
    )
    return unique_docs.union(
        groups.agg(first(struct("*")).alias("row")).select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, persist: Materializer
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    rows = select_with_digest(docs)
    sketches = persist(_compute_sketches(rows, config))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "node")
    texts = persist(
        sketches.groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
        .select("first.doc_id", "digest", "first.node", "copies", "size", "buckets")
    )
    components = _find_text_components(rows, texts, config, persist)

    members = relabel(
        texts.withColumn("component", col("node")), "component", components
    )
    canonical_docs = members.groupBy("component").agg(
        F.min(sort_key).alias("head"), F.sum("copies").alias("rows")
    )
    canonical_docs = broadcast_if_small(persist(canonical_docs.filter("rows > 1")))
    canonical_by_digest = persist(
        members.join(canonical_docs, "component").select("digest", "head")
    )
    return (
        sketches.join(broadcast_if_small(canonical_by_digest), "digest", "left")
        .withColumn("head", coalesce("head", sort_key))
        .selectExpr(
            "doc_id",
            "digest",
            "head.doc_id AS class_id",
            "head.node != node AS is_duplicate",
            "head.doc_id <=> doc_id AND head.digest = digest AS repeats_kept",
        )
    )


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, LSH buckets and ``node`` id (stable once materialized)."""

    @arrow_udf("size long, buckets array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            hashes, offsets = shingles(texts, config.shingle_words)
            signatures = probminhash.compute_signatures(
                hashes, offsets, config.bands * config.band_registers
            )
            band_keys = probminhash.compute_band_keys(signatures, config.bands).ravel()
            buckets = to_long_list_array(
                band_keys, np.arange(len(offsets)) * config.bands
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), buckets], ["size", "buckets"]
            )

    # Hashing a single long is a bijection, so node ids stay unique but no longer follow row order.
    node = xxhash64(monotonically_increasing_id()).alias("node")
    return rows.withColumn("sketch", sketch("text")).select(
        "doc_id", "digest", "sketch.*", node
    )


def _find_text_components(
    rows: DataFrame, texts: DataFrame, config: SimilarityConfig, persist: Materializer
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    groups = persist(_build_candidate_groups(texts, persist))
    node_shingles = persist(
        _compute_candidate_shingles(rows, texts, groups, config, persist)
    )
    tile_counts = groups.groupBy("pivot").agg(
        _chunks(config, lit(True), _INITIAL_TILES).alias("tiles")
    )
    large_groups = persist(tile_counts.filter("tiles > 1"))
    components = connected_components(
        _verify_candidates(
            _assign_pivot_tiles(groups, large_groups), node_shingles, config
        ),
        persist,
    )
    if large_groups.isEmpty():
        return components
    members = groups.join(broadcast_if_small(large_groups), "pivot", "left_semi")
    members = persist(
        relabel(members.withColumn("component", col("node")), "component", components)
    )
    assignments = _assign_remaining_tiles(members, node_shingles, config, persist)
    merged = connected_components(
        _verify_candidates(assignments, node_shingles, config), persist
    )
    return persist(relabel(components, "component", merged).unionByName(merged))


def _build_candidate_groups(texts: DataFrame, persist: Materializer) -> DataFrame:
    """Return each ``pivot`` and ``node`` pair with a bitmask of the ``bands`` that produced it."""
    entries = texts.filter("size > 0").select(
        "node", "size", posexplode("buckets").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = broadcast_if_small(persist(buckets.filter("n > 1").drop("n")))
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("pivot", "node", "size")
        .agg(expr("bit_or(shiftleft(1L, band)) AS bands"))
    )


def _compute_candidate_shingles(
    rows: DataFrame,
    texts: DataFrame,
    groups: DataFrame,
    config: SimilarityConfig,
    persist: Materializer,
) -> DataFrame:
    """Compute shingles for the nodes in a candidate group. Other texts are not tokenized again."""

    @arrow_udf("binary")
    def pack_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(batches):
            yield to_binary_array(*shingles(batch, config.shingle_words))

    candidates = persist(
        texts.select("node", "doc_id", "digest").join(groups, "node", "left_semi")
    )
    rows = prefilter_by_keys(rows, candidates)
    join_condition = rows["doc_id"].eqNullSafe(candidates["doc_id"]) & (
        rows["digest"] == candidates["digest"]
    )
    candidate_texts = (
        rows.join(broadcast_if_small(candidates), join_condition)
        .select("node", "text")
        .distinct()
    )
    return candidate_texts.select("node", pack_shingles("text").alias("shingles"))


def _chunks(
    config: SimilarityConfig, condition: Column, split_factor: int = 1
) -> Column:
    """Return the number of tile-sized chunks needed for the members matching ``condition``."""
    chunks_by_texts = count_if(condition) / config.tile_texts
    chunks_by_shingles = F.sum(when(condition, col("size"))) / config.tile_shingles
    return ceil(greatest(chunks_by_texts, chunks_by_shingles) * split_factor)


def _assign_pivot_tiles(groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each member to one of its group's tiles and replicate the pivot to all of them."""
    return (
        groups.filter("node != pivot")
        .join(broadcast_if_small(large_groups), "pivot", "left")
        .withColumn("tile", expr("pmod(xxhash64(pivot, node), coalesce(tiles, 1))"))
        .withColumn("node", explode(array("node", "pivot")))
        .groupBy("pivot", "tile", "node")
        .agg(bit_or("bands").alias("bands"), col("node").alias("component"))
    )


def _assign_remaining_tiles(
    members: DataFrame,
    node_shingles: DataFrame,
    config: SimilarityConfig,
    persist: Materializer,
) -> DataFrame:
    """Assign tiles so that every pair in a large group that could add an edge is compared.

    The ``party`` column identifies a subgroup whose members need not be compared with each other.
    Initially, each component is one subgroup.
    """
    members = members.withColumn("party", col("component"))
    plans = _plan_chunks(members, config, persist)
    is_costly = col("loose") > _DIRECT_CHUNKS
    assignments = _assign_pairwise_tiles(members, plans.filter(~is_costly))
    costly_plans = plans.filter(is_costly)
    if costly_plans.isEmpty():
        return assignments
    costly_members = members.join(
        broadcast_if_small(costly_plans), "pivot", "left_semi"
    )
    candidates = persist(
        _prune_candidates(
            costly_members, node_shingles, config.threshold - _EPSILON, persist
        )
    )
    return assignments.union(
        _assign_pairwise_tiles(candidates, _plan_chunks(candidates, config, persist))
    )


def _prune_candidates(
    members: DataFrame,
    node_shingles: DataFrame,
    threshold: float,
    persist: Materializer,
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    If fractions ``a`` and ``b`` of two texts' shingles occur in other components, their similarity
    is at most ``1 / (1/a + 1/b - 1)``. A text therefore needs an overlap of at least ``threshold``.
    Texts whose overlap is too low to match a text with the same overlap cannot match each other,
    so they form one subgroup with a null ``party``.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return to_long_list_array(data, offsets // 8)

    nodes = persist(members.select("node", "size", "component").distinct())
    exploded = node_shingles.join(broadcast_if_small(nodes), "node").select(
        *nodes.columns, explode(unpack_shingles("shingles")).alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = persist(shingle_flags.filter("is_shared").select("shingle"))
    overlaps = persist(
        exploded.join(broadcast_if_small(shared_shingles), "shingle", "left_semi")
        .groupBy("node")
        .agg((count("*") / F.max("size")).alias("share"))
        .filter(col("share") >= threshold)
    )
    subgroup = when(1 / (2 / col("share") - 1) >= threshold, col("component"))
    return members.join(broadcast_if_small(overlaps), "node").withColumn(
        "party", subgroup
    )


def _is_outside_main_group() -> Column:
    return ~col("party").eqNullSafe(col("main"))


def _plan_chunks(
    members: DataFrame, config: SimilarityConfig, persist: Materializer
) -> DataFrame:
    """Compute chunk counts for each candidate group that has multiple subgroups.

    ``main`` is the largest subgroup, ``settled`` is its chunk count, and ``loose`` is the chunk
    count for all other members.
    """
    sizes = members.groupBy("pivot", "party").count()
    largest = sizes.groupBy("pivot").agg(
        expr("max(struct(count, party)).party AS main")
    )
    plans = (
        members.join(broadcast_if_small(persist(largest)), "pivot")
        .groupBy("pivot", "main")
        .agg(
            _chunks(config, _is_outside_main_group()).alias("loose"),
            _chunks(config, ~_is_outside_main_group()).alias("settled"),
        )
    )
    return persist(plans.filter("loose > 0"))


def _assign_pairwise_tiles(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Assign tiles that pair each member outside a planned group's main subgroup with all others."""
    is_outside_main = _is_outside_main_group()
    node_hash = xxhash64("node", "pivot")
    chunk = when(is_outside_main, pmod(node_hash, "loose")).otherwise(
        col("loose") + pmod(node_hash, "settled")
    )
    num_target_chunks = col("loose") + when(is_outside_main, col("settled")).otherwise(
        0
    )
    return (
        members.join(broadcast_if_small(plans), "pivot")
        .withColumn("chunk", chunk)
        .withColumn("to", explode(sequence(lit(0), num_target_chunks - 1)))
        .withColumn(
            "tile", expr("least(chunk, to) * (loose + settled) + greatest(chunk, to)")
        )
        .select("pivot", "tile", "node", "bands", "component")
    )


def _verify_candidates(
    assignments: DataFrame, node_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between matching components. Each tile emits fewer edges than it has members."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        data, offsets = flatten_bytes(tile["shingles"].combine_chunks())
        hashes_by_text = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        shingle_counts = [
            probminhash.ShingleCounts(*np.unique(hashes, return_counts=True))
            for hashes in hashes_by_text
        ]
        new_labels = _merge(
            old_labels,
            shingle_counts,
            tile["bands"].to_numpy(),
            config.threshold - _EPSILON,
        )
        return pa.table(
            {
                "one": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    tiles = assignments.join(node_shingles, "node").groupBy("pivot", "tile")
    return tiles.applyInArrow(find_edges, "one long, other long")


def _merge(
    components: np.ndarray,
    shingle_counts: list[probminhash.ShingleCounts],
    bands: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return component labels after merging a tile's matches, skipping already connected pairs."""
    may_match = probminhash.similarity_upper_bounds(shingle_counts) >= threshold
    candidates = np.triu(may_match & ((bands[:, None] & bands) != 0), 1)
    labels = components.copy()
    for i in np.flatnonzero(candidates.any(axis=1)):
        for j in np.flatnonzero(candidates[i] & (labels != labels[i])):
            low, high = sorted((labels[i], labels[j]))
            if (
                low != high
                and probminhash.probability_jaccard(
                    shingle_counts[i], shingle_counts[j]
                )
                >= threshold
            ):
                labels[labels == high] = low
    return labels
