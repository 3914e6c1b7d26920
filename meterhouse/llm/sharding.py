"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child hashes the row key and its own name to an exponential variate whose rate
is its weight, and the smallest is selected (Weil et al., 2006). A child's value is independent of
its siblings, so when weights change, rows move only into or out of the subtrees that changed.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    get,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from meterhouse.operators.ordering import add_running_sums
from meterhouse.session import get_target_parallelism


class Shard(NamedTuple):
    """A shard's location in the tree. It receives rows in proportion to its ``weight``."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves rows from other regions to that region's existing shards.
    """
    racks = ((shard_id // shards_per_rack, shard_id) for shard_id in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", n)
        for rack, n in racks
    ]


def get_shard_id(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key, hashed as a string. Null is a valid key."""
    shards = [shard for shard in layout if shard.weight > 0]
    if not shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError("a layout needs distinct shard numbers and a positive weight")
    key_hash, node_idx, parents = xxhash64(key.cast("string")), lit(0), [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in shards:
            weights[shard[:depth]] += shard.weight
        node_idx = _select_child(
            key_hash, get(_build_child_lookup(parents, weights), node_idx)
        )
        parents = list(weights)
    return get(lit([shard_id for _, _, shard_id in parents]), node_idx)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's index within its shard, contiguous from 0.

    Slots are ordered by a hash of the key, giving each shard a reproducible pseudorandom order.
    Hash ranges are numbered in parallel, so no task sorts a whole shard. Rows with equal keys,
    including nulls and duplicate rows, share a shard and get adjacent slots in unspecified order.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty output.
    """
    sharded = df.withColumn("shard", get_shard_id(df[key], layout)).drop("slot")
    sort_hash = xxhash64(lit("slot"), sharded[key].cast("string"))
    range_bits = (4 * get_target_parallelism(df.sparkSession)).bit_length()
    blocks = sharded.select(
        struct("*").alias("row"),
        "shard",
        sort_hash.alias("draw"),
        shiftright(sort_hash, 64 - range_bits).alias("block"),
    )
    numbered = add_running_sums(
        blocks, ["shard"], ["draw", col("row")[key]], {"place": "1"}
    )
    return numbered.select("row.*", (col("place") - 1).alias("slot"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write :func:`assign_shards` rows to a new directory as ``shard=S/part=P``, sorted by slot."""
    parts = assigned.withColumn("part", expr(f"slot div {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _build_child_lookup(parents: list[tuple], weights: Counter) -> Column:
    """Build an array per parent of each child's ``seed``, ``weight`` and ``index`` in its level."""
    children = defaultdict(list)
    for index, (path, weight) in enumerate(weights.items()):
        seed = int.from_bytes(hashlib.sha256(repr(path).encode()).digest()[:7])
        children[path[:-1]].append(
            f"struct({seed}L AS seed, {weight}D AS weight, {index} AS index)"
        )
    child_arrays = (f"array({', '.join(children[parent])})" for parent in parents)
    return expr(f"array({', '.join(child_arrays)})")


def _select_child(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["seed"]), 12) + 0.5
        ) / 2.0**52
        score = -log(uniform) / child["weight"]
        return struct(score.alias("time"), child["index"].alias("index"))

    return array_min(transform(children, score_child))["index"]
