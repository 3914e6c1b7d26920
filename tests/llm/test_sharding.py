"""Tests for shard balance, assignment stability and slot numbering."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from meterhouse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    get_shard_id,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_rows

NUM_KEYS = 40_000


def count_shard_reassignments(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    shards_df = spark.range(NUM_KEYS).select(
        *(get_shard_id(col("id"), layout) for layout in (old_layout, new_layout))
    )
    return Counter(
        pair
        for pair in collect_rows(shards_df.toDF("old", "new"))
        if pair[0] != pair[1]
    )


def test_distributes_rows_by_shard_weight(spark):
    layout = [Shard("eu", "a", 0, 1), Shard("eu", "a", 1, 3), Shard("eu", "b", 7, 2)]
    layout += [Shard("us", "a", 3, 4), Shard("us", "c", 4, 0)]
    counts = Counter(
        collect_rows(
            spark.range(NUM_KEYS).select(get_shard_id(col("id"), layout).alias("shard"))
        )
    )
    fractions = {shard: count / NUM_KEYS for (shard,), count in counts.items()}
    assert fractions == pytest.approx({0: 0.1, 1: 0.3, 7: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    reassignments = count_shard_reassignments(
        spark, build_uniform_layout(8), build_uniform_layout(9)
    )
    assert {new for _, new in reassignments} == {8}
    assert reassignments.total() / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    layout = build_uniform_layout(12)
    reweighted_layout = [layout[0]._replace(weight=2), *layout[1:]]
    for old, new in count_shard_reassignments(spark, layout, reweighted_layout[::-1]):
        assert any(new < subtree_size <= old for subtree_size in (1, 2, 4))


def test_assigns_contiguous_slots_and_preserves_rows(spark):
    edge_case_rows = [
        (None, "a"),
        (None, "a"),
        (5, "again"),
        (-1, "x" * 2_000_000),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = make_documents_df(
        spark, edge_case_rows + [(n, "copy") for n in range(100, 600)]
    )
    sharded_df = assign_shards(
        docs_df.selectExpr("*", "'x' AS shard", "'y' AS slot"), build_uniform_layout(3)
    )
    shard_sizes = Counter(shard for (shard,) in collect_rows(sharded_df, "shard"))
    assert collect_rows(sharded_df, "shard", "slot") == [
        (n, slot) for n in range(3) for slot in range(shard_sizes[n])
    ]
    assert collect_rows(sharded_df.drop("shard", "slot")) == collect_rows(docs_df)
    assert assign_shards(
        make_documents_df(spark, []), build_uniform_layout(3)
    ).isEmpty()


def test_written_row_order_is_independent_of_partitioning(spark, tmp_path):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    ids_df, other_ids_df = (
        session.range(300).toDF("doc_id") for session in (spark, other_session)
    )
    write_shards(
        assign_shards(ids_df, build_uniform_layout(2)),
        f"{tmp_path}/out",
        rows_per_file=50,
    )
    files = sorted((tmp_path / "out").glob("shard=*/part=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    expected = collect_rows(
        assign_shards(other_ids_df, build_uniform_layout(2)), "shard", "slot", "doc_id"
    )
    assert written_ids == [doc_id for *_, doc_id in expected] and len(files) > 5


@pytest.mark.parametrize("layout", [[], [Shard("a", "a", 0), Shard("b", "b", 0)]])
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        get_shard_id(lit(1), layout)
