"""Tests for filtering documents by a key set that is too large to broadcast."""

from meterhouse import scratch
from meterhouse.llm.corpus import select_with_digest, semi_join_keys, anti_join_keys
from tests.llm.samples import make_documents_df
from tests.support import collect_rows, measure_shuffle_rows


def test_shuffles_only_documents_with_matching_ids(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.adaptive.enabled", "false")

    def materialize_documents(rows):
        conflicting_df = make_documents_df(no_broadcast_session, rows).selectExpr(
            "*", "1 AS word", "2 AS word_no"
        )
        return scratch.materialize(conflicting_df)

    matched_df = materialize_documents([(7, "listed"), (None, "listed")])
    unmatched_df = materialize_documents(
        [*((n, f"text {n}") for n in range(3000)), (None, None)]
    )
    docs_df = matched_df.union(unmatched_df)
    keys_df = scratch.materialize(select_with_digest(matched_df).drop("text"))
    assert 0 < max(measure_shuffle_rows(anti_join_keys(docs_df, keys_df))) <= 4
    assert collect_rows(anti_join_keys(docs_df, keys_df)) == collect_rows(unmatched_df)
    assert collect_rows(semi_join_keys(docs_df, keys_df)) == collect_rows(matched_df)
