"""Tests for the named queries, run against the sample tables."""

import html
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.llm import queries, statements
from meterhouse.llm.__main__ import main
from tests.support import collect_rows


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.01")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.license_scan, statements.LICENSE_FAMILY_MATCHES_SQL),
    ],
    ids=["urls", "vectors", "licenses"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected_df = spark.createDataFrame(pa.table(connection.sql(statement)))
    result_df = query(spark, folder).select(expected_df.columns)
    assert result_df.dtypes == expected_df.dtypes and collect_rows(
        result_df
    ) == collect_rows(expected_df)


def test_written_page_texts_match_article_blocks(spark, folder, tmp_path):
    expected = []
    for page in table(folder, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    main(["page_texts", folder, f"{tmp_path}/texts"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/texts")) == expected


def test_shard_manifest_describes_every_document(spark, folder):
    manifest_df = queries.document_shards(spark, folder)
    encoded_docs = [
        (doc["doc_id"], doc["text"].encode()) for doc in table(folder, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert collect_rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_rows(manifest_df, "shard", "grown_shard")) == {
        (old, new) for old in range(8) for new in (old, 8)
    }


def test_packing_preserves_token_counts_with_little_padding(spark, folder):
    token_counts = collect_rows(
        queries.token_counts(spark, folder).selectExpr("doc_id", "n_tokens + 1")
    )
    chunks_df = queries.packed_sequences(spark, folder)
    assert collect_rows(chunks_df.groupBy("doc_id").sum("length")) == token_counts
    assert (
        chunks_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.99 * 1024
    )


def test_leaks_include_every_verbatim_item(spark, folder):
    docs = table(folder, "documents")
    items = table(folder, "benchmark")
    exact_matches = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    leaks = set(
        collect_rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id")
    )
    assert exact_matches <= leaks and 0 < len(leaks) < 1.2 * len(exact_matches)


def test_language_predictions_are_accurate_on_holdout_set(spark, folder):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(folder, "documents")}
    predictions = collect_rows(
        queries.document_languages(spark, folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in predictions] == [
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert sum(
        labels[doc_id] == language for doc_id, language in predictions
    ) >= 0.98 * len(predictions)
