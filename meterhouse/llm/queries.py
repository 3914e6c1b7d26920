"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from meterhouse.llm.corpus import read_with_min_partitions, read_table, sanitize_text
from meterhouse.llm.decontamination import find_leaks
from meterhouse.llm.html_text import with_main_text
from meterhouse.llm.language import fit_language_model, identify_language
from meterhouse.llm.license_texts import FAMILY_NAMES, TEMPLATES
from meterhouse.llm.licenses import find_licenses
from meterhouse.llm.near_duplicates import find_duplicate_clusters
from meterhouse.llm.packing import pack_documents
from meterhouse.llm.sharding import assign_shards, build_uniform_layout, get_shard_id
from meterhouse.llm.token_counts import count_tokens
from meterhouse.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from meterhouse.llm.vector_search import quantize_embeddings, top_inner_products

CONTEXT_TOKENS = 1024
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
NUM_FOLDS = 5
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the redundant ones."""
    return find_duplicate_clusters(
        read_with_min_partitions(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and its length in characters."""
    pages = with_main_text(read_with_min_partitions(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    return count_tokens(read_with_min_partitions(spark, data_dir, "documents")).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shard manifest, including each document's assignment if one shard were added."""
    assigned = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        build_uniform_layout(NUM_SHARDS),
    )
    return assigned.select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        crc32(sanitize_text(col("text")).cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        get_shard_id(col("doc_id"), build_uniform_layout(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family match positions, all labels and best match score."""
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    scanned = find_licenses(
        read_with_min_partitions(spark, data_dir, "documents")
    ).withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(family_ids))
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item and return the item, span and similarity."""
    docs = read_with_min_partitions(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(query_vectors, vectors, NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(fold != 0)
    )
    predictions = identify_language(
        read_with_min_partitions(spark, data_dir, "documents"), model
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a packing manifest with each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_with_min_partitions(spark, data_dir, "documents"), CONTEXT_TOKENS
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def _text_bytes() -> Column:
    return octet_length(sanitize_text(col("text"))).cast("long")
