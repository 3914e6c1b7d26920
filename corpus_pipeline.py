"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes a
session, the remaining documents and that folder. Every stage except the last returns a subset of
its input rows unchanged, including any extra columns. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.corpus import read_with_min_partitions, read_table
from meterhouse.llm.decontamination import drop_leaks
from meterhouse.llm.language import fit_language_model, filter_by_language_score
from meterhouse.llm.near_duplicates import drop_near_duplicates
from meterhouse.llm.packing import assemble_sequences, pack_documents
from meterhouse.scratch import passes
from meterhouse.session import session_builder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised by a model fitted on the labelled documents.

    Filtering ignores a row's own label, null or not. Null text and text with no letters is dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks with a sequence and offset. Treat null as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents and return the packed chunks.

    Each filter stage's output is written as Parquet to the shared checkpoint folder, read by the
    next stage, and released once that stage has stored its own output.
    """
    docs = read_with_min_partitions(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with passes() as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = session_builder("corpus-pipeline").getOrCreate()
    assemble_sequences(run(session, sys.argv[1])).write.parquet(sys.argv[2])
