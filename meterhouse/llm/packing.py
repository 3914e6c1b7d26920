"""Pack tokenized documents into training sequences using minimum bin slack.

Documents are tokenized once and split into full windows plus a remainder. Only the histogram of
piece lengths is collected to the driver, so a corpus of any size is a single bin-packing problem.
Each piece's position is then derived from its length and its index among pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    repeat,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from meterhouse.llm.batches import (
    ChunkCache,
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    iter_row_slices,
)
from meterhouse.llm.bin_slack import Placement, plan_bins
from meterhouse.llm.byte_pairs import BytePairs
from meterhouse.llm.corpus import (
    BroadcastValue,
    select_with_digest,
    limit_arrow_batch_size,
    create_literal_table,
)
from meterhouse.llm.token_ids import TOKEN_ID_DTYPE, ChunkEncoder
from meterhouse.operators.ordering import compute_block_offsets
from meterhouse.scratch import materialize_lookup, materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, number long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split each ``text`` into pieces and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``ids`` as little-endian 32-bit integers, and its ``sequence_id``
    and ``offset``, both contiguous from 0.

    ``end_id`` is appended to every document, so null or empty text yields only that id. Rows with
    a null or duplicate ``doc_id`` are separate documents, and empty input gives empty output. A
    remainder is split further only if its sequence's padding fraction would otherwise exceed
    ``max_padding``, so only the last sequence can exceed it. Pieces of equal length are placed in
    input order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = materialize(
        _tokenize_into_pieces(docs, capacity, end_id, BytePairs.load(tokenizer_path))
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = plan_bins(histogram, capacity, int(capacity * max_padding))
    # Full windows need only one offset per block, so they avoid a shuffle even if remainders don't.
    is_full = col("length") == capacity
    numbered = _assign_global_numbers(pieces.filter(is_full)).unionByName(
        _assign_global_numbers(pieces.filter(~is_full))
    )
    return _split_at_sequence_boundaries(_assign_positions(numbered, plan), capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble :func:`pack_documents` output into one row per sequence for a data loader.

    Returns ``sequence_id``, the ``doc_ids`` and ``lengths`` of its pieces in order, and ``ids``,
    padded to ``capacity`` unless the token count is a power of two. Full windows are not shuffled.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    is_full = col("length") == capacity
    full_windows = pieces.filter(is_full).select(
        "sequence_id", array(piece).alias("pieces")
    )
    remainders = (
        pieces.filter(~is_full)
        .groupBy("sequence_id")
        .agg(array_sort(collect_list(piece)))
    )
    sequences = full_windows.union(remainders).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
    )
    num_tokens = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("int")
    pad_length = when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens)
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return sequences.withColumn("ids", concat("ids", padding))


def _tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: BytePairs
) -> DataFrame:
    """Tokenize documents into full windows and remainders, numbered per ``block`` and length."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = BroadcastValue(docs.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = ChunkCache(ChunkEncoder(broadcast_tokenizer.value))
        length_counts = Counter()
        for batch in iter_row_slices(batches):
            chunks = broadcast_tokenizer.value.chunks(batch["text"])
            encoded = encode(chunks.distinct).cast(pa.large_binary())
            data, chunk_offsets = flatten_bytes(encoded.take(chunks.codes))
            text_offsets = chunk_offsets[chunks.bounds] // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(TOKEN_ID_DTYPE), text_offsets[1:], end_id)
            token_counts = np.diff(text_offsets) + 1
            piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
            doc_idx = offsets_to_segment_ids(piece_offsets)
            start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
            length = np.minimum(token_counts[doc_idx] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary_array(ids, sizes_to_offsets(length)),
                    "number": list(
                        _enumerate_by_length(length.tolist(), length_counts)
                    ),
                }
            )

    pieces = (
        select_with_digest(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, _PIECES_SCHEMA)
    )
    return pieces.withColumn("block", spark_partition_id())


def _enumerate_by_length(
    lengths: list[int], length_counts: Counter[int]
) -> Iterator[int]:
    for length in lengths:
        yield length_counts[length]
        length_counts[length] += 1


def _assign_global_numbers(pieces: DataFrame) -> DataFrame:
    """Make ``number`` global across blocks without sorting, however skewed the lengths are."""
    offsets = compute_block_offsets(pieces, ["length"], {"pieces": "1"}).drop(
        "pieces_overall"
    )
    joined = pieces.join(materialize_lookup(offsets), ["length", "block"])
    return joined.withColumn("number", col("pieces_before") + col("number"))


def _assign_positions(pieces: DataFrame, plan: list[Placement]) -> DataFrame:
    """Add ``position`` within the concatenated sequences. Plan size is bounded by the capacity."""
    fields = ", ".join(f"`{name}`: long" for name in Placement._fields)
    placements = create_literal_table(
        pieces.sparkSession, (entry._asdict() for entry in plan), fields
    )
    return (
        pieces.join(broadcast(placements), "length")
        .filter("number >= `first` AND number < `end`")
        .withColumn("nth", col("number") - col("first"))
        .selectExpr(
            "*",
            "origin + nth div together * stride + nth % together * length AS position",
        )
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    id_bytes = TOKEN_ID_DTYPE.itemsize
    return (
        pieces.withColumn(
            "fits", expr(f"least(length, {capacity} - position % {capacity})")
        )
        .withColumn(
            "skip", expr("explode(if(fits < length, array(0L, fits), array(0L)))")
        )
        .withColumn("length", expr("if(skip = 0, fits, length - fits)"))
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            "doc_tokens",
            f"substring(ids, int(skip * {id_bytes} + 1), int(length * {id_bytes})) AS ids",
            f"(position + skip) div {capacity} AS sequence_id",
            f"(position + skip) % {capacity} AS offset",
        )
    )
