"""Detect benchmark items in training text, even if reworded, by seed-and-extend local alignment.

An item's *seeds* are its rare word n-grams. Rarity is estimated from corpus-wide unigram counts
rather than the frequency of the n-gram itself, so an item that leaked into a million documents
keeps its seeds, as does a passage shared by many items. Passages around seed hits are joined to the
matching items and aligned with them, once per distinct item word sequence. Text without a seed is
never shuffled, and both tables may be large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from meterhouse.llm.alignment import MATCH, align
from meterhouse.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    to_long_list_array,
    iter_row_slices,
    iter_text_slices,
)
from meterhouse.llm.bloom import BloomFilter
from meterhouse.llm.corpus import (
    BroadcastValue,
    select_with_digest,
    limit_arrow_batch_size,
    anti_join_keys,
    sanitize_text,
)
from meterhouse.llm.words import (
    rolling_hashes,
    hash_distinct_words,
    split_words,
    hash_words,
)
from meterhouse.scratch import Materializer, broadcast_if_small, materialize, workspace
from meterhouse.session import get_target_parallelism

# An alignment with a positive score is shorter than this multiple of the item's length.
_SEED_EXTENSION_FACTOR = 3
# Added to the total word count, so that a word only counts as common given enough evidence.
_SMOOTHING_WORDS = 1_000_000
# Target number of items per salted join key when many items share a seed.
_ITEMS_PER_SALT = 16


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    An n-gram of ``seed_words`` words is rare if the probability of its words co-occurring by chance
    is below ``2 ** -seed_bits``, regardless of how many items contain it. An item's ``min_seeds``
    rarest n-grams are always seeds.

    A leak must score at least as high as an exact copy of the fraction ``min_share`` of its item.
    That required length is capped at ``enough_words`` words and is at least ``min_words``, or the
    whole item if it is shorter.
    """

    seed_words: int = 3
    seed_bits: float = 24
    min_seeds: int = 8
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13


class _Reaches(NamedTuple):
    """Lookup of the context radius, in words, needed around a seed to align its items.

    Items within a factor of two in length form a tier, so a long item widens only the passages
    around its own seeds. ``seeds`` contains each seed both unsalted and XORed with its tiers' salts.
    """

    seeds: BloomFilter
    tiers: list[tuple[int, int]]

    @classmethod
    def of(cls, seeds: DataFrame) -> "_Reaches":
        salted = seeds.selectExpr(
            "*", "shiftrightunsigned(xxhash64(ceil(log2(size))), 1) AS salt"
        )
        max_sizes = salted.groupBy("salt").agg(F.max("size")).collect()
        keys = salted.selectExpr("explode(array(gram, gram ^ salt))")
        return cls(
            BloomFilter.of(keys),
            sorted((_SEED_EXTENSION_FACTOR * size, salt) for salt, size in max_sizes),
        )

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of probable seeds and an upper bound on the radius each one needs."""
        hits = self.seeds.passing(ngrams)
        radii = np.zeros(len(hits), np.int64)
        for tier_radius, salt in self.tiers:
            radii[self.seeds.passing(ngrams[hits] ^ np.uint64(salt))] = tier_radius
        return hits[radii > 0], radii[radii > 0]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document and benchmark item with an exact, edited or partial match.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. The result has
    both ids, the best alignment's ``score``, its ``similarity`` (1 for a full copy), and its
    zero-based ``first_word`` and ``last_word`` in the document. Ties go to the earliest match.

    Matching ignores case and punctuation. Null texts and items shorter than a seed never match.
    Duplicate rows are reported once, null ids are treated like any other id, and an empty input
    produces an empty result.
    """
    return _detect_leaks(docs, benchmark, thresholds).drop("digest")


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop rows whose own text is flagged by :func:`find_leaks`, leaving the rest unchanged."""
    return anti_join_keys(docs, _detect_leaks(docs, benchmark, thresholds))


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    corpus = select_with_digest(docs)
    with workspace() as materializer:
        hashed_items = materializer(
            _hash_benchmark_items(benchmark, thresholds.seed_words)
        )
        item_ids = materializer(hashed_items.select("item", "item_id").distinct())
        items = materializer(hashed_items.drop("item_id").dropDuplicates(["item"]))
        seeds = materializer(
            _select_seeds(items, materializer(_count_words(corpus, items)), thresholds)
        )
        passages = materializer(
            _extract_candidate_passages(
                corpus, _Reaches.of(seeds), thresholds.seed_words
            )
        )
        seed_matches = materializer(
            _join_passages_to_seeds(passages, seeds, materializer)
        )
        candidates = passages.join(broadcast_if_small(seed_matches), "passage").join(
            broadcast_if_small(items.select("item", "size", "packed")), "item"
        )
        return materialize(
            _select_best_leaks(_align_candidates(candidates), item_ids, thresholds)
        )


def _hash_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Hash each item's words and n-grams. Identical word sequences share the same ``item`` key."""

    @arrow_udf("words array<long>, grams array<long>, packed binary")
    def hash_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            hashes, offsets = hash_words(texts)
            ngrams = rolling_hashes(np.pad(hashes, (0, ngram_size - 1)), ngram_size)
            yield pa.StructArray.from_arrays(
                [
                    to_long_list_array(hashes, offsets),
                    to_long_list_array(ngrams, offsets),
                    to_binary_array(hashes, offsets),
                ],
                ["words", "grams", "packed"],
            )

    return (
        benchmark.select(
            "item_id", hash_texts(sanitize_text(benchmark["text"])).alias("hashed")
        )
        .select("item_id", "hashed.*")
        .withColumns({"item": unhex(sha2("packed", 256)), "size": F.size("words")})
    )


def _count_words(corpus: DataFrame, items: DataFrame) -> DataFrame:
    """Count the items' words in the corpus. The null ``word`` row holds the total word count."""
    word_filter = BloomFilter.of(items.select(explode("words")))
    broadcast_filter = BroadcastValue(corpus.sparkSession, word_filter)

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            words = split_words(batch["text"])
            hashes = hash_distinct_words(words)
            hits = broadcast_filter.value.passing(hashes)
            counts = np.bincount(words.codes)[hits]
            yield pa.record_batch({"word": hashes[hits].view(np.int64), "n": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [len(words.codes)]}
            )

    partial_counts = corpus.select("text").mapInArrow(
        count_partition_words, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _select_seeds(
    items: DataFrame, counts: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Return the rare n-grams of each ``item``, along with the item's ``size``."""
    total_words = (
        sum(row.n for row in counts.filter("word IS NULL").collect()) + _SMOOTHING_WORDS
    )
    word_bits = log2(total_words / (coalesce("n", lit(0)) + 1))
    ngram_window = (
        Window.partitionBy("item")
        .orderBy("at")
        .rowsBetween(0, thresholds.seed_words - 1)
    )
    ngrams = (
        items.selectExpr(
            "item", "size", "posexplode(arrays_zip(words, grams)) AS (at, here)"
        )
        .selectExpr("item", "size", "at", "here.words AS word", "here.grams AS gram")
        .join(broadcast_if_small(counts), "word", "left")
        .withColumn("bits", F.sum(word_bits).over(ngram_window))
        .filter(col("at") + thresholds.seed_words <= col("size"))
        .groupBy("item", "size", "gram")
        .agg(F.max("bits").alias("bits"))
    )
    rarity_window = Window.partitionBy("item").orderBy(desc("bits"), "gram")
    is_rare = col("bits") >= thresholds.seed_bits
    ranked = ngrams.withColumn("place", row_number().over(rarity_window))
    seeds = ranked.filter(is_rare | (col("place") <= thresholds.min_seeds))
    return seeds.select("gram", "item", "size")


def _extract_candidate_passages(
    corpus: DataFrame, radius_lookup: _Reaches, ngram_size: int
) -> DataFrame:
    """Extract the passages surrounding probable seeds, along with the matching n-grams."""
    broadcast_lookup = BroadcastValue(corpus.sparkSession, radius_lookup)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            hashes, offsets = hash_words(batch["text"])
            ngrams = rolling_hashes(hashes, ngram_size)
            hits, radii = broadcast_lookup.value.find(ngrams)
            doc_idx = np.searchsorted(offsets, hits, "right") - 1
            within_doc = hits + ngram_size <= offsets[doc_idx + 1]
            hits = hits[within_doc]
            radii = radii[within_doc]
            doc_idx = doc_idx[within_doc]
            if not len(hits):
                continue
            run_offsets, starts, ends = _merge_overlaps(
                np.maximum(hits - radii, offsets[doc_idx]),
                np.minimum(hits + radii, offsets[doc_idx + 1]),
            )
            passage_doc_idx = doc_idx[run_offsets[:-1]]
            words = np.concatenate(
                [hashes[start:end] for start, end in zip(starts, ends)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(passage_doc_idx),
                    "digest": batch["digest"].take(passage_doc_idx),
                    "start": starts - offsets[passage_doc_idx],
                    "words": to_binary_array(words, sizes_to_offsets(ends - starts)),
                    "grams": to_long_list_array(ngrams[hits], run_offsets),
                    "places": to_long_list_array(hits - offsets[doc_idx], run_offsets),
                }
            )

    fields = "start long, words binary, grams array<long>, places array<long>"
    passages = corpus.mapInArrow(
        extract_passages, f"doc_id long, digest binary, {fields}"
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping intervals around ascending positions into run offsets, starts and ends."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(starts[1:] >= ends[:-1]) + 1, [len(starts)]]
    )
    return run_offsets, starts[run_offsets[:-1]], ends[run_offsets[1:] - 1]


def _join_passages_to_seeds(
    passages: DataFrame, seeds: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the first and last seed positions for each matching ``passage`` and ``item``.

    Seeds shared by many items are salted with a ``lane`` column to avoid join skew. Each item gets
    one salt and passages are replicated across all salts, so every pair is still produced.
    """
    salts_needed = ceil(count("*") / _ITEMS_PER_SALT).alias("lanes")
    hot_keys = broadcast_if_small(
        materializer(seeds.groupBy("gram").agg(salts_needed).filter("lanes > 1"))
    )
    num_salts = coalesce("lanes", lit(1))
    salted = seeds.join(hot_keys, "gram", "left").select(
        "gram", "item", pmod(xxhash64("item"), num_salts).alias("lane")
    )
    return (
        passages.selectExpr(
            "passage", "inline(arrays_zip(grams, places)) AS (gram, place)"
        )
        .join(hot_keys, "gram", "left")
        .withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
        .join(broadcast_if_small(materializer(salted)), ["gram", "lane"])
        .groupBy("passage", "item")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
    )


def _align_candidates(candidates: DataFrame) -> DataFrame:
    """Align each item with the part of the passage within the context radius of its seed hits.

    Candidates are repartitioned to avoid skew, since a few passages may match very many items.
    """

    @arrow_udf("score long, start long, end long")
    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            align(
                np.frombuffer(item.as_py(), np.int64),
                np.frombuffer(passage.as_py(), np.int64),
            )
            for item, passage in zip(items, passages)
        ]
        return pa.array(
            alignments, pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))
        )

    radius = _SEED_EXTENSION_FACTOR * col("size")
    context_start = greatest(col("low") - radius, "start")
    offset = context_start - col("start")
    length = col("high") + radius - context_start
    context = substring("words", (8 * offset + 1).cast("int"), (8 * length).cast("int"))
    return (
        candidates.withColumns({"origin": context_start, "near": context})
        .select(
            "doc_id", "digest", "passage", "item", "size", "packed", "origin", "near"
        )
        .repartition(get_target_parallelism(candidates.sparkSession), "passage", "item")
        .withColumn("found", align_batch("packed", "near"))
    )


def _select_best_leaks(
    aligned: DataFrame, item_ids: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Return the top-scoring leak per document and ``item_id``. An id may map to several texts."""
    size = col("size")
    required_words = greatest(
        least(size * thresholds.min_share, lit(thresholds.enough_words)),
        least(size, lit(thresholds.min_words)),
    )
    leak = struct(
        (-col("found.score")).alias("worse"),
        (col("origin") + col("found.start")).alias("first_word"),
        (col("origin") + col("found.end") - 1).alias("last_word"),
        "found.score",
        (col("found.score") / (MATCH * size)).alias("similarity"),
    )
    best_leak = F.min(when(col("found.score") >= MATCH * required_words, leak)).alias(
        "leak"
    )
    leaks = (
        aligned.groupBy("doc_id", "digest", "item")
        .agg(best_leak)
        .filter("leak IS NOT NULL")
    )
    return (
        leaks.join(broadcast_if_small(item_ids), "item")
        .groupBy("doc_id", "digest", "item_id")
        .agg(F.min("leak").alias("leak"))
        .select("doc_id", "digest", "item_id", "leak.*")
        .drop("worse")
    )
