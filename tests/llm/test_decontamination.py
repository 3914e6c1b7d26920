"""Tests for benchmark decontamination, using synthetic items embedded in synthetic documents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse import scratch
from meterhouse.llm.alignment import GAP, MATCH, MISMATCH, align
from meterhouse.llm.bloom import BloomFilter
from meterhouse.llm.decontamination import (
    _merge_overlaps,
    _Reaches,
    drop_leaks,
    find_leaks,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
)
from tests.support import collect_rows, make_df

ITEM = generate_words(1, 24)
LONG_ITEM = generate_words(2, 300)
WORD_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def best_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else -MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - GAP, scores[i + 1, j] - GAP
        )
    return scores.max()


@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_alignment_matches_full_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).selectExpr("xxhash64(id)")
    probes = hashes_df.toArrow()[0].to_numpy().view(np.uint64)
    hits = BloomFilter.of(spark.range(50_000).selectExpr("xxhash64(id)")).passing(
        probes
    )
    assert hits[:50_000].tolist() == list(range(50_000)) and len(hits) < 50_010


def test_long_item_widens_search_radius_only_for_its_own_seeds(spark):
    ngram_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 4)
    short_hash, long_hash, shared_hash, _ = ngram_hashes.tolist()
    seeds = [
        (short_hash, 20),
        (long_hash, 5000),
        (shared_hash, 30),
        (shared_hash, 5000),
    ]
    radius_index = _Reaches.of(make_df(spark, "gram long, size int", seeds))
    hits, radii = radius_index.find(ngram_hashes.view(np.uint64))
    assert (hits.tolist(), radii.tolist()) == ([0, 1, 2], [90, 15_000, 15_000])


@given(st.dictionaries(st.integers(0, 99), st.integers(1, 30), min_size=1, max_size=8))
def test_merge_overlaps_returns_disjoint_union_of_intervals(radius_by_position):
    positions, radii = np.array(sorted(radius_by_position.items())).T
    group_offsets, starts, ends = _merge_overlaps(positions - radii, positions + radii)
    expected = {
        i
        for pos, radius in radius_by_position.items()
        for i in range(pos - radius, pos + radius)
    }
    assert [i for span in map(range, starts, ends) for i in span] == sorted(expected)
    assert (np.repeat(starts, np.diff(group_offsets)) <= positions - radii).all()
    assert (np.repeat(ends, np.diff(group_offsets)) >= positions + radii).all()


@pytest.mark.parametrize("broadcasts", [True, False], ids=["broadcast", "shuffled"])
def test_finds_exact_edited_and_partial_copies_but_not_short_phrases(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    filler = generate_words(3, 100_000)
    texts = {
        1: filler[:5] + [f"{word.upper()}," for word in ITEM] + filler[:5],
        2: replace_words(ITEM, 3, 7, 11, 15, 19),
        3: ITEM[:8] + ["so", "to", "say"] + ITEM[8:15] + ITEM[17:],
        4: filler + replace_words(ITEM, 9) + filler + ITEM + filler[:2000] + ITEM,
        5: LONG_ITEM[100:113],
        6: LONG_ITEM[100:112],
        7: ITEM[:11],
        8: ITEM[11:18] + filler[:50] + ITEM[18:],
        9: ITEM[::-1],
    }
    benchmark_df = make_benchmark_df(spark, [(0, ITEM), (1, LONG_ITEM)])
    assert collect_rows(
        find_leaks(make_documents_df(spark, texts.items()), benchmark_df)
    ) == [
        (1, 0, 5, 28, 48, 1.0),
        (2, 0, 0, 23, 33, 33 / 48),
        (3, 0, 0, 24, 39, 39 / 48),
        (4, 0, 200_024, 200_047, 48, 1.0),
        (5, 1, 0, 12, 26, 26 / 600),
    ]


def test_keeps_seeds_for_common_word_items_and_high_frequency_items(spark):
    common_words = "to be or not to be that is it"
    rows = [(n, replace_words(ITEM, 5, 12, mark=f"v{n}x")) for n in range(300)]
    rows += [
        (300, common_words),
        (301, " ".join(f"{word} x" for word in common_words.split() * 20_000)),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(0, ITEM), (1, common_words)]),
    )
    assert collect_rows(leaks_df, "doc_id", "item_id") == [
        (n, 0) for n in range(300)
    ] + [(300, 1)]


@pytest.mark.parametrize("sharing, broadcasts", [(17, True), (70, False)])
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, sharing, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    passage = generate_words(4, 100)
    filler = generate_words(5, 7)
    benchmark_df = make_benchmark_df(
        spark, [(n, passage + generate_words(100 + n, 10)) for n in range(sharing)]
    )
    docs_df = make_documents_df(spark, [(1, filler + passage + filler), (2, filler)])
    assert collect_rows(find_leaks(docs_df, benchmark_df)) == [
        (1, n, 7, 106, 200, 200 / 220) for n in range(sharing)
    ]
    assert collect_rows(drop_leaks(docs_df, benchmark_df), "doc_id") == [(2,)]


def test_partial_match_of_duplicated_item_is_reported_for_each_id(spark):
    starts = range(0, 280, 20)
    docs_df = make_documents_df(
        spark, [(start, LONG_ITEM[start : start + 13]) for start in starts]
    )
    items = [(n, LONG_ITEM) for n in range(17)] + [
        (0, LONG_ITEM),
        (1, LONG_ITEM + ITEM),
    ]
    leaks = collect_rows(
        find_leaks(docs_df, make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
        "score",
    )
    assert leaks == [(start, n, 26) for start in starts for n in range(17)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "yes sir"),
        (20, "yes sir"),
        (None, "fine"),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (20, ITEM), (20, ITEM), (None, ITEM)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, ITEM), (None, ITEM), (1, None), (2, ""), (3, "Yes, sir")]
    )
    assert collect_rows(drop_leaks(docs_df, benchmark_df)) == collect_rows(
        make_documents_df(spark, clean_rows)
    )


def test_empty_tables(spark):
    assert find_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, [(0, ITEM)])
    ).isEmpty()
    assert (
        drop_leaks(
            make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
