"""Tests for token counting and packing, using ``tokenizers`` as a reference and round-trip checks."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm.bin_slack import find_best_fill, plan_bins
from meterhouse.llm.byte_pairs import DEFAULT_TOKENIZER, BytePairs
from meterhouse.llm.packing import assemble_sequences, pack_documents
from meterhouse.llm.token_counts import count_merges, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_words,
)
from tests.support import collect_rows

FRAGMENTS = [
    *"ab1'sStd.,  \n\n\t\ré\u00a0\u2028\x1f霧<|",
    "'ll",
    " the",
    "<|endoftext|>",
    "\u180e",
]
HISTOGRAM_STRATEGY = st.dictionaries(st.integers(1, 20), st.integers(0, 5), max_size=4)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_stress_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ab" * 50_000,
        " " * 20_000,
        " ".join(generate_words(1, 50_000)),
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == 0


def test_token_counts_match_reference_tokenizer(spark, encode):
    rows = [*enumerate(make_stress_texts()), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(make_documents_df(spark, rows))
    expected = Counter((doc_id, len(encode(text))) for doc_id, text in rows)
    assert Counter(collect_rows(counts_df, "doc_id", "n_tokens")) == expected
    assert get_executed_plan(counts_df).count("Exchange") == get_executed_plan(
        make_documents_df(spark, rows)
    ).count("Exchange")


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no-rows", "no-text"])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_rows(count_tokens(make_documents_df(spark, texts)), "n_tokens") == [
        (0,)
    ] * len(texts)
    assert collect_rows(pack_documents(make_documents_df(spark, texts)), "ids") == [
        (bytes(4),)
    ] * len(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@given(HISTOGRAM_STRATEGY, st.integers(0, 40))
def test_best_fill_matches_brute_force_subset_sum(histogram, capacity):
    combinations = product(
        *(range(0, length * n + 1, length) for length, n in histogram.items())
    )
    fill = find_best_fill(histogram, capacity)
    assert sum(fill.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )
    assert fill <= Counter(histogram)


@given(HISTOGRAM_STRATEGY, st.integers(0, 20))
def test_bin_plan_places_every_chunk_once_without_overlap(histogram, max_slack):
    chunks, token_positions = [], []
    for placement in plan_bins(histogram, 20, max_slack):
        for i in range(placement.end - placement.first):
            bin_index, index_in_bin = divmod(i, placement.together)
            start = (
                placement.origin
                + bin_index * placement.stride
                + index_in_bin * placement.length
            )
            chunks.append((placement.length, placement.first + i))
            token_positions += range(start, start + placement.length)
    assert sorted(chunks) == sorted(
        (size, n) for size in histogram for n in range(histogram[size])
    )
    assert len(token_positions) == len(set(token_positions))


def test_bin_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**10) for length in range(1, 257)}
    assert len(plan_bins(histogram, 256, 5)) < 2000


def test_packing_round_trips_every_document(spark, encode):
    texts = make_stress_texts()
    chunks_df = pack_documents(make_documents_df(spark, enumerate(texts)), capacity=64)
    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids, sequence_id, offset in collect_rows(
        chunks_df
    ):
        assert (start, length) == (
            len(tokens_by_doc[doc_id, doc_tokens]),
            len(unpack_token_ids(ids)),
        )
        tokens_by_doc[doc_id, doc_tokens] += unpack_token_ids(ids)
        spans_by_sequence[sequence_id].append((offset, length))
    expected = [[*encode(text), 0] for text in texts]
    assert tokens_by_doc == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for sequence_id, spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) in (63, 64) or sequence_id == len(spans_by_sequence) - 1


def test_remainders_that_fill_a_sequence_are_not_split(spark):
    rows = [(None, " a" * (num_tokens - 1)) for num_tokens in (7, 7, 5, 5, 4, 4)]
    sequences_df = assemble_sequences(
        pack_documents(make_documents_df(spark, rows), 16), 16
    )
    assert collect_rows(sequences_df, "sequence_id", "lengths") == [
        (0, [7, 5, 4]),
        (1, [7, 5, 4]),
    ]


@pytest.mark.parametrize(
    ("copies", "last"), [(3, 16), (4, 8)], ids=["padded", "power-of-two"]
)
def test_remainders_that_do_not_fit_are_split_at_sequence_boundaries(
    spark, encode, copies, last
):
    chunks_df = pack_documents(make_documents_df(spark, [(1, " a" * 9)] * copies), 16)
    sequences = [
        unpack_token_ids(ids)
        for *_, ids in collect_rows(assemble_sequences(chunks_df, 16, pad_id=7))
    ]
    assert [len(ids) for ids in sequences] == [16] * (copies - 2) + [last]
    assert [token for ids in sequences for token in ids if token != 7] == [
        *encode(" a" * 9),
        0,
    ] * copies
