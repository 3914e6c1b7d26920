"""Tests for detecting license names and notices in synthetic documents."""

import random
import re

import pytest

from meterhouse import scratch
from meterhouse.llm.license_texts import FAMILY_NAMES, NOTICES, Template
from meterhouse.llm.licenses import WORD_PATTERN, find_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    get_executed_plan,
    generate_words,
)
from tests.support import collect_rows


def collect_match_spans(result_df) -> dict:
    fields = ("first_word", "last_word", "label", "similarity")
    return {
        doc_id: [tuple(match[name] for name in fields) for match in matches]
        for doc_id, matches in result_df.select("doc_id", "matches").collect()
    }


def brute_force_closest_spans(
    words: list[str], notice: list[str], max_edits: int
) -> list[tuple]:
    """Return (first word, last word, edit distance) for each locally best match, by brute force."""
    spans_by_end = {}
    for first in range(len(words)):
        row = list(range(len(notice) + 1))
        for last in range(first, min(first + len(notice) + max_edits, len(words))):
            prev_row, row = row, [row[0] + 1]
            for i, word in enumerate(notice):
                row.append(
                    min(
                        prev_row[i] + (word != words[last]),
                        prev_row[i + 1] + 1,
                        row[i] + 1,
                    )
                )
            if row[-1] <= max_edits:
                spans_by_end.setdefault(last, []).append((row[-1], first, -last))
    candidates = [min(spans) for spans in spans_by_end.values()]
    return sorted(
        (a[1], -a[2], a[0])
        for a in candidates
        if not any(
            b < a and abs(a[1] - b[1]) + abs(a[2] - b[2]) <= a[0] + b[0]
            for b in candidates
        )
    )


def test_finds_license_names_at_exact_word_offsets(spark):
    rng = random.Random(1)
    vocabulary = "CC by cc-BY MIT License apache gnu General_Public license mİt LİCENSE licenseé".split()
    texts = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 3000]
    texts += [" ".join(generate_words(1, 100_000)) + " GNU general public\nlicense"]
    result_df = find_licenses(make_documents_df(spark, enumerate(texts)), FAMILY_NAMES)
    matches = collect_match_spans(result_df)
    word_counts = dict(collect_rows(result_df, "doc_id", "n_words"))
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        expected = [
            (start, start + len(name.split()) - 1, label, 1.0)
            for start in range(len(words))
            for label, name, _ in FAMILY_NAMES
            if words[start : start + len(name.split())] == name.split()
        ]
        assert (word_counts[doc_id], matches[doc_id]) == (len(words), expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    notice = generate_words(2, 40)
    filler = generate_words(3, 7)
    texts = {
        1: filler + notice + filler,
        2: filler + notice[:10] + ["one", "two"] + notice[10:25] + notice[26:],
        3: replace_words(notice, 1, 20, 22, 38),
        4: replace_words(notice, *range(3, 40, 4)),
        5: notice[:20],
        6: notice[20:] + notice[:20],
        7: notice + notice,
        8: notice[8:],
    }
    result_df = find_licenses(
        make_documents_df(spark, texts.items()),
        [Template("own", " ".join(notice), 0.8)],
    )
    assert collect_match_spans(result_df) == {
        1: [(7, 46, "own", 1.0)],
        2: [(7, 47, "own", 1 - 3 / 40)],
        3: [(0, 39, "own", 0.9)],
        4: [],
        5: [],
        6: [],
        7: [(0, 39, "own", 1.0), (40, 79, "own", 1.0)],
        8: [(0, 31, "own", 0.8)],
    }


def test_matches_each_standard_notice_with_an_inserted_word(spark):
    texts = [notice.text.replace(" ", " truly ", 1) for notice in NOTICES]
    matches = collect_match_spans(
        find_licenses(make_documents_df(spark, enumerate(texts)))
    )
    for doc_id, notice in enumerate(NOTICES):
        assert any(
            label == notice.label and 0.8 < score < 1
            for *_, label, score in matches[doc_id]
        )


def test_edits_before_first_seed_hit_are_counted_exactly(spark):
    text = (
        "Redistribution and usage in source or binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    )
    result_df = find_licenses(
        make_documents_df(spark, [(1, text), (1, text), (None, text)])
    )
    assert collect_match_spans(result_df) == dict.fromkeys(
        [1, None], [(0, 20, "bsd", 1 - 2 / 21)]
    )
    assert result_df.count() == 3


@pytest.mark.parametrize("broadcasts", [True, False], ids=["broadcast", "shuffled"])
def test_clustered_edits_match_brute_force_edit_distance(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    rng = random.Random(2)
    notices = {
        "long": generate_words(4, 30),
        "short": generate_words(5, 5),
        "repeating": rng.choices("abc", k=15),
    }
    texts = {}
    for doc_id, notice in enumerate([*notices.values()] * 50):
        texts[doc_id] = generate_words(6, rng.randrange(30))
        for _ in range(rng.randint(1, 3)):
            edited = list(notice)
            pos = rng.randrange(len(notice))
            for _ in range(rng.randint(1, len(notice) // 5 + 2)):
                edited[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
                pos = (pos + rng.randint(1, 3)) % len(edited)
            texts[doc_id] += edited + rng.choices(notice, k=rng.choice([0, 1, 12]))
    templates = [
        Template(label, " ".join(notice), 0.8) for label, notice in notices.items()
    ]
    matches = collect_match_spans(
        find_licenses(make_documents_df(spark, texts.items()), templates)
    )
    for doc_id, words in texts.items():
        assert matches[doc_id] == sorted(
            (first, last, label, 1 - edits / len(notice))
            for label, notice in notices.items()
            for first, last, edits in brute_force_closest_spans(
                words, notice, len(notice) // 5
            )
        )


def test_materialized_stages_avoid_python_udfs_and_cross_joins(spark, monkeypatch):
    plans, original_write = [], scratch._write

    def record_plan_and_write(df, path):
        plans.append(get_executed_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", record_plan_and_write)
    find_licenses(make_documents_df(spark, [(1, NOTICES[0].text)]))
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_handles_duplicate_rows_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "mit"),
        (None, "license"),
        (None, None),
    ]
    result_df = find_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert collect_rows(result_df) == [
        (None, 0, 0),
        (None, 1, 0),
        (1, 1, 0),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert find_licenses(make_documents_df(spark, [])).isEmpty()
