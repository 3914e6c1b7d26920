"""End-to-end pipeline test on a synthetic corpus with a known outcome for each row."""

import pytest

import corpus_pipeline
from tests.llm.samples import replace_words, generate_words, add_conflicting_columns
from tests.support import collect_rows, make_df

ITEM = generate_words(1, 30)
STORY = generate_words(2, 600)
RETAINED_DOCS = [
    (1, STORY, "xx"),
    (2, generate_words(3, 80), None),
    (3, generate_words(5, 9), "xx"),
    (None, generate_words(4, 50), "xx"),
]
DROPPED_DOCS = [
    (1, STORY, "xx"),
    (4, STORY, "xx"),
    (5, replace_words(STORY, 7, 300), "xx"),
    (6, generate_words(6, 50) + replace_words(ITEM, 12), "xx"),
    (7, ["123", "?!"], "xx"),
    (8, None, None),
]


@pytest.mark.parametrize(
    ("kept", "dropped"), [(RETAINED_DOCS, DROPPED_DOCS), ([], [])], ids=["odd", "empty"]
)
def test_applies_each_stage_and_packs_remaining_documents(
    spark, tmp_path, kept, dropped
):
    rows = [
        (doc_id, words and " ".join(words), lang)
        for doc_id, words, lang in dropped + kept
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", [(0, " ".join(ITEM))])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    token_totals = collect_rows(chunks_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert {doc_id for doc_id, *_ in token_totals} == {doc_id for doc_id, *_ in kept}
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )
