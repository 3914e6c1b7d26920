"""Detect license names and notices by diagonal voting, entirely in the JVM.

Every word n-gram is hashed and joined to the template n-grams. Each hit votes for its *diagonal*:
its position in the text minus its position in the template. An exact match puts all votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby
diagonals are merged. Spans with enough votes are verified by word-level edit distance.

Hits do not include the text. It is re-read for documents with a candidate span, and only those
documents are shuffled if there are too many spans to broadcast.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.corpus import (
    ascii_lower,
    create_literal_table,
    repeat_rows,
    sanitize_text,
)
from meterhouse.llm.license_texts import TEMPLATES, Template
from meterhouse.operators.matching import filter_possible_matches
from meterhouse.scratch import broadcast_if_small, is_broadcastable, materialize

# After ASCII lowercasing, a word is a sequence of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each edit distance matrix cell packs two values: edits * _EDIT_COST + the span's start position.
_EDIT_COST = 2**32


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each row of ``doc_id`` and ``text``.

    ``matches`` lists all occurrences in order, including overlapping ones. Each has a zero-based
    ``first_word`` and ``last_word``, the ``template`` index, its ``label`` and the ``similarity``
    (1 - word edits / template length). Null and empty texts have no words and no matches.
    Duplicate rows and rows with null ids are preserved, and empty input produces empty output.

    Two spans are the same occurrence if their endpoints differ in total by no more words than
    their combined edit count. The span with fewer edits is kept, with ties broken by earliest
    start and then by longest span.
    """
    records = [
        _build_template_record(index, template, ngram_size)
        for index, template in enumerate(templates)
    ]
    template_table = _create_template_table(docs.sparkSession, records)
    texts = docs.select("doc_id", sanitize_text(docs["text"]).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    hits = _find_ngram_hits(
        texts, template_table, sorted({record["width"] for record in records})
    )
    candidates = materialize(
        _merge_diagonals(hits).filter("template IS NULL OR votes >= min_votes")
    )
    # Templates that allow no edits need no verification: voting has already compared every word.
    exact_matches = candidates.filter("template IS NULL OR max_edits = 0").selectExpr(
        *_DOCUMENT_COLUMNS, "template", "rows", "low AS first_word", "0 AS edits"
    )
    fuzzy_matches = _verify_matches(
        _attach_span_context(texts, candidates.filter("max_edits > 0"), template_table)
    )
    verified = (
        exact_matches.unionByName(fuzzy_matches, allowMissingColumns=True)
        .join(
            broadcast(template_table.select("template", "label", "length")),
            "template",
            "left",
        )
        .withColumn("last_word", expr("coalesce(last_word, first_word + length - 1)"))
        .withColumn("similarity", expr("1 - edits / length"))
    )
    match = struct("first_word", "last_word", "template", "label", "similarity")
    matches_by_doc = verified.groupBy(*_DOCUMENT_COLUMNS).agg(
        array_sort(collect_set(when(isnotnull("similarity"), match))).alias("matches"),
        F.max(when(col("template").isNull(), col("rows"))).alias("copies"),
    )
    return repeat_rows(matches_by_doc, "copies").drop("text_hash")


def _build_template_record(index: int, template: Template, ngram_size: int) -> dict:
    """Tokenize a template and compute its match thresholds."""
    words = re.findall(WORD_PATTERN, template.text.translate(_ASCII_LOWER_TABLE))
    if not words:
        raise ValueError(f"the template for {template.label} has no words")
    max_edits = int(len(words) * (1 - template.min_similarity) + 1e-9)
    # Keep n-grams short enough that at least one still matches after the allowed edits.
    width = max(min(ngram_size, len(words) // (max_edits + 1)), 1)
    return {
        "template": index,
        "label": template.label,
        "words": words,
        "length": len(words),
        "width": width,
        "max_edits": max_edits,
        # Each edit invalidates at most ``width`` of the template's n-grams.
        "min_votes": max(len(words) - width + 1 - max_edits * width, 1),
    }


def _create_template_table(spark: SparkSession, records: list[dict]) -> DataFrame:
    if not 0 < sum(len(record["words"]) for record in records) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    schema = (
        "template: int, label: string, words: array<string>, length: int, "
        "width: int, max_edits: int, min_votes: int"
    )
    return create_literal_table(spark, records, schema)


def _hash_ngram(widths: list[int]) -> Column:
    """Hash the ``width`` elements of ``words`` starting at position ``at``."""
    word_exprs = (
        f"if({offset} < width, get(words, at + {offset}), NULL)"
        for offset in range(max(widths))
    )
    return expr(f"if(at >= 0, xxhash64(width, {', '.join(word_exprs)}), NULL)")


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _find_ngram_hits(
    texts: DataFrame, template_table: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the n-grams that match a template, plus a null-template sentinel row per document."""
    template_columns = ("template", "max_edits", "min_votes")
    ngram = "slice(words, greatest(at, 0) + 1, width)"
    template_ngrams = template_table.selectExpr(
        "*", "explode(sequence(0, length - width)) AS at"
    ).select(
        *template_columns,
        _hash_ngram(widths).alias("gram"),
        col("at").alias("template_at"),
        expr(ngram).alias("template_run"),
    )
    doc_ngrams = (
        texts.select("doc_id", "text_hash", _tokenize())
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS at")
        .select("*", explode(lit(widths)).alias("width"))
        .withColumn("gram", _hash_ngram(widths))
    )
    return (
        doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
        .filter(
            f"if(template IS NULL, at = -1 AND width = {widths[0]}, {ngram} = template_run)"
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            *template_columns,
            "at",
            "at - template_at AS diagonal",
        )
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into ``low``-``high`` ranges and sum ``votes``."""
    group_keys = (*_DOCUMENT_COLUMNS, "template", "max_edits", "min_votes")
    diagonals = hits.groupBy(*group_keys, "diagonal").agg(
        size(collect_set("at")).alias("votes"), count("*").alias("rows")
    )
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    starts_new_range = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    return (
        diagonals.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("apart", starts_new_range)
        .withColumn("run", count_if("apart").over(window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.sum("votes").alias("votes"),
            F.sum("rows").alias("rows"),
        )
    )


def _attach_span_context(
    texts: DataFrame, spans: DataFrame, template_table: DataFrame
) -> DataFrame:
    """Join each span to its template and its context words (``near``), starting at ``origin``.

    The context is padded by ``4 * max_edits`` words: a match lies within ``max_edits`` words of
    its diagonals, and any competing match for the same occurrence within another ``3 * max_edits``.
    """
    span = struct("template", "low", "high")
    spans_by_doc = materialize(
        spans.groupBy(*_DOCUMENT_COLUMNS).agg(collect_list(span).alias("spans"))
    )
    if not is_broadcastable(spans_by_doc):
        texts = filter_possible_matches(texts, spans_by_doc, ["doc_id", "text_hash"])
    texts = texts.withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
    context_words = (
        "slice(words, origin + 1, high + length + 4 * max_edits - origin) AS near"
    )
    return (
        texts.join(
            broadcast_if_small(spans_by_doc),
            expr("own_id <=> doc_id AND own_hash = text_hash"),
        )
        .select(*_DOCUMENT_COLUMNS, "spans", _tokenize())
        .select(*_DOCUMENT_COLUMNS, "words", inline("spans"))
        .join(
            broadcast(template_table.withColumnRenamed("words", "wording")), "template"
        )
        .selectExpr("*", "greatest(low - 4 * max_edits, 0) AS origin")
        .selectExpr("*", context_words)
        .drop("words")
    )


def _verify_matches(spans: DataFrame) -> DataFrame:
    """Return the endpoints and ``edits`` of each match within ``max_edits`` on a span's diagonals.

    Uses the edit distance matrix in which a match may start at any word (Sellers, 1980). The
    matrix is filled in anti-diagonal wavefronts, each depending only on the previous two: cell
    ``i`` of wavefront ``t`` has consumed ``i`` template words and ``t - i`` text words. The last
    cell of a wavefront holds the best match ending at that position.
    """
    initial_wavefront = f"array_repeat({_EDIT_COST * 2**30}L, length + 1)"
    substitution_cost = f"if(get(near, t - i - 1) = wording[i - 1], 0L, {_EDIT_COST}L)"
    next_wavefront = f"""transform(done.wave, (cell, i) -> if(i = 0, bigint(origin + t),
        least(done.prior[i - 1] + {substitution_cost}, least(cell, done.wave[i - 1]) + {_EDIT_COST}L)))"""
    edits = f"int(done.wave[length] DIV {_EDIT_COST}L)"
    match = f"""named_struct('edits', {edits}, 'first_word', int(done.wave[length] % {_EDIT_COST}L),
        'last_word', origin + t - length - 2)"""
    empty_matches = (
        "CAST(array() AS array<struct<edits: int, first_word: int, last_word: int>>)"
    )
    candidate_matches = f"""aggregate(
        sequence(0, size(near) + length + 1),
        named_struct('prior', {initial_wavefront}, 'wave', {initial_wavefront}, 'found', {empty_matches}),
        (done, t) -> named_struct('prior', done.wave, 'wave', {next_wavefront},
            'found', if({edits} <= max_edits, concat(done.found, array({match})), done.found)),
        done -> done.found)"""
    nearby_matches = (
        "slice(close, greatest(n - 2 * max_edits, 0) + 1, 4 * max_edits + 1)"
    )
    has_better_match = f"""exists({nearby_matches}, other ->
        abs(other.first_word - one.first_word) + abs(other.last_word - one.last_word)
            <= other.edits + one.edits
        AND array(other.edits, other.first_word, one.last_word)
            < array(one.edits, one.first_word, other.last_word))"""
    in_range = "one.last_word - length + 1 BETWEEN low - max_edits AND high + max_edits"
    return spans.selectExpr("*", f"{candidate_matches} AS close").selectExpr(
        *_DOCUMENT_COLUMNS,
        "template",
        f"inline(filter(close, (one, n) -> {in_range} AND NOT {has_better_match}))",
    )
