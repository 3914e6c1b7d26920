"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own token probabilities over one fixed public vocabulary. They are fitted by
expectation maximisation on Spark, and a text's likelihood under each language is computed with
the forward algorithm over all its words. The model's size does not depend on the corpus.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from meterhouse.llm.batches import (
    ChunkCache,
    offsets_to_segment_ids,
    iter_row_slices,
    iter_text_slices,
)
from meterhouse.llm.byte_pairs import read_vocabulary
from meterhouse.llm.corpus import (
    BroadcastValue,
    limit_arrow_batch_size,
    create_literal_table,
    sanitize_text,
)
from meterhouse.llm.segmentations import Lattice, PieceTrie
from meterhouse.llm.words import split_words
from meterhouse.scratch import materialized

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The model is broadcast, so the number of languages is capped.
MAX_LANGUAGES = 256

_LETTER, _LETTERS_AND_MARKS = r"\p{L}", "LM"
# Mixture weights of the fitted, token-frequency and uniform distributions. The last two provide
# smoothing for words not seen in training.
_FITTED, _OCCURRING, _UNIFORM = 0.9, 0.09, 0.01
# Prior probability that a text is in none of the model's languages.
_OTHER_PRIOR = 0.01


class LanguageModel(NamedTuple):
    """A prior and a row of probabilities over the trie's tokens for each of ``languages``."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, slices: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
        """Yield each text's most likely language and posterior probability, one array per slice."""
        score_words = ChunkCache(self._score_words)
        for texts in slices:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            if self.languages and has_letter.any():
                log_joint = self._log_joint(texts.filter(has_letter), score_words)
                labels[has_letter] = np.array(self.languages, object)[
                    log_joint[:-1].argmax(axis=0)
                ]
                scores[has_letter] = np.exp(
                    log_joint[:-1].max(axis=0) - np.logaddexp.reduce(log_joint)
                )
            columns = [pa.array(labels, pa.string()), pa.array(scores.round(6))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _log_joint(self, texts: pa.Array, score_words: ChunkCache) -> np.ndarray:
        """Return language-by-text joint log-probabilities, with a last row for unknown languages."""
        words = split_words(texts, _LETTERS_AND_MARKS)
        priors = [*self.priors, _OTHER_PRIOR]
        word_scores = (
            score_words(words.distinct).flatten().to_numpy().reshape(-1, len(priors))
        )
        text_ids = offsets_to_segment_ids(words.bounds)
        sums = [
            np.bincount(text_ids, row[words.codes], len(texts))
            for row in word_scores.T.copy()
        ]
        return np.array(sums) + np.log(priors)[:, None]

    def _score_words(self, words: pa.Array) -> pa.Array:
        """Return each word's log-likelihood under each language and a uniform background model."""
        lattice = Lattice(words, self.trie)
        uniform = np.full(self.trie.size, 1 / self.trie.size)
        columns = [
            lattice.log_likelihoods(row) for row in (*self.probabilities, uniform)
        ]
        values = pa.array(np.column_stack(columns).ravel(), pa.float64())
        return pa.FixedSizeListArray.from_arrays(values, len(columns))


def fit_language_model(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` of every non-null ``lang``. No other columns are read.

    A language with more than ``texts_per_language`` rows is downsampled to that expected size by
    text hash. Duplicate texts count once, and labels whose texts contain no letters are dropped.
    If no labelled text contains a letter, the model has no languages.
    """
    spark = labelled.sparkSession
    limit_arrow_batch_size(spark)
    trie = PieceTrie.from_ranks(read_vocabulary(vocabulary_path, DEFAULT_VOCABULARY))
    rows = labelled.select(
        labelled["lang"].cast("string").alias("lang"),
        sanitize_text(labelled["text"]).alias("text"),
    ).filter("lang IS NOT NULL")
    row_counts = dict(
        sorted(rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")

    broadcast_trie = BroadcastValue(spark, trie)
    with materialized(
        _count_words(_sample_per_language(rows, row_counts, texts_per_language))
    ) as words:
        # With weights of one, all segmentations of a word are equally likely.
        token_freqs = _run_expectation_step(
            words, broadcast_trie, np.ones((len(row_counts), trie.size), np.float32)
        )
        smoothing = _OCCURRING * token_freqs + _UNIFORM / trie.size
        probabilities = _FITTED * token_freqs + smoothing
        for _ in range(iterations):
            probabilities = (
                _FITTED * _run_expectation_step(words, broadcast_trie, probabilities)
                + smoothing
            )
    fitted_mask = token_freqs.any(axis=1)
    languages = [
        language for language, is_fitted in zip(row_counts, fitted_mask) if is_fitted
    ]
    counts = np.array([row_counts[language] for language in languages])
    return LanguageModel(
        trie, languages, counts / max(counts.sum(), 1), probabilities[fitted_mask]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    The score is near 0 for text that resembles none of the model's languages. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Rows are scored independently, and existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    predicted = docs.drop("lang_pred").withColumn(
        "score", _predict_language(docs, model)
    )
    return predicted.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a language in the model.

    Null texts and texts without letters are dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(sanitize_text(docs["text"]).rlike(_LETTER))
    return docs.filter(
        _predict_language(docs, model)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from broadcast_model.value.predict(iter_text_slices(batches))

    return predict(sanitize_text(docs["text"]))


def _sample_per_language(
    rows: DataFrame, row_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    rates = (
        {"lang": lang, "language": index, "rate": texts_per_language / count}
        for index, (lang, count) in enumerate(row_counts.items())
    )
    rate_table = create_literal_table(
        rows.sparkSession, rates, "lang: string, language: int, rate: double"
    )
    is_sampled = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53 < col("rate")
    return (
        rows.join(broadcast(rate_table), "lang")
        .filter(is_sampled)
        .select("language", "text")
        .distinct()
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(sample: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(iter_row_slices(batches)):
            words = split_words(batch["text"], _LETTERS_AND_MARKS)
            counts = np.bincount(words.codes)
            languages = np.full(len(counts), language)
            yield pa.record_batch(
                {"language": languages, "word": words.distinct, "n": counts}
            )

    partial_counts = sample.mapInArrow(
        count_batch_words, "language long, word binary, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _run_expectation_step(
    words: DataFrame, trie: BroadcastValue, probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step and return the expected token counts, normalised per language."""
    broadcast_probs = BroadcastValue(words.sparkSession, probabilities)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            lattice = Lattice(batch["word"], trie.value)
            counts = lattice.expected_counts(
                broadcast_probs.value[language], batch["n"].to_numpy()
            )
            token_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * len(counts) + token_ids, "n": counts[token_ids]}
            )

    totals = (
        words.mapInArrow(compute_expected_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    broadcast_probs.release()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return (counts / counts.sum(axis=1, keepdims=True).clip(min=1)).astype(np.float32)
