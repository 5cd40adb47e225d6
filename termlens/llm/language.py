"""Language identification using unigram models marginalised over segmentations.

All languages share one fixed public vocabulary, each with its own piece probabilities. The forward algorithm sums
a text's probability over all segmentations, so no language is scored on another language's tokenization. The
probabilities are fitted by expectation maximisation (Kudo, "Subword Regularization", 2018). Texts are lowercased,
and words without letters are ignored.

A background model, uniform over all pieces, represents languages not seen in training. A text's *familiarity* is
the probability that it comes from a trained language rather than the background model. Each language also draws a
small fraction of its words from the background, so a single long name or key does not make a text unfamiliar.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, isnotnull, lit, pmod, xxhash64

from termlens.llm.batches import WordBatch, map_text_batches, iter_slices
from termlens.llm.documents import sanitize_text
from termlens.llm.prefix_lattice import PieceMatcher, PrefixLattice
from termlens.llm.vocabulary import PreTokenizer, Vocabulary
from termlens.sources.scratch import stored

UNDETERMINED = "und"

# Limits model size: the model holds one row of scores per language and is shipped with every task.
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_SAMPLING_BUCKETS = 1 << 40

# Probability mass spread uniformly over all pieces, so unseen pieces have the same cost in every language.
_SMOOTHING = 0.01

# Fraction of each language's words drawn from the background model.
_FOREIGN_WORD_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for ``languages``, where ``scores[language, id]`` is a piece's log-probability."""

    languages: list[str]
    scores: np.ndarray
    pre_tokenize: PreTokenizer
    matcher: PieceMatcher

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, its posterior among trained languages, and the text's familiarity."""
        words, has_letter, lattice = self._read(texts)
        labels, (posteriors, familiarity) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.languages:
            is_scorable = words.sums(has_letter) > 0
            log_odds = np.stack(
                [
                    words.sums(per_word * has_letter)[is_scorable]
                    for per_word in self._log_odds(lattice)
                ]
            )
            labels[is_scorable] = np.array(self.languages, object)[
                log_odds.argmax(axis=0)
            ]
            posteriors[is_scorable] = 1 / np.exp(log_odds - log_odds.max(axis=0)).sum(
                axis=0
            )
            familiarity[is_scorable] = (
                1 + np.tanh(np.logaddexp.reduce(log_odds, axis=0) / 2)
            ) / 2
        fields = [pa.array(labels, pa.string()), posteriors, familiarity]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "familiarity"])

    def expected_counts(self, texts: pa.Array, language: int) -> np.ndarray:
        """Return the expected count of each piece in texts of the given language."""
        words, has_letter, lattice = self._read(texts)
        return lattice.expected_counts(
            self.scores[language], words.counts() * has_letter
        )

    def _log_odds(self, lattice: PrefixLattice) -> Iterator[np.ndarray]:
        """Yield each language's per-word log-likelihood ratios against the background model."""
        vocab_size = self.scores.shape[1]
        background = lattice.log_likelihoods(np.full(vocab_size, -np.log(vocab_size)))
        for log_probs in self.scores:
            native_log_odds = (
                np.log1p(-_FOREIGN_WORD_RATE)
                + lattice.log_likelihoods(log_probs)
                - background
            )
            yield np.logaddexp(native_log_odds, np.log(_FOREIGN_WORD_RATE))

    def _read(self, texts: pa.Array) -> tuple[WordBatch, np.ndarray, PrefixLattice]:
        words = self.pre_tokenize(pc.utf8_lower(texts))
        has_letter = (
            pc.match_substring_regex(words.distinct, _LETTER_PATTERN)
            .cast(pa.int32())
            .to_numpy()
        )
        return words, has_letter, PrefixLattice(words.distinct, self.matcher)


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many by text hash. Texts are
    deduplicated within each language. If there are no usable rows, the model has no languages.
    """
    valid_docs = labelled_docs.select("lang", sanitize_text().alias("text")).filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        valid_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    zero_counts = np.zeros((len(doc_counts), len(vocabulary.scores)))
    matcher = PieceMatcher.of(vocabulary.ids)
    model = LanguageModel(
        list(doc_counts),
        _smoothed_log_probs(zero_counts),
        vocabulary.pre_tokenizer(),
        matcher,
    )
    if not doc_counts:
        return model

    language_index = (array_position(lit(model.languages), col("lang")) - 1).cast("int")
    sample_fraction = lit(
        [texts_per_language / count for count in doc_counts.values()]
    )[language_index]
    sampled_docs = valid_docs.filter(
        pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
        < sample_fraction * _SAMPLING_BUCKETS
    )
    training_docs = stored(
        sampled_docs.select(language_index.alias("language"), "text").distinct()
    )
    for _ in range(iterations):
        model = replace(
            model, scores=_smoothed_log_probs(_expected_counts(training_docs, model))
        )
    return model


def _expected_counts(training_docs: DataFrame, model: LanguageModel) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts = sum(
                    model.expected_counts(texts[row_slice], language)
                    for row_slice in iter_slices(texts)
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": language * len(counts) + piece_ids,
                        "count": counts[piece_ids],
                    }
                )

    totals = (
        training_docs.mapInArrow(count_pieces, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    flat_indices, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(flat_indices, counts, model.scores.size).reshape(
        model.scores.shape
    )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    uniform = np.full(counts.shape, 1 / counts.shape[1])
    totals = counts.sum(axis=1, keepdims=True)
    probs = np.divide(counts, totals, out=uniform.copy(), where=totals > 0)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING * uniform).astype(np.float32)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the predicted ``lang`` and its ``score`` from 0 to 1, based only on the text.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """
    return _predict_with_familiarity(text, model).dropFields("familiarity")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0,
) -> DataFrame:
    """Return, unchanged, the rows whose language score is at least ``min_score``, which must be positive.

    The score only compares the trained languages; set ``min_familiarity`` to also drop texts in other languages.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    prediction = _predict_with_familiarity("text", model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["familiarity"] >= min_familiarity)
    )


def _predict_with_familiarity(text: Column | str, model: LanguageModel) -> Column:
    return map_text_batches(
        model.predict, "lang string, score double, familiarity double", text
    )
