"""Candidate span classifier: boosted trees calibrated on held-out examples, with a threshold per PII kind."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    posexplode,
    udf,
    xxhash64,
)

from termlens.llm.documents import sanitize_text
from termlens.llm.pii.boosting import BoostedTrees, fit_isotonic, fit_trees
from termlens.llm.pii.candidates import extract_features, generate_candidates
from termlens.llm.pii.examples import generate_synthetic_examples
from termlens.llm.pii.rules import PII_KINDS, Span

TARGET_PRECISION = 0.99

_NUM_SYNTHETIC_EXAMPLES = 6000
_SCORING_BATCH_SIZE = 4096

# One in every _HOLD_OUT samples is held out for calibration.
_HOLD_OUT = 4


class SpanModel(NamedTuple):
    """Boosted trees, their margin-to-probability calibration knots, and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def added_spans(
        self, text: str, known_spans: Sequence[Span]
    ) -> Iterator[tuple[Span, float]]:
        """Yield accepted candidates and their probabilities, in descending order of probability and then length.

        A candidate is skipped if it overlaps one already selected or is fully covered by ``known_spans``.
        """
        accepted = sorted(
            self._accepted(text),
            key=lambda pair: (-pair[1], pair[0].start - pair[0].end, pair[0]),
        )
        if not accepted:
            return
        covered, selected = np.zeros((2, len(text)), bool)
        for span in known_spans:
            covered[span.start : span.end] = True
        for span, probability in accepted:
            if not (
                selected[span.start : span.end].any()
                or covered[span.start : span.end].all()
            ):
                selected[span.start : span.end] = True
                yield span, probability

    def _accepted(self, text: str) -> Iterator[tuple[Span, float]]:
        candidates = generate_candidates(text)
        while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_features(text, span) for span in spans], np.int16)
            )
            scored = zip(spans, np.interp(margins, *self.calibration).tolist())
            yield from (
                (span, probability)
                for span, probability in scored
                if probability >= self.thresholds[span.kind]
            )


@cache
def built_in_model() -> SpanModel:
    """Return a deterministic model trained on synthetic examples, for use on unlabelled corpora."""
    return _fit(
        [
            sample
            for example in generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES)
            for sample in _label_candidates(*example)
        ],
        TARGET_PRECISION,
    )


def fit_span_model(
    labelled_docs: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Train a span classifier from the ``text`` and ``spans`` columns.

    ``spans`` must list all ground-truth (``kind``, ``start``, ``end``) spans in the text; null is treated as empty.
    At most ``max_candidates`` candidates are sampled by hash and collected to the driver. Each kind gets the lowest
    threshold of at least 0.5 that reaches ``precision`` on the held-out candidates.
    """

    @udf(
        "array<struct<kind: string, label: boolean, features: array<int>>>",
        useArrow=True,
    )
    def build_samples(text, spans):
        return list(
            _label_candidates(
                text, [Span(span["kind"], span["start"], span["end"]) for span in spans]
            )
        )

    spans = array_compact(coalesce("spans", array()))
    candidates = labelled_docs.select(
        xxhash64("text").alias("text_hash"),
        posexplode(build_samples(sanitize_text(), spans)),
    )
    sampled = candidates.orderBy(xxhash64("text_hash", "pos"), "col").limit(
        max_candidates
    )
    return _fit([row.col for row in sampled.collect()], precision)


def _label_candidates(
    text: str, true_spans: Iterable[Span]
) -> Iterator[tuple[str, bool, list[int]]]:
    true_spans = set(true_spans)
    return (
        (span.kind, span in true_spans, list(map(int, extract_features(text, span))))
        for span in generate_candidates(text)
    )


def _fit(samples: Sequence[tuple[str, bool, list[int]]], precision: float) -> SpanModel:
    if len({label for _, label, _ in samples}) < 2:
        raise ValueError("the examples must give both true and false candidates")
    kinds, labels, features = map(np.array, zip(*samples))
    held_out = np.random.default_rng(0).permutation(len(samples)) % _HOLD_OUT == 0
    trees = fit_trees(features[~held_out], labels[~held_out])
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    calibration = fit_isotonic(margins, labels)
    probabilities = np.interp(margins, *calibration)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return threshold
    return float("inf")
