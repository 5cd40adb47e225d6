"""PII detection and redaction for a DataFrame of documents. Rows are processed independently, without a shuffle."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from termlens.llm.batches import map_text_batches
from termlens.llm.pii.model import SpanModel
from termlens.llm.pii.rules import Span, find_rule_spans

_FINDING_FIELDS = [
    ("kind", "string"),
    ("start", "int32"),
    ("end", "int32"),
    ("by_rule", "bool"),
    ("probability", "double"),
]
_FINDINGS_DDL = "array<struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>>"


def pii_spans(text: Column | str, model: SpanModel) -> Column:
    """Return an array of the PII spans in ``text``, sorted by start and kind. Null text yields no spans.

    Each span has ``kind``, ``start``, ``end``, ``by_rule`` and ``probability``. Rule-based spans are always included,
    with probability 1, and model-based spans may overlap them.
    """
    result_type = pa.list_(pa.struct(_FINDING_FIELDS))

    def detect_batch(texts: pa.Array) -> pa.Array:
        batch_findings = (
            _detect_spans(doc_text, model) for doc_text in texts.to_pylist()
        )
        return pa.array(
            [
                [(*span, *metadata) for span, *metadata in findings]
                for findings in batch_findings
            ],
            result_type,
        )

    return map_text_batches(detect_batch, _FINDINGS_DDL, text)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see `pii_spans`) for every row, including duplicates.

    Other columns are ignored.
    """
    return docs.select("doc_id", pii_spans("text", model).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged and take the first span's tag. Null text and text without spans are left unchanged.
    """

    def redact_text(text: str) -> str | None:
        spans = [span for span, *_ in _detect_spans(text, model)]
        return _replace_spans_with_tags(text, spans) if spans else None

    redacted = map_text_batches(
        lambda texts: pa.array(map(redact_text, texts.to_pylist()), pa.string()),
        "string",
        "text",
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def _detect_spans(text: str, model: SpanModel) -> list[tuple[Span, bool, float]]:
    rule_spans = find_rule_spans(text)
    model_findings = [
        (span, False, probability)
        for span, probability in model.added_spans(text, rule_spans)
    ]
    return sorted(
        [(span, True, 1.0) for span in rule_spans] + model_findings,
        key=lambda finding: finding[0].order(),
    )


def _replace_spans_with_tags(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
