"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pytest

from termlens.llm import queries
from termlens.llm.pii.examples import generate_synthetic_examples
from termlens.llm.pii.model import built_in_model, fit_span_model
from termlens.llm.pii.redaction import detect_pii, redact
from termlens.llm.pii.rules import find_rule_spans
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTION_CASES = {
    "Write to ann.lee@example.com or 192.0.2.7.": "Write to <EMAIL> or <IP>.",
    "🙂 4111 1111 1111 1111, +1 (202) 555-0143": "🙂 <CARD>, <PHONE>",
    "so +1 (202) 555-0143 4111111111111111 192.0.2.7 then": "so <PHONE> <CARD> <IP> then",
    "ask ann [at] example [dot] org today": "ask <EMAIL> today",
    "écrire à rené.17@example.com vite": "écrire à <EMAIL> vite",
    "ring (202) 555-0143 or tel: 2025550199": "ring <PHONE> or tel: <PHONE>",
    "from 2001:db8::8a2e:370 and 192[.]0[.]2[.]7": "from <IP> and <IP>",
}
NON_PII_TEXTS = [
    "born 2024-06-14 at 10:32:07, ISBN 978-3-16-148410-0",
    "count 4111111111111112 and 0007687199101951 then 2025550199",
    "order 202-555-0143 cost $1 250 000; look at example.com, a dot at 3.14159265",
    'token = "49c25cfcc734f18e8b8637e9c1bf56f794f7f09a" in 10.2.999.1',
]


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_linear_time_patterns_match_reference_patterns():
    rng, seen_kinds = Random(0), set()
    fragments = [
        "1",
        "25",
        "0042",
        "256",
        "7.",
        "1.2.",
        ".",
        " ",
        "-",
        "+1",
        "(",
        ")",
        "a",
        "_",
        "@",
        "@b.c",
        "é",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 6), k=rng.randint(1, 25)))
        assert find_rule_spans(text) == find_reference_spans(text), text
        seen_kinds |= {span.kind for span in find_rule_spans(text)}
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize(
    "text",
    ["a" * 10**6 + "@", "1" * 10**6 + ".1.1.1", "1 " * 3000, "+1" + " " * 10**6],
    ids=len,
)
def test_long_repetitive_input_yields_no_spans(text):
    assert find_rule_spans(text) == list(built_in_model().added_spans(text, [])) == []


def test_model_precision_and_recall_on_held_out_examples():
    predicted, expected = set(), set()
    for example_id, (text, spans) in enumerate(
        generate_synthetic_examples(1500, seed=1)
    ):
        expected |= {(example_id, span) for span in spans}
        predicted |= {
            (example_id, span) for span, _ in built_in_model().added_spans(text, [])
        }
    assert len(predicted & expected) > 0.98 * len(predicted) and len(
        predicted & expected
    ) > 0.95 * len(expected)


def test_redacts_pii_and_preserves_other_text(spark):
    long_text = generate_text(1, 30_000)
    cases = [(100, before, after) for before, after in REDACTION_CASES.items()] + [
        (101, text, text) for text in NON_PII_TEXTS
    ]
    cases += [
        (102, f"{long_text}a@b.c", f"{long_text}<EMAIL>"),
        *[(doc_id, text, text) for doc_id, text in generate_edge_case_rows()],
    ]
    docs_df = documents(spark, [case[:2] for case in cases], ("spans", "kind"))
    redacted_df = redact(docs_df, built_in_model())
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [case[::2] for case in cases]
    )
    assert detect_pii(documents(spark, []), built_in_model()).isEmpty()


def test_query_returns_both_rule_and_model_spans(spark, tmp_path):
    rows = [(1, "🙂 +378282246310005 or (202) 555-0143"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    rule_spans = "phone:2:18,card:3:18"
    assert_same_rows(
        queries.personal_data(spark, str(tmp_path)),
        [
            (
                1,
                0,
                0,
                1,
                1,
                hashlib.sha256(rule_spans.encode()).hexdigest(),
                f"{rule_spans},phone:22:36",
            ),
            (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )


def test_model_learns_custom_format_from_labelled_rows(spark):
    rows = [
        (f"ext {10**7 + 997 * n} not {10**8 + 991 * n}", [("phone", 4, 12)])
        for n in range(200)
    ] + [(None, None)]
    model = fit_span_model(
        create_df(
            spark,
            rows,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
        )
    )
    assert [span for span, _ in model.added_spans("123456789 or 12345678", [])] == [
        ("phone", 13, 21)
    ]
