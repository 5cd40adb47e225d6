"""Tests for licence scanning using hand-written cases and a brute-force containment reference."""

import re
from random import Random

import pytest

from termlens.llm.license_catalogue import CATALOGUE, LicenseTemplate
from termlens.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows

LICENSE_NOTICE_CASES = {
    "All rights reserved.": ["All-Rights-Reserved"],
    "RELEASED!! UNDER | the\nMIT Licence": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under the GNU General Public License.": ["GPL"],
    "Licensed under CC BY-NC 4.0. SPDX-License-Identifier: Apache-2.0": [
        "Apache-2.0",
        "CC-BY-NC-4.0",
    ],
    "They reserved all rights under the license of the MIT.": [],
}


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_and_classifies_notices_at_any_position(spark):
    cases = [
        *LICENSE_NOTICE_CASES.items(),
        *[(text, [license_id]) for license_id, text in CATALOGUE],
    ]
    rows = [
        (
            100 + n,
            f"{generate_text(n, n)}{notice} {generate_text(n, n % 5)}",
            expected_licenses,
        )
        for n, (notice, expected_licenses) in enumerate(cases)
    ]
    rows += [
        rows[0],
        (
            None,
            generate_text(1, 30_000) + "all rights reserved",
            ["All-Rights-Reserved"],
        ),
    ]
    rows += [(doc_id, text, []) for doc_id, text in generate_edge_case_rows()]
    docs = documents(
        spark,
        [row[:2] for row in rows],
        ("key", "words", "shingle", "matches", "licenses"),
    )
    assert_same_rows(
        scan_licenses(docs).select("doc_id", "licenses"), [row[::2] for row in rows]
    )


def test_banding_retrieves_all_edited_templates_meeting_containment_threshold(spark):
    rng = Random(0)
    catalogue = [
        LicenseTemplate(f"L{n}", " ".join(f"w{n}x{k}" for k in range(3 + 4 * n)))
        for n in range(20)
    ]
    texts = []
    for seed in range(200):
        words = [
            word for word in rng.choice(catalogue).text.split() if rng.random() > 0.06
        ]
        texts.append(
            f"{generate_text(seed, seed % 17)}{' '.join(words)} {rng.choice(catalogue).text}"
        )
    expected = [
        (doc_id, license_id, containment)
        for doc_id, text in enumerate(texts)
        for license_id, template_text in catalogue
        if (
            containment := len(shingles(template_text) & shingles(text))
            / len(shingles(template_text))
        )
        >= 0.8
    ]
    matches = scan_licenses(documents(spark, enumerate(texts)), catalogue).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_same_rows(matches.drop("template"), expected)


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])
