"""Check lattices, token counts and encoding against brute-force enumeration and the SentencePiece library."""

import math
import struct
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from termlens.llm.batches import iter_slices
from termlens.llm.piece_encoding import decode, encode
from termlens.llm.prefix_lattice import PieceMatcher, PrefixLattice
from termlens.llm.token_counts import count_tokens, aggregate_token_counts
from termlens.llm.vocabulary import (
    DEFAULT_MODEL,
    MAX_WORD_LENGTH,
    Vocabulary,
    get_tokenizer_path,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

WORDS = [
    " the",
    " there",
    " therefore",
    " then",
    "the",
    "é",
    " éléphant",
    "🙂",
    "   ",
    "x",
]


def enumerate_segmentations(word, piece_ids):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in piece_ids:
            yield from (
                [piece_ids[word[:length]], *rest]
                for rest in enumerate_segmentations(word[length:], piece_ids)
            )


def test_lattice_matches_brute_force_segmentation(unigram_file):
    vocabulary = Vocabulary.load(unigram_file)
    lattice = PrefixLattice(pa.array(WORDS), PieceMatcher.of(vocabulary.ids))
    scores = vocabulary.scores
    paths_by_word = [
        list(enumerate_segmentations(word.encode(), vocabulary.ids)) for word in WORDS
    ]
    likelihoods = [
        sum(math.exp(scores[path].sum()) for path in paths) for paths in paths_by_word
    ]
    expected = Counter()
    for count, (paths, likelihood) in enumerate(zip(paths_by_word, likelihoods)):
        for path in paths:
            for piece_id in path:
                expected[piece_id] += count * math.exp(scores[path].sum()) / likelihood

    assert lattice.size == len(
        {word.encode()[:length] for word in WORDS for length in range(20)}
    )
    assert lattice.best_lengths(scores).tolist() == [
        len(max(paths, key=lambda path: scores[path].sum())) for paths in paths_by_word
    ]
    assert lattice.log_likelihoods(scores) == pytest.approx(np.log(likelihoods))
    counts = lattice.expected_counts(scores, np.arange(len(WORDS)))
    assert np.allclose(counts, [expected[piece_id] for piece_id in range(len(scores))])


def test_pre_tokenizer_preserves_text_and_splits_long_words_at_character_boundaries(
    vocabulary,
):
    texts = ["", "a b", "x" + "о" * 3000, "", "\n"]
    words = vocabulary.pre_tokenizer()(pa.array(["skipped", *texts])[1:])
    pre_tokens = words.distinct.take(words.occurrences).to_pylist()
    assert [
        "".join(pre_tokens[start:end])
        for start, end in zip(words.offsets, words.offsets[1:])
    ] == [t and f" {t}" for t in texts]
    assert max(len(word.encode()) for word in pre_tokens) <= MAX_WORD_LENGTH + 3


def test_slices_cover_every_row_once():
    assert list(iter_slices(pa.array(["", "abc", "defghijklm", "", "n"]), 4)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_round_trip_is_lossless_and_counts_match_encoded_lengths(spark, vocabulary):
    rows = generate_edge_case_rows()
    docs_df = documents(
        spark, rows, ("ids", "word", "count", "glossary", "text_hash", "counts")
    )
    encoded = (
        encode(docs_df, vocabulary, carried_bytes=5000)
        .select("*", decode("ids", vocabulary))
        .collect()
    )
    assert_same_rows(
        [(doc_id, text) for doc_id, _, text in encoded],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    counts_df = count_tokens(docs_df, vocabulary).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(doc_id, len(ids)) for doc_id, ids, _ in encoded])

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )
    assert all(
        reference_tokenizer.decode(ids) == text
        for _, ids, text in encoded
        if "▁" not in text
    )
    totals_df = aggregate_token_counts(
        docs_df.selectExpr("text", "string(null) AS source"), vocabulary, ["source"]
    )
    assert_same_rows(
        totals_df, [(None, len(rows), sum(len(row.ids) for row in encoded))]
    )


@pytest.fixture
def unigram_file(tmp_path):
    """Write the default model's pieces as a unigram model with synthetic scores that sum without rounding error."""
    original = Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    model = bytearray(original)
    offset = 0
    rng = np.random.default_rng(0)
    while original[offset] == 0x0A:
        score_offset = offset + 5 + original[offset + 3]
        model[score_offset : score_offset + 4] = struct.pack(
            "<f", -rng.integers(4096, 12288) / 1024
        )
        offset += 2 + original[offset + 1]
    unigram_type = b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(model + unigram_type)
    return str(tmp_path / "unigram.model")


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_token_ids_and_counts_match_sentencepiece(spark, unigram_file, kind):
    path = unigram_file if kind == "unigram" else get_tokenizer_path(DEFAULT_MODEL)
    vocabulary, rng = Vocabulary.load(path), Random(0)
    texts = [generate_text(seed, 60) for seed in range(20)] + [
        "Größe\tпривет 漢字 🙂 naïve, (x+1)=2;",
        "",
    ]
    texts += [
        f"b{pattern * repeats}a"
        for pattern in (" ", "a", "-", "ab", "о")
        for repeats in range(40)
    ]
    texts += ["".join(rng.choices(list(vocabulary.pieces), k=50)) for _ in range(100)]
    texts += [
        f"{prefix}{pattern * MAX_WORD_LENGTH * 2}"
        for prefix in ("", "1", "a b")
        for pattern in ("-", " ", "the", "при")
    ]
    docs_df = documents(spark, enumerate(texts))
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert_same_rows(encode(docs_df, vocabulary), enumerate(expected))
    assert_same_rows(
        count_tokens(docs_df, vocabulary).drop("n_pre_tokens"),
        enumerate(map(len, expected)),
    )


def test_decode_skips_control_null_and_out_of_range_ids(spark, vocabulary):
    word_id = vocabulary.ids[b" the"]
    invalid_byte_id = vocabulary.ids[b"\xff"]
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, None, -5, 10**6, word_id, 2], "the the"),
        ([invalid_byte_id], "�"),
    ]
    ids_df = create_df(spark, [case[:1] for case in cases], "ids array<int>")
    assert_same_rows(ids_df.select("ids", decode("ids", vocabulary)), cases)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input_yields_no_tokens(spark, vocabulary, rows):
    assert_same_rows(encode(documents(spark, rows), vocabulary), [(1, [])] * len(rows))
    assert_same_rows(
        count_tokens(documents(spark, rows), vocabulary), [(1, 0, 0)] * len(rows)
    )
