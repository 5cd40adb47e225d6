"""Tests that check sequence packing against whole-text tokenization, and split points against naive dynamic programming."""

import zlib
from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlens.llm import queries
from termlens.llm.byte_bpe import DEFAULT_TOKENIZER
from termlens.llm.packing import assemble_sequences, choose_split_points, pack_documents
from termlens.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import documents, generate_edge_case_rows
from tests.support import assert_same_rows

END = 1
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "я",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_token_ids_match_reference_tokenizer(byte_bpe, ids_of, text):
    assert byte_bpe.encode(text).tolist() == ids_of(text)


@pytest.mark.parametrize("run", ["a", "\n", " \n"])
def test_million_character_run_matches_reference_tokenizer(byte_bpe, ids_of, run):
    text = "x " + run * (1_100_001 // len(run)) + "y"
    assert byte_bpe.encode(text).tolist() == ids_of(text)


@pytest.mark.parametrize("seed", range(10))
def test_monotonic_queue_finds_minimum_cost_split_points(seed):
    rng, window = Random(seed), 20
    positions = list(accumulate((rng.randint(1, 12) for _ in range(200)), initial=0))
    penalties = {position: rng.choice([0, 3, 30]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = (
            min(
                min_cost[start] + window - (end - start)
                for start in min_cost
                if end - start <= window
            )
            + penalties[end]
        )
    segments = list(
        pairwise(choose_split_points(positions, list(penalties.values()), window))
    )
    assert all(0 < end - start <= window for start, end in segments) and (
        segments[0][0],
        segments[-1][1],
    ) == (0, positions[-1])
    assert (
        sum(window - (end - start) + penalties[end] for start, end in segments)
        == min_cost[positions[-1]]
    )


def test_chunks_cover_documents_and_sequences_in_order_regardless_of_partitioning(
    spark, byte_bpe, ids_of
):
    rows = generate_edge_case_rows()
    docs = documents(
        spark, rows, ("start", "length", "ids", "row", "tokens", "doc_tokens")
    )
    chunks = (
        pack_documents(docs, byte_bpe, END, window=100, shard_tokens=300)
        .sort("sequence_id", "offset")
        .collect()
    )
    reconstructed_docs, global_offset = [], 0
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.length) == (
            len(reconstructed_docs[-1][2]),
            len(chunk.ids),
        )
        assert (
            chunk.sequence_id + chunk.offset == global_offset
            and chunk.offset + chunk.length <= 100
        )
        reconstructed_docs[-1][2].extend(chunk.ids)
        global_offset += chunk.length
    assert_same_rows(
        reconstructed_docs,
        [
            (doc_id, len(ids_of(text)) + 1, [*ids_of(text), END])
            for doc_id, text in rows
        ],
    )
    assert [row[0] for row in reconstructed_docs] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert_same_rows(
        pack_documents(
            docs.repartition(5), byte_bpe, END, window=100, shard_tokens=300
        ),
        chunks,
    )


def test_splits_prefer_document_then_sentence_boundaries(spark, byte_bpe, ids_of):
    rows = [(1, "a b. c d."), (2, "e f."), (3, "g h i j k l. m n o p q r s.")]
    sequences = assemble_sequences(
        pack_documents(documents(spark, rows), byte_bpe, END, window=10), 0, window=10
    )
    assert_same_rows(
        sequences,
        [
            (0, [*ids_of("a b. c d."), END, 0, 0, 0], [1], [7]),
            (7, [*ids_of("e f."), END], [2], [4]),
            (11, [*ids_of("g h i j k l."), 0, 0, 0], [3], [7]),
            (18, [*ids_of(" m n o p q r s."), END, 0], [3], [9]),
        ],
    )


def test_query_has_low_padding_and_correct_token_checksums(spark, term_dir, ids_of):
    chunks = queries.sequence_packing(spark, term_dir).sort("sequence_id").collect()
    sequence_lengths = [
        sum(chunk.length for chunk in group)
        for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.98 * 2048 * len(
        sequence_lengths
    )
    texts = dict(
        queries.read_documents(spark, term_dir).select("doc_id", "text").collect()
    )
    for chunk in chunks[::10]:
        token_ids = np.array([*ids_of(texts[chunk.doc_id]), END], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )


def test_empty_input_produces_no_chunks(spark, byte_bpe):
    assert pack_documents(documents(spark, []), byte_bpe, END).isEmpty()
