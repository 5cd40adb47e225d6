"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated in id order into one token stream. Split points are chosen to minimise total padding plus
a penalty for each split inside a document. The best predecessor of a split point is the lowest-cost one in the
preceding window, which a monotonic queue provides in constant time.

The stream is divided at document boundaries into shards with a fixed token budget, each planned independently.
This costs at most one partially filled sequence per shard, and the plan does not depend on input partitioning.
Planning uses only lengths and sentence boundaries; tokens are computed once and shuffled once.
"""

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termlens.llm.batches import map_text_batches, utf8_view
from termlens.llm.byte_bpe import ByteBpe
from termlens.operators.ranking import with_running_totals
from termlens.sources.scratch import stored

CONTEXT_LENGTH = 2048
SHARD_TOKENS = 1 << 20

# Token patterns: leading line break, leading whitespace, sentence end before whitespace, unconditional sentence end.
_BOUNDARY_PATTERNS = (r"^[\r\n]", r"^\s", r"[.!?…][\"'”»)\]]*\Z", r"[。！？]\Z")
_PIECE_FIELDS = ("start", "length", "sequence_id", "offset")


@dataclass(frozen=True)
class SplitPenalties:
    """Split penalties, measured in padding tokens. Splits between documents have no penalty.

    A sentence may be split only if it is longer than ``long_sentence`` tokens or longer than the window.
    """

    between_sentences: int = 8
    inside_sentence: int = 64
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    window: int = CONTEXT_LENGTH,
    penalties: SplitPenalties = SplitPenalties(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (a span of a document within one sequence).

    Each document consists of its token ids followed by ``end_id``, ``doc_tokens`` in total; an empty document is
    just ``end_id``. A piece's ``ids`` are the ``length`` tokens from ``start``, placed at ``offset`` in its sequence.
    ``sequence_id`` is the stream position of the sequence's first token, so it is increasing but not consecutive.

    All rows are packed, including duplicates. Rows with equal ids are ordered by text hash, and null ids sort last.
    Other columns are ignored.
    """
    if window < 1 or shard_tokens < 1:
        raise ValueError("a window and a shard must hold at least one token")
    id_dtype = np.dtype(
        "<u2" if max(len(tokenizer.spellings()) - 1, end_id) < 1 << 16 else "<u4"
    )
    tokenized_docs = stored(_tokenize_documents(docs, tokenizer, end_id, id_dtype))
    doc_offsets = with_running_totals(
        tokenized_docs.drop("packed_ids"),
        [],
        ["doc_id", "text_hash", "row"],
        ["doc_tokens"],
    )

    def sort_and_plan(shard: pa.Table) -> pa.Table:
        return _plan_shard(shard.sort_by("doc_tokens_before"), window, penalties)

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = utf8_view(packed)
        return pa.ListArray.from_arrays(
            offsets // id_dtype.itemsize, data.view(id_dtype).astype(np.int32)
        )

    piece_schema = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
    plans = (
        doc_offsets.select("row", "doc_tokens", "doc_tokens_before", "sentence_ends")
        .groupBy(
            call_function("div", col("doc_tokens_before"), lit(shard_tokens)).alias(
                "shard"
            )
        )
        .applyInArrow(
            sort_and_plan, f"row bigint, pieces array<struct<{piece_schema}>>"
        )
    )
    piece_bytes = col("packed_ids").substr(
        col("start") * id_dtype.itemsize + 1, col("length") * id_dtype.itemsize
    )
    return (
        tokenized_docs.join(plans.hint("shuffle_hash"), "row")
        .select("doc_id", "doc_tokens", "packed_ids", inline("pieces"))
        .select(
            "doc_id", "doc_tokens", *_PIECE_FIELDS, unpack(piece_bytes).alias("ids")
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``input_ids`` and the ``doc_ids`` and ``lengths`` of its pieces.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").cast("int").alias("filled")
    )
    pad_length = when(bit_count("filled") == 1, 0).otherwise(window - col("filled"))
    return sequences.select(
        "sequence_id",
        concat(flatten("parts.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "input_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost path from the first to the last of ascending ``positions``, in steps up to ``window``.

    Every path covers the same tokens, so charging a full window per step minimises padding.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for i in range(1, len(positions)):
        while positions[queue[0]] < positions[i] - window:
            queue.popleft()
        predecessors[i] = queue[0]
        costs[i] = cost = costs[queue[0]] + window + penalties[i]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _tokenize_documents(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    token_texts = [
        token_bytes.decode(errors="replace") for token_bytes in tokenizer.spellings()
    ]
    leading_newline, leading_space, may_end_sentence, ends_sentence = (
        np.array([bool(re.search(pattern, text)) for text in token_texts])
        for pattern in _BOUNDARY_PATTERNS
    )

    def tokenize_text(text: str) -> dict:
        ids = tokenizer.encode(text)
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_boundary = (
            leading_newline[next_ids]
            | (may_end_sentence[prev_ids] & leading_space[next_ids])
            | ends_sentence[prev_ids]
        )
        return {
            "packed_ids": np.append(ids, end_id).astype(id_dtype).tobytes(),
            "doc_tokens": len(ids) + 1,
            "sentence_ends": np.flatnonzero(is_boundary).astype(np.int32) + 1,
        }

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.array([tokenize_text(text.as_py()) for text in texts])

    tokens = map_text_batches(
        tokenize_batch,
        "packed_ids binary, doc_tokens bigint, sentence_ends array<int>",
        "text",
    )
    tokenized_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), tokens.alias("tokens")
    )
    return tokenized_docs.select(
        "doc_id", "text_hash", monotonically_increasing_id().alias("row"), "tokens.*"
    )


def _plan_shard(docs: pa.Table, window: int, penalties: SplitPenalties) -> pa.Table:
    """Compute the ``pieces`` for each ``row`` in a shard of consecutive documents."""
    starts = docs["doc_tokens_before"].to_numpy()
    relative_ends = docs["sentence_ends"].combine_chunks()
    doc_bounds = np.append(starts, starts[-1] + docs["doc_tokens"][-1].as_py())
    sentence_ends = relative_ends.flatten().to_numpy() + np.repeat(
        starts, relative_ends.value_lengths().to_numpy()
    )
    positions, costs = _find_candidate_splits(
        doc_bounds, sentence_ends, window, penalties
    )
    split_points = np.array(
        choose_split_points(positions.tolist(), costs.tolist(), window)
    )

    piece_bounds = np.union1d(doc_bounds, split_points)
    piece_starts = piece_bounds[:-1]
    doc_starts, sequence_starts = (
        bounds[np.searchsorted(bounds, piece_starts, "right") - 1]
        for bounds in (doc_bounds, split_points)
    )
    fields = [
        piece_starts - doc_starts,
        np.diff(piece_bounds),
        sequence_starts,
        piece_starts - sequence_starts,
    ]
    offsets = np.searchsorted(piece_bounds, doc_bounds).astype(np.int32)
    pieces = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    )
    return pa.table({"row": docs["row"], "pieces": pieces})


def _find_candidate_splits(
    doc_bounds: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed split positions in ascending order, along with the penalty for each."""
    boundaries = np.union1d(doc_bounds, sentence_ends)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(penalties.long_sentence, window)
    )
    positions = np.sort(
        np.concatenate(
            [
                boundaries,
                *[
                    np.arange(boundaries[i] + 1, boundaries[i + 1])
                    for i in long_sentences
                ],
            ]
        )
    )
    costs = np.full(len(positions), penalties.inside_sentence)
    costs[np.searchsorted(positions, sentence_ends)] = penalties.between_sentences
    costs[np.searchsorted(positions, doc_bounds)] = 0
    return positions, costs
