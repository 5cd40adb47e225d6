"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

Spark segments each distinct word in the corpus once: its substrings are joined to the piece table, the matches are
grouped by word to form the lattice edges, and a higher-order aggregate runs Viterbi over them. Documents are then
encoded by looking up their words in the resulting lexicon. Frequent words are broadcast, up to a fixed size limit.
The ids of the remaining words are attached with a single join, and the texts are compressed for that shuffle.

The cost of a path is the sum of its negated piece scores or, in a BPE model, its merges (see
`termlens.llm.merge_costs`), so the ids match SentencePiece for both model types. The one exception is a literal
U+2581, which is encoded as bytes rather than converted to a space so that decoding is lossless.
"""

import json
from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from termlens.llm.batches import WordBatch, map_text_batches, iter_slices
from termlens.llm.documents import sanitize_text
from termlens.llm.merge_costs import NO_MERGE, ONE_BYTE
from termlens.llm.vocabulary import PreTokenizer, Vocabulary
from termlens.session import session_settings, shuffle_partitions
from termlens.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, staged, stored

MAX_BROADCAST_BYTES = 32 << 20

_COMPRESSED_SLICE_BYTES = 3 << 20

# Multiplier for the shuffle partition count, since a word's lattice is far larger than the word itself.
_LATTICE_SPREAD = 4

# A word's edges are contiguous, so a sort-based aggregate can group them without buffering whole lattices.
_SPARK_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}


@dataclass(frozen=True)
class _FrequentWordEncoder:
    """Encoder backed by a lookup table of the lexicon's frequent ``words`` and their token ``ids``."""

    pre_tokenize: PreTokenizer
    words: pa.Array
    ids: pa.ListArray

    def rare_words(self, texts: pa.Array) -> pa.ListArray:
        """Return the words of each text that are missing from the lookup table, in order."""
        words = self.pre_tokenize(texts)
        rare_positions = np.flatnonzero(self._entries(words) < 0)
        offsets = np.searchsorted(rare_positions, words.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.occurrences[rare_positions])
        )

    def spell(self, texts: pa.Array, rare_ids: pa.ListArray) -> pa.ListArray:
        """Encode each text as token ids, using ``rare_ids`` for its `rare_words`."""
        words = self.pre_tokenize(texts)
        rare_word_ids = rare_ids.flatten().cast(self.ids.type)
        indices = self._entries(words)
        indices[indices < 0] = len(self.ids) + np.arange(len(rare_word_ids))
        return words._replace(occurrences=indices).joined(
            pa.concat_arrays([self.ids, rare_word_ids])
        )

    def _entries(self, words: WordBatch) -> np.ndarray:
        """Return the lookup table index of each word occurrence, or -1 if the word is missing."""
        matches = pc.index_in(self.words, words.distinct)
        indices = np.full(len(words.distinct), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices[words.occurrences]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, carried_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates. Null or empty text yields no ids.

    Ties between segmentations are broken in favour of the longer last piece. ``carried_bytes`` limits the size of
    the broadcast part of the lexicon and does not affect the result. Other columns are ignored.
    """
    digest = unhex(left(sha2("text", 256), lit(32)))
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", digest
    )
    pre_tokenize = vocabulary.pre_tokenizer()
    segmented = segment_words(_count_words(texts, pre_tokenize), vocabulary)
    with session_settings(docs.sparkSession, _SPARK_CONF), staged(segmented) as lexicon:
        is_frequent = col("count") >= _find_min_broadcast_count(lexicon, carried_bytes)
        frequent_words = lexicon.filter(is_frequent).select("word", "ids").toArrow()
        encoder = _FrequentWordEncoder(
            pre_tokenize,
            *[column.combine_chunks() for column in frequent_words.columns],
        )
        rare_word_ids = stored(
            _encode_rare_words(texts, lexicon.filter(~is_frequent), encoder)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["packed"], _COMPRESSED_SLICE_BYTES):
                ids = encoder.spell(
                    _decompress(batch["packed"][rows]), batch["rare_ids"][rows]
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})

    compressed = texts.select(
        "doc_id",
        "digest",
        map_text_batches(_compress, "binary", "text").alias("packed"),
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return (
        compressed.join(rare_word_ids, "digest", "left")
        .drop("digest")
        .mapInArrow(encode_batches, schema)
    )


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the best segmentation's ``ids`` to rows of ``word`` and ``count``. Words must be distinct and non-empty."""
    if vocabulary.merges is None:
        costs, initial_cost, add_cost = (
            {id_: -vocabulary.scores[id_] for id_ in vocabulary.ids.values()},
            lit(0.0),
            _add_score,
        )
    else:
        costs, initial_cost, add_cost = (
            vocabulary.merges,
            array(lit(NO_MERGE)),
            _add_merges,
        )
    piece_bytes = [vocabulary.spellings[id_] for id_ in costs]
    table = pa.table(
        {
            "piece": piece_bytes,
            "id": pa.array(costs, pa.int32()),
            "cost": list(costs.values()),
        }
    )
    pieces = words.sparkSession.createDataFrame(table)
    start, stop = col("start"), col("stop")
    min_start = greatest(stop - max(map(len, vocabulary.ids)), lit(0))
    return (
        words.withColumn("bytes", coalesce(col("word").cast("binary"), lit(b"")))
        # Pre-sort so that edges are generated in grouping and aggregation order, which makes sorting them linear.
        .sortWithinPartitions("word")
        .withColumn("stop", explode(sequence(lit(1), length("bytes"))))
        .withColumn("start", explode(sequence(min_start, stop - 1)))
        .withColumn("piece", col("bytes").substr(start + 1, stop - start))
        .join(broadcast(pieces), "piece")
        .groupBy("word", "count")
        .agg(
            sort_array(collect_list(struct("stop", "start", "id", "cost"))).alias(
                "edges"
            )
        )
        .withColumn("bounds", _edge_end_offsets(col("edges")))
        .select(
            "word",
            "count",
            _viterbi(col("edges"), col("bounds"), initial_cost, add_cost).alias("ids"),
        )
    )


def _edge_end_offsets(edges: Column) -> Column:
    """Return the number of sorted edges that end at or before each position, starting from position 0.

    Relies on the last edge at each position being a single byte.
    """

    def is_position_boundary(offset: Column) -> Column:
        last_edge = get(edges, offset - 1)
        return coalesce(last_edge["stop"] - last_edge["start"] == 1, lit(True))

    return F.filter(sequence(lit(0), F.size(edges)), is_position_boundary)


def _viterbi(
    edges: Column,
    bounds: Column,
    initial_cost: Column,
    add_cost: Callable[[Column, Column], Column],
) -> Column:
    """Find the lowest-cost path to each position from the sorted edges, and return the ids of the final path.

    Spark copies the whole accumulator at every step of an aggregate. To limit copying, each step processes all edges
    that end at one position, and a path stores only its cost and last edge.
    """

    def make_path(cost: Column, start: Column, id_: Column) -> Column:
        return struct(cost.alias("cost"), start.alias("start"), id_.alias("id"))

    def append_best_path(best: Column, stop: Column) -> Column:
        def extend_path(edge_index: Column) -> Column:
            edge = edges[edge_index]
            return make_path(
                add_cost(best[edge["start"]]["cost"], edge), edge["start"], edge["id"]
            )

        return array_append(
            best,
            array_min(
                transform(sequence(bounds[stop - 1], bounds[stop] - 1), extend_path)
            ),
        )

    stops = sequence(lit(1), F.size(bounds) - 1)
    return aggregate(
        stops,
        array(make_path(initial_cost, lit(0), lit(0))),
        append_best_path,
        _backtrack_ids,
    )


def _backtrack_ids(best: Column) -> Column:
    """Backtrack from the final position and return the ids along the best path, in text order."""

    def step_back(stops: Column, _: Column) -> Column:
        start = best[stops[0]]["start"]
        return when(start > 0, array_prepend(stops, start)).otherwise(stops)

    return transform(
        aggregate(best, array(F.size(best) - 1), step_back),
        lambda stop: best[stop]["id"],
    )


def _add_score(cost: Column, edge: Column) -> Column:
    return cost + edge["cost"]


def _add_merges(cost: Column, edge: Column) -> Column:
    shifted_merges = transform(
        edge["cost"], lambda merge: merge + edge["start"] * ONE_BYTE
    )
    return when(F.size(edge["cost"]) == 0, cost).otherwise(
        sort_array(flatten(array(cost, shifted_merges)))
    )


def _count_words(texts: DataFrame, pre_tokenize: PreTokenizer) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                words = pre_tokenize(batch["text"][rows])
                yield pa.record_batch({"word": words.distinct, "count": words.counts()})

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, count bigint"
    )
    num_partitions = _LATTICE_SPREAD * shuffle_partitions(texts.sparkSession)
    return (
        partial_counts.repartition(num_partitions, "word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _find_min_broadcast_count(lexicon: DataFrame, carried_bytes: int) -> int:
    """Return the smallest power of two such that entries with at least that count fit in ``carried_bytes``."""
    entry_bytes = octet_length("word") + 4 * (F.size("ids") + 2)
    buckets = (
        lexicon.groupBy(length(F.bin("count")).alias("bits"))
        .agg(F.sum(entry_bytes))
        .collect()
    )
    for bits, size in sorted(buckets, reverse=True):
        carried_bytes -= size
        if carried_bytes < 0:
            return 1 << bits
    return 1


def _encode_rare_words(
    texts: DataFrame, lexicon: DataFrame, encoder: _FrequentWordEncoder
) -> DataFrame:
    """Return the ordered ids of the rare words for each ``digest``. The join keys are rare words, so none is hot."""
    words = map_text_batches(encoder.rare_words, "array<string>", "text")
    occurrences = texts.select(
        "digest", posexplode_outer(words).alias("place", "word")
    ).join(lexicon, "word")
    return occurrences.groupBy("digest").agg(
        sort_array(collect_set(struct("place", "ids")))["ids"].alias("rare_ids")
    )


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _decompress(compressed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.string(),
        size=len(compressed),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to text. The output of `encode` decodes to exactly the original text.

    Null input returns null. Control ids, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    pieces_json = json.dumps(
        [b64encode(piece).decode() for piece in vocabulary.spellings]
    )
    piece_bytes = from_json(lit(pieces_json), "array<binary>")
    decoded = array_join(
        transform(ids, lambda id_: get(piece_bytes, id_).cast("string")), ""
    )
    return regexp_replace(make_valid_utf8(decoded), r"\A ", "")
