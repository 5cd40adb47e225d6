"""Count SentencePiece tokens without materializing them.

Each task inserts the distinct pre-tokens of a batch of documents into a trie, computes the best forward score once
per shared prefix, and stores the token count at each terminal node. A document's count is the sum over its
pre-tokens. No shuffle is needed, and the counts match the output lengths of `termlens.llm.piece_encoding.encode`.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from termlens.llm.batches import map_text_batches, iter_slices
from termlens.llm.merge_costs import NO_MERGE
from termlens.llm.prefix_lattice import PieceMatcher, PrefixLattice
from termlens.llm.vocabulary import Vocabulary

# Maximum bytes of sorted pre-tokens per trie, which bounds the number of scores held in memory at once.
_TRIE_BYTES = 1 << 19


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_pre_tokens`` and ``n_tokens``. Both are 0 for null or empty text."""
    pre_tokenize = vocabulary.pre_tokenizer()
    count_word_tokens = _make_word_token_counter(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = pre_tokenize(texts)
        sort_indices = pc.sort_indices(words.distinct).to_numpy()
        sorted_words = words.distinct.take(sort_indices)
        counts = np.zeros(len(sort_indices), np.int64)
        for chunk in iter_slices(sorted_words, _TRIE_BYTES):
            counts[sort_indices[chunk]] = count_word_tokens(sorted_words[chunk])
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), words.sums(counts)], ["n_pre_tokens", "n_tokens"]
        )

    return map_text_batches(count_batch, "n_pre_tokens bigint, n_tokens bigint", text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` per row, keeping duplicates. Other columns are ignored."""
    return docs.select(
        "doc_id", token_count("text", vocabulary).alias("counts")
    ).select("doc_id", "counts.*")


def aggregate_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``documents`` and ``tokens`` per group, such as source or language. Null keys form their own group."""
    doc_counts = docs.select(
        struct(*group_cols).alias("group"),
        token_count("text", vocabulary)["n_tokens"].alias("tokens"),
    )
    totals = doc_counts.groupBy("group").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.select("group.*", "documents", "tokens")


def _make_word_token_counter(
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps distinct words to their token counts."""
    if vocabulary.merges is None:
        matcher, scores = PieceMatcher.of(vocabulary.ids), vocabulary.scores
        return lambda words: PrefixLattice(words, matcher).best_lengths(scores)
    matcher = PieceMatcher.of(
        {vocabulary.spellings[id_]: id_ for id_ in vocabulary.merges}
    )
    costs = np.full(
        (len(vocabulary.spellings), max(map(len, vocabulary.spellings))), NO_MERGE
    )
    for id_, merges in vocabulary.merges.items():
        costs[id_, : len(merges)] = merges
    return lambda words: PrefixLattice(words, matcher).merged_lengths(costs)
