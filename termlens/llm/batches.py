"""Helpers for processing Arrow text batches in size-bounded slices within a task.

Most words in a batch occur many times. `split_words` therefore extracts them with vectorized operations and
dictionary-encodes them, so an operator's expensive step runs once per distinct word and each occurrence costs only
an index lookup.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from termlens.llm.documents import sanitize_text

# Each slice contains the texts that start within this many bytes, which bounds a task's working memory.
SLICE_BYTES = 8 << 20


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` that cover ``texts``, releasing unused Arrow memory after each."""
    _, offsets = utf8_view(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of whole, non-null texts and the matching rows of ``extra_cols``."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*[column[rows] for column in columns])
                for rows in iter_slices(columns[0])
            ]
        )

    return arrow_udf(apply, result_type)(sanitize_text(text), *extra_cols)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` is ``occurrences[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    occurrences: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.occurrences, minlength=len(self.distinct))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        sums = np.zeros(len(self.offsets) - 1, word_values.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty] = np.add.reduceat(
            word_values[self.occurrences], self.offsets[non_empty]
        )
        return sums

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words, given one list per distinct word."""
        occurrence_lists = lists.take(self.occurrences)
        return pa.ListArray.from_arrays(
            occurrence_lists.offsets.take(self.offsets), occurrence_lists.values
        )


def find_word_starts(texts: pa.Array, boundary_table: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the `utf8_view` bytes and end position, using a byte-pair lookup table."""
    data, offsets = utf8_view(texts)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = boundary_table[data[:-1], data[1:]]
    is_start[offsets] = True
    return is_start


def split_words(texts: pa.Array, bounds: np.ndarray) -> WordBatch:
    """Split texts at ascending byte offsets, which must include the `utf8_view` offsets. No bytes are dropped."""
    data, offsets = utf8_view(texts)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )
