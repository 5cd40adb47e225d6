"""Array helpers for SimHash values inside a task."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash

_SEED = 42

# Hashes are unpacked into bits this many at a time, whatever the length of the text.
_VOTE_BATCH_SIZE = 1 << 14


def hash_shingles(words: Sequence[bytes], length: int) -> np.ndarray:
    """The XXH64 of every ``length`` consecutive words joined by spaces; fewer words make one shingle, none none."""
    shingles = zip(*[words[skip:] for skip in range(min(length, len(words)))])
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def majority_bits(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """Let rows of 64-bit words vote: a bit is set if the rows that have it hold over half of the small weights."""
    in_favour = np.zeros(64 * hashes.shape[1])
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8), axis=1
        )
        in_favour += weights[start : start + _VOTE_BATCH_SIZE].astype(
            np.float32
        ) @ bits.astype(np.float32)
    return np.packbits(2 * in_favour > weights.sum()).tobytes()


def find_close_positions(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all rows of two small arrays of 64-bit words that differ in at most ``radius`` bits."""
    distances = sum(
        np.bitwise_count(ours[:, None] ^ theirs)
        for ours, theirs in zip(left.T, right.T)
    )
    return np.nonzero(distances <= radius)


def find_connected_components(
    size: int, ends: np.ndarray, other_ends: np.ndarray
) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that the given links connect it to."""
    roots = np.arange(size)
    while (apart := roots[ends] != roots[other_ends]).any():
        ends = roots[ends[apart]]
        other_ends = roots[other_ends[apart]]
        np.minimum.at(roots, np.maximum(ends, other_ends), np.minimum(ends, other_ends))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
