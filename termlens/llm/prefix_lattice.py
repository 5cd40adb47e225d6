"""A lattice of all segmentations of a batch of words, built on the trie of those words.

Each node is a prefix, and each edge is a piece that extends one prefix to a longer one. Dynamic programming over
the edges scores each prefix once, regardless of how many words share it. The trie is built and traversed level by
level, so every step is vectorised across all words.
"""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termlens.llm.batches import utf8_view
from termlens.llm.merge_costs import NO_MERGE, ONE_BYTE

_ROOT = 0
_NONE = -1


@dataclass(frozen=True)
class PieceMatcher:
    """A vocabulary trie. ``moves[state]`` packs the parent state and byte; ``pieces[state]`` is the piece id if any."""

    moves: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, ids: Mapping[bytes, int]) -> "PieceMatcher":
        """Build the trie, numbering piece prefixes breadth-first so that ``moves`` is sorted."""
        prefixes = {piece[:length] for piece in ids for length in range(len(piece) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        transitions = [
            states[prefix[:-1]] << 8 | prefix[-1] if prefix else _NONE
            for prefix in states
        ]
        return cls(
            np.array(transitions),
            np.array([ids.get(prefix, _NONE) for prefix in states], np.int32),
        )

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning a negative value where there is no transition."""
        keys = states << 8 | labels
        indices = np.minimum(np.searchsorted(self.moves, keys), len(self.moves) - 1)
        return np.where(self.moves[indices] == keys, indices, _NONE)


class _Level(NamedTuple):
    """The incoming edges of the ``nodes`` at one depth, sorted by target and then by ascending piece length."""

    nodes: slice
    first_edges: np.ndarray
    origins: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class PrefixLattice:
    """A segmentation lattice over distinct words. ``terminals`` holds each word's node; ``size`` is the node count."""

    def __init__(self, words: pa.Array, matcher: PieceMatcher):
        data, offsets = utf8_view(words)
        self.terminals = np.full(len(words), _ROOT)
        self.size = 1
        self._levels: list[_Level] = []

        # Track the origin node, current node and matcher state of each partial piece match at the deepest level.
        origins = frontier = states = np.array([_ROOT])
        active_words = np.flatnonzero(np.diff(offsets))
        while len(active_words):
            depth = len(self._levels)
            transitions = (
                self.terminals[active_words] << 8 | data[offsets[active_words] + depth]
            )
            children, child_of_word = np.unique(transitions, return_inverse=True)
            nodes = self.size + np.arange(len(children))
            self.terminals[active_words] = nodes[child_of_word]

            child_indices, match_indices = _find_matching_indices(
                children >> 8, frontier
            )
            states = matcher.step(states[match_indices], children[child_indices] & 0xFF)
            valid = states != _NONE
            origins = origins[match_indices[valid]]
            frontier = nodes[child_indices[valid]]
            states = states[valid]
            self._add_level(nodes, origins, frontier, matcher.pieces[states])

            starts = np.searchsorted(frontier, nodes)
            origins = np.insert(origins, starts, nodes)
            frontier = np.insert(frontier, starts, nodes)
            states = np.insert(states, starts, _ROOT)
            active_words = active_words[
                offsets[active_words + 1] - offsets[active_words] > depth + 1
            ]

    def _add_level(
        self,
        nodes: np.ndarray,
        origins: np.ndarray,
        targets: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        complete = pieces != _NONE
        origins = origins[complete].astype(np.int32)
        targets = targets[complete].astype(np.int32)
        node_slice = slice(self.size, self.size + len(nodes))
        self._levels.append(
            _Level(
                node_slice,
                np.searchsorted(targets, nodes),
                origins,
                targets,
                pieces[complete],
            )
        )
        self.size += len(nodes)

    def best_lengths(self, scores: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each word's best segmentation. Ties favour the longer last piece."""
        best = np.zeros(self.size)
        lengths = np.zeros(self.size, np.int64)
        for level in self._levels:
            path_scores = best[level.origins] + scores[level.pieces]
            best[level.nodes] = np.maximum.reduceat(path_scores, level.first_edges)
            best_edges = np.where(
                path_scores == best[level.targets], np.arange(len(path_scores)), _NONE
            )
            lengths[level.nodes] = (
                lengths[
                    level.origins[np.maximum.reduceat(best_edges, level.first_edges)]
                ]
                + 1
            )
        return lengths[self.terminals]

    def merged_lengths(self, merges: np.ndarray) -> np.ndarray:
        """Return piece counts like `best_lengths`, but using BPE merge costs.

        The cost of a piece is its row in ``merges``, padded with `NO_MERGE` to the length of the longest piece.
        """
        lengths = np.zeros(self.size, np.int64)
        recent_levels = deque(
            [(slice(0, 1), np.zeros((1, 0), np.int64))], merges.shape[1]
        )
        for depth, level in enumerate(self._levels, start=1):
            best = np.full((level.nodes.stop - level.nodes.start, depth), NO_MERGE + 1)
            for size, (sources, costs) in enumerate(recent_levels, start=1):
                edges = np.flatnonzero(
                    (level.origins >= sources.start) & (level.origins < sources.stop)
                )
                if not len(edges):
                    continue
                origins = level.origins[edges]
                targets = level.targets[edges]
                edge_costs = np.minimum(
                    merges[level.pieces[edges], :size] + (depth - size) * ONE_BYTE,
                    NO_MERGE,
                )
                path_costs = np.sort(
                    np.hstack([costs[origins - sources.start], edge_costs])
                )
                is_better = _is_lexicographically_less(
                    path_costs, best[targets - level.nodes.start]
                )
                best[targets[is_better] - level.nodes.start] = path_costs[is_better]
                lengths[targets[is_better]] = lengths[origins[is_better]] + 1
            recent_levels.appendleft((level.nodes, best))
        return lengths[self.terminals]

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(scores)[self.terminals]

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its probability."""
        forward = self._forward(scores)
        node_flow = np.bincount(self.terminals, word_counts, self.size)
        expected = np.zeros(len(scores))
        for level in reversed(self._levels):
            edge_probabilities = np.exp(
                forward[level.origins] + scores[level.pieces] - forward[level.targets]
            )
            edge_flow = node_flow[level.targets] * edge_probabilities
            np.add.at(node_flow, level.origins, edge_flow)
            np.add.at(expected, level.pieces, edge_flow)
        return expected

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        forward = np.zeros(self.size)
        for level in self._levels:
            path_scores = forward[level.origins] + scores[level.pieces]
            forward[level.nodes] = np.logaddexp.reduceat(path_scores, level.first_edges)
        return forward


def _is_lexicographically_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each row of ``left`` is lexicographically less than the corresponding row of ``right``."""
    first_mismatch = np.arange(len(left)), (left != right).argmax(axis=1)
    return left[first_mismatch] < right[first_mismatch]


def _find_matching_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices ``i`` and ``j`` where ``keys[i] == sorted_keys[j]``, in order."""
    starts = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - starts
    key_indices = np.repeat(np.arange(len(keys)), counts)
    return (
        key_indices,
        np.arange(len(key_indices))
        + (starts - np.cumsum(counts) + counts)[key_indices],
    )
