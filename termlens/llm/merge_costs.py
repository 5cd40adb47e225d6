"""Piece costs that make a word's minimum-cost segmentation match its BPE segmentation.

BPE always applies the highest-priority merge available. If each segmentation is represented by the list of merges
that build its pieces, in the order they would be applied, the BPE segmentation has the lexicographically smallest
list. Each list is the union of the per-piece lists, so a shortest-path search can add and compare them just like
negative log-probabilities.

Each merge is encoded as one integer, normally ordered by rank and then by offset in the word. A merge enabled by an
earlier one, with equal or higher priority, is applied immediately and therefore sorts directly after its trigger.
"""

from collections.abc import Mapping
from itertools import accumulate

# Adding this to an encoded merge advances its offset in the word by one byte.
ONE_BYTE = 1 << 32

# End-of-list sentinel that sorts after every merge.
NO_MERGE = 1 << 62

MAX_RANK = (1 << 18) - 1

_ONE_RANK = ONE_BYTE << 11
_ONE_FOLLOWER = 1 << 26
_FOLLOWER_RANK = 1 << 8


def get_merge_sequence(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the encoded merges BPE applies to build ``piece``, or None if BPE never produces it.

    ``ranks`` maps every piece to its 1-based rank. Assembling a character from its bytes counts as a rank-0 merge.
    """
    symbols = list(piece)
    offsets = list(accumulate((len(symbol.encode()) for symbol in symbols), initial=0))
    merges = [
        offset * ONE_BYTE
        for offset, symbol in zip(offsets, symbols)
        if not symbol.isascii() and symbol in ranks
    ]
    trigger, num_followers = (0, 0), 0
    while len(symbols) > 1:
        pairs = map(str.__add__, symbols, symbols[1:])
        candidates = [
            (ranks[pair], left) for left, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        rank, left = min(candidates)
        trigger, num_followers = (
            ((rank, offsets[left]), 0)
            if (rank, offsets[left]) > trigger
            else (trigger, num_followers + 1)
        )
        secondary_key = (
            num_followers * _ONE_FOLLOWER
            + rank * _FOLLOWER_RANK
            + offsets[left]
            - trigger[1]
        )
        merges.append(trigger[0] * _ONE_RANK + trigger[1] * ONE_BYTE + secondary_key)
        symbols[left] += symbols.pop(left + 1)
        del offsets[left + 1]
    return merges
