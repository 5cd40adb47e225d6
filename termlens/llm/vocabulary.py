"""Load a public SentencePiece vocabulary as byte-level pieces, each with its own cost."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from termlens.llm.batches import WordBatch, split_words, utf8_view, find_word_starts
from termlens.llm.merge_costs import MAX_RANK, get_merge_sequence

DEFAULT_MODEL = "piece_bpe_32k.model"

# A span with no safe split point, such as one repeated letter, is split into words of about this many bytes.
MAX_WORD_LENGTH = 256

_SPACE_MARKER = "▁"
_OUT_OF_VOCAB_CHAR = "\uffff"
_BYTE_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes (``spellings``) and ``scores`` indexed by id, plus the bytes-to-id lookup ``ids`` used for encoding.

    Every byte has an id, so any text can be encoded. Control tokens map to empty bytes. Scores are
    log-probabilities for a unigram model, and integers that rank the ``pieces`` for a BPE model.
    """

    spellings: list[bytes]
    scores: np.ndarray
    ids: dict[bytes, int]
    pieces: dict[str, int]
    model_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, `DEFAULT_MODEL` by default. It must have byte fallback and must not normalize text."""
        model = SentencePieceProcessor(
            model_file=path or get_tokenizer_path(DEFAULT_MODEL)
        )
        all_ids = range(model.get_piece_size())
        byte_ids = [id_ for id_ in all_ids if model.is_byte(id_)]
        if (
            len(byte_ids) != 256
            or model.normalize("A  ﬁ").replace(_SPACE_MARKER, " ") != " A  ﬁ"
        ):
            raise ValueError(
                "the model must have byte fallback, add a leading space and change nothing else"
            )
        piece_bytes = [_get_piece_bytes(model, id_) for id_ in all_ids]
        piece_ids = [
            id_ for id_ in all_ids if piece_bytes[id_] and not model.is_byte(id_)
        ]

        scores = np.array([model.get_score(id_) for id_ in all_ids])
        scores[byte_ids] = scores[piece_ids].min() - _BYTE_PENALTY
        ids = {piece_bytes[id_]: id_ for id_ in byte_ids + piece_ids}
        pieces = {piece_bytes[id_].decode(): id_ for id_ in piece_ids}
        return cls(piece_bytes, scores, ids, pieces, model.serialized_model_proto())

    @cached_property
    def merges(self) -> dict[int, list[int]] | None:
        """The merge costs of every id a BPE model can emit (see `termlens.llm.merge_costs`), or None if not BPE."""
        if (self.scores != np.round(self.scores)).any():
            return None
        unique_scores, ranks = np.unique(
            -self.scores[list(self.pieces.values())], return_inverse=True
        )
        if len(unique_scores) > MAX_RANK:
            raise ValueError(f"a BPE model may have at most {MAX_RANK} pieces")
        ranks = dict(zip(self.pieces, (ranks + 1).tolist()))
        merges_by_id = {
            id_: get_merge_sequence(piece, ranks) for piece, id_ in self.pieces.items()
        }
        return {
            id_: merges
            for id_ in self.ids.values()
            if (merges := merges_by_id.get(id_, [])) is not None
        }

    def pre_tokenizer(self) -> "PreTokenizer":
        """Build the pre-tokenizer for this vocabulary."""
        can_split = np.ones((256, 256), bool)
        can_split[:, _CONTINUATION_BYTES] = False
        for pair in {
            pair for piece_bytes in self.ids for pair in pairwise(piece_bytes)
        }:
            can_split[pair] = False
        return PreTokenizer(
            can_split, np.array([*map(len, self.spellings)], np.int16), self.model_file
        )


def _get_piece_bytes(model: SentencePieceProcessor, id_: int) -> bytes:
    piece = model.id_to_piece(id_)
    if model.is_byte(id_):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_):
        return b""
    return piece.replace(_SPACE_MARKER, " ").encode()


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text at character boundaries whose surrounding byte pair does not occur in any piece.

    No piece can cross such a boundary, so words can be segmented independently without changing the result. A span
    of over `MAX_WORD_LENGTH` bytes without one is split at SentencePiece's own token boundaries. This also preserves
    the optimal segmentation, because any contiguous sequence of its pieces is optimal for the text it covers.
    """

    cuts_between: np.ndarray
    piece_sizes: np.ndarray
    model_file: bytes

    def __call__(self, texts: pa.Array) -> WordBatch:
        """Split each text into words, first prepending a space to non-empty texts as SentencePiece does."""
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        bounds = np.flatnonzero(find_word_starts(texts, self.cuts_between))
        long_word_indices = np.flatnonzero(np.diff(bounds) > MAX_WORD_LENGTH)
        if len(long_word_indices):
            data = utf8_view(texts)[0]
            extra_bounds = [
                bounds[i] + self._cuts_in(data[bounds[i] : bounds[i + 1]])
                for i in long_word_indices
            ]
            bounds = np.sort(np.concatenate([bounds, *extra_bounds]))
        return split_words(texts, bounds)

    def _cuts_in(self, span: np.ndarray) -> np.ndarray:
        """Return split offsets: the first shared piece and character boundary after every `MAX_WORD_LENGTH` bytes."""
        escaped = _OUT_OF_VOCAB_CHAR + span.tobytes().decode().replace(
            _SPACE_MARKER, _OUT_OF_VOCAB_CHAR
        )
        sizes = self.piece_sizes[self._model.encode(escaped)]
        starts = len(span) - np.cumsum(sizes[::-1])[::-1]
        starts = starts[starts >= 0]
        starts = starts[span[starts] >> 6 != 0b10]
        return starts[np.diff(starts // MAX_WORD_LENGTH, prepend=0) > 0]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)
