"""A public byte-level BPE tokenizer, loaded from a Hugging Face ``tokenizers`` file.

Encoding uses ``tiktoken``, which produces the same ids in a tenth of the time because it does not track offsets.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from termlens.llm.vocabulary import get_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern. Matching whitespace in chunks of 1000 gives the same matches and
# prevents very long runs from overflowing the regex engine's stack.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1000})*\s+(?!\S)|\s+"

# Tokenizer files represent these bytes as themselves and map the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, with regular token ids keyed by bytes and added token ids keyed by text."""

    ids: dict[bytes, int]
    added_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a standard byte-level tokenizer whose ids are in merge order. Defaults to `DEFAULT_TOKENIZER`."""
        config = json.loads(
            Path(path or get_tokenizer_path(DEFAULT_TOKENIZER)).read_text(
                encoding="utf-8"
            )
        )
        if not _is_standard(config):
            raise ValueError(
                "the tokenizer must split by the byte-level pattern and number tokens in merge order"
            )
        non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        regular_tokens = [
            (token, id_)
            for token, id_ in config["model"]["vocab"].items()
            if token not in added_ids
        ]
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): id_
                for token, id_ in regular_tokens
            },
            added_ids,
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        bytes_by_id = {id_: token_bytes for token_bytes, id_ in self.ids.items()}
        bytes_by_id |= {id_: text.encode() for text, id_ in self.added_ids.items()}
        return [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. No special tokens are inserted, but added tokens in the text get their own ids."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ids,
            special_tokens=self.added_ids,
        )


def _is_standard(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_standard_split
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
