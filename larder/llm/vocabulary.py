"""Byte-level BPE vocabulary that loads ``tokenizers`` files and matches that library's output exactly."""

import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from larder.llm.arrays import from_binary_array

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map, in order, to code points from 256 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
# Maximum text length for the tiktoken fast path, whose regex engine has a limited stack.
FAST_TEXT_CHARS = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``pieces`` holds each token's bytes; ``opens`` and ``closes`` mark safe split points.

    The pre-tokenizer always splits between a ``closes`` token (ending in non-whitespace) and an ``opens`` token
    (starting with a space or line feed), so the two sides tokenize independently.
    """

    tokenizer: Tokenizer
    fast: tiktoken.Encoding | None
    needs_tokenizer: re.Pattern
    pieces: pa.Array
    opens: np.ndarray
    closes: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file readable from the driver, ignoring its truncation and padding settings."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_config(config, path)

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 256))
        bpe_tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        id_to_piece = bpe_tokens | {
            token_id: content.encode() for token_id, content in added_tokens.items()
        }
        pieces = [
            id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 1)
        ]
        ranks = {
            piece: token_id
            for token_id, piece in bpe_tokens.items()
            if token_id not in added_tokens
        }
        fast_encoder = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        whitespace_last_bytes = {
            chr(code).encode()[-1:] for code in range(0x10000) if chr(code).isspace()
        }
        return cls(
            tokenizer,
            (
                fast_encoder
                if _ids_match_merge_order(tokenizer, config, added_tokens)
                else None
            ),
            re.compile(
                "|".join(
                    [_unstable_unicode_class(), *map(re.escape, added_tokens.values())]
                )
            ),
            pa.array(pieces, pa.large_binary()),
            np.array([piece[:1] in (b" ", b"\n") for piece in pieces]),
            np.array([piece[-1:] not in whitespace_last_bytes for piece in pieces]),
        )

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Special tokens in the text are recognised, but none are added."""
        text = data.decode()
        if (
            self.fast is None
            or len(text) > FAST_TEXT_CHARS
            or self.needs_tokenizer.search(text)
        ):
            return np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self.fast.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def spell(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids, returning a byte buffer and each token's offset in it."""
        return from_binary_array(self.pieces.take(token_ids))


def _validate_byte_level_config(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE vocabulary that keeps text as it is"
        )


def _ids_match_merge_order(
    tokenizer: Tokenizer, config: dict, added_tokens: dict[int, str]
) -> bool:
    """Check whether merging by token id, as tiktoken does, is equivalent to applying the merge list.

    This holds if ids increase in merge order and every token's bytes merge back into that token.
    """
    vocab = config["model"]["vocab"]
    merge_ids = [vocab["".join(pair)] for pair in config["model"]["merges"]]
    tokenize = tokenizer.model.tokenize
    return merge_ids == sorted(set(merge_ids)) and all(
        len(tokenize(token)) == 1 or token_id in added_tokens
        for token, token_id in vocab.items()
    )


def _unstable_unicode_class() -> str:
    """Build a regex class of characters changed since Unicode 3.2, which regex engines may classify differently."""
    categories = [
        (unicodedata.ucd_3_2_0.category(chr(code)), unicodedata.category(chr(code)))
        for code in range(0x10000)
    ]
    is_stable = np.array(
        [old != "Cn" and old[0] == current[0] for old, current in categories]
    )
    stable_ranges = np.flatnonzero(
        np.diff(is_stable, prepend=False, append=False)
    ).reshape(-1, 2)
    return (
        "[^"
        + "".join(f"\\u{start:04x}-\\u{end - 1:04x}" for start, end in stable_ranges)
        + "]"
    )
