"""Encode text to token ids using a ``tokenizers`` JSON file."""

import json
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern that byte-level pre-tokenizers apply before BPE merges. The atomic group matches in one step.
_BYTE_LEVEL_SPLIT = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    # Byte-level vocabularies store visible bytes as is and remap the rest, in order, to code points starting at 256.
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {byte: byte for byte in range(256) if byte not in remapped} | dict(
        enumerate(remapped, start=256)
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids, strict=True)
    }


class TokenEncoder:
    """Text encoder whose tokenizer file is read once on the driver and serialized with the tasks.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding. Plain
    byte-level vocabularies use ``tiktoken``, which produces the same ids in a sixth of the time.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            self._source = file.read()
        config = json.loads(self._source)
        self._ranks = _extract_merge_ranks(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def start(self) -> Callable[[str], np.ndarray]:
        """Build a function that encodes text to token ids. Initialization is slow, so call this once per task."""

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._source)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_with_tokenizers(text: str) -> np.ndarray:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self._ranks is None:
            return encode_with_tokenizers
        # tiktoken never receives an added token, but with none registered it would check for one at every position.
        encoding = tiktoken.Encoding(
            "file",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

        def encode_with_tiktoken(text: str) -> np.ndarray:
            if any(token in text for token in self._added):
                return encode_with_tokenizers(text)
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
                return encode_with_tokenizers(text)

        return encode_with_tiktoken
