"""Token ids of whole texts, fast enough for a corpus."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte-level vocabularies write these bytes as the characters with their numbers
# and all others, in order, as the characters from 256 on.
PRINTED_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in PRINTED_BYTES]
    return {chr(b): b for b in PRINTED_BYTES} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with a tokenizer file, as ``tokenizers`` does without adding
    special tokens.

    ``encode`` returns each text's ids as little-endian unsigned 32-bit integers in
    bytes.  A byte-level vocabulary whose merges are in the order of its ids gives
    the same ids several times faster with ``tiktoken``; other files, and texts that
    hold the name of a special token, go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.fast = self._merged_by_rank(spec) if self._is_byte_level(spec) else None

    @staticmethod
    def _is_byte_level(spec: dict) -> bool:
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or splitter["add_prefix_space"]:
            return False
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if spec["normalizer"] or model.get("type") != "BPE" or not plain:
            return False
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return merged == sorted(merged)

    def _merged_by_rank(self, spec: dict) -> tiktoken.Encoding:
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        return tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if self.fast and not any(token in text for token in self.special):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        return [np.array(self._ids(text), "<u4").tobytes() for text in texts]


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's own encoder for this file, kept between tasks."""
    return TextEncoder(path)
