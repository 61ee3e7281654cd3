"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this kind cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_ranks() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def definition_beside(ranks: str) -> str | None:
    """The same vocabulary as a .json definition in the folder of `ranks`, if there is one."""
    path = os.path.splitext(ranks)[0] + ".json"
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as lines:
        return lines.read()


class Encoder:
    """A vocabulary given as lines of base64 token and rank; `<|endoftext|>` is the id after the last.

    The fast encoder fails on runs of about a million white-space characters; such texts go to a
    slower one, made from the `definition` of the same vocabulary when it is first needed.
    """

    def __init__(self, ranks: str, definition: str | None = None) -> None:
        self.definition, self.slow = definition, None
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.model = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=merges,
                                       special_tokens={END_OF_TEXT: len(merges)})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.model.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            if self.definition is None:
                raise
        self.slow = self.slow or Tokenizer.from_str(self.definition)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4")
