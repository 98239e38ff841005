"""Byte-pair token ids and the bytes of every token, from vocabulary files that executors hold.

A vocabulary in the JSON format of the tokenizers library whose ids follow the order of its merges is the
same as a list of ranks, which tiktoken applies several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

SPACE = "▁"
# How byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter to byte.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encodes plain text with a byte-level vocabulary; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"] for t in stored["added_tokens"]}
        letters = byte_letters()
        tokens = {bytes(letters[c] for c in piece): i for piece, i in stored["model"]["vocab"].items() if piece not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        order = [stored["model"]["vocab"]["".join(m)] for m in merges]
        if order != sorted(order):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        self.encode = Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.lengths[i] = len(token)


class Pieces:
    """Encodes plain text with a SentencePiece vocabulary, which puts a space before it."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.encode = lambda text: model.encode(text, num_threads=1)
        self.tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                       for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
        self.lengths = np.array([len(t) for t in self.tokens])


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for all tasks of a Python worker."""
    return BytePairs(path)


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One encoder for all tasks of a Python worker."""
    return Pieces(path)
