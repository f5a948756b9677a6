"""Token encoders for executors that remember what they have encoded.

Byte-pair encoders treat the words of a text one by one, so a text's tokens
are those of its words at any cut that the encoder's own word rule also makes.
Natural text repeats its words; looking them up is several times as fast as
encoding them again.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and signs on whose classes every Unicode version agrees.
_PLAIN = re.compile("[ -~\nÀ-ſ]+")
_BEFORE_WORD = re.compile(" (?=[^\\s᠎])")


class PieceCache(dict):
    """Values of text pieces, made on first sight; emptied when ``limit`` pieces are held."""

    def __init__(self, make: Callable[[str], object], limit: int = 600_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece: str):
        value = self.make(piece)
        if len(self) >= self.limit:
            self.clear()
        self[piece] = value
        return value


class _UnsafeCut(Exception):
    """White space follows the blank at which the text was cut."""


class ByteLevelEncoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    A text is cut before each blank that a non-white character follows: the
    word rule always starts a word there.  Special strings in a text become
    their special tokens, the library's default.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.fast = _rank_encoder(vocabulary)
        self.words = PieceCache(self._word)

    def _encode(self, piece: str) -> bytes:
        if self.fast and "<|" not in piece and _PLAIN.fullmatch(piece):
            ids = self.fast.encode_ordinary(piece)
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[0] == "᠎":
            raise _UnsafeCut
        return self._encode(" " + word)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return b"".join([self._encode(first), *map(self.words.__getitem__, words)])
        except _UnsafeCut:
            first, *words = _BEFORE_WORD.split(text)
            return b"".join([self._encode(first), *map(self.words.__getitem__, words)])


def _rank_encoder(vocabulary: str) -> tiktoken.Encoding | None:
    """The same vocabulary in the faster library, if its ids follow the merge order."""
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    # The vocabulary writes bytes as printable characters: 33-126, 161-172 and
    # 174-255 stand for themselves, the others for 256 and up in order.
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [ids.get(m) for m in merged] != list(range(256, 256 + len(merged))):
        return None
    ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: str) -> ByteLevelEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return ByteLevelEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """A tokenizer file, read once on the driver and sent along (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
