"""Context-free pieces of texts and a bounded cache of their token ids.

Byte-level BPE splits a text into pre-tokens before it merges anything, and no
pre-token holds white space after other characters. So a text may be cut before each
run of white space, the pieces encoded apart, and their ids joined: the result is that
of the whole text. Pieces repeat often, which makes this several times faster.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence

import regex
from tokenizers import Tokenizer

# The pre-token pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# How vocabulary files write bytes: printable Latin-1 characters stand for themselves, the others
# for the characters from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

PIECES = re.compile(r"\s*\S+|\s+")
CACHED_PIECES = 900_000
LONGEST_CACHED = 64


class ChunkEncoder:
    """Encodes texts word by word; ``encode_token`` gives the ids of one pre-token.

    The cache is emptied when full, so memory stays bounded whatever the corpus.
    """

    def __init__(self, encode_token: Callable[[str], Sequence[int]]):
        self.encode_token = encode_token
        self.after_space: dict[str, bytes] = {}  # by word: ids of a space and the word
        self.marks = {mark: self._ids(mark) for mark in "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        known = self.after_space
        new = set(words).difference(known)
        if any(not w or w[0].isspace() for w in new) or first.isspace():
            # A run of white space longer than one space: cut at the runs instead.
            return b"".join([self._piece(piece) for piece in PIECES.findall(text)])
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self._after_space(word)
        out = self._piece(first) + b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
        return out

    def _after_space(self, word: str) -> bytes:
        if word.isalpha():
            return self._ids(" " + word)
        stem, mark = word[:-1], word[-1]
        if mark in self.marks and stem.isalpha():
            return (self.after_space.get(stem) or self._ids(" " + stem)) + self.marks[mark]
        return self._piece(" " + word)

    def _piece(self, piece: str) -> bytes:
        return b"".join([self.marks.get(token) or self._ids(token) for token in SPLIT.findall(piece)])

    def _ids(self, token: str) -> bytes:
        return array("I", self.encode_token(token)).tobytes()


_encoders: dict[str, ChunkEncoder] = {}


def library_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this worker process for a tokenizer file of the ``tokenizers`` library.

    The file must hold a byte-level BPE. Strings of special tokens inside a text are
    ordinary text, and no special tokens are added.
    """
    if tokenizer_file not in _encoders:
        merge = Tokenizer.from_file(tokenizer_file).model.tokenize

        def encode(token: str) -> list[int]:
            return [t.id for t in merge(token.encode().decode("latin-1").translate(BYTE_LETTERS))]

        _encoders[tokenizer_file] = ChunkEncoder(encode)
    return _encoders[tokenizer_file]
