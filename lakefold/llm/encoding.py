"""Byte-pair encoding of text with public tokenizer files, chunk by chunk.

Words repeat, so the ids of a chunk are kept and looked up the next time. A
chunk is a stretch of text that the tokenizer never joins with its neighbours;
each new chunk is encoded by the tokenizer library itself.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

# How the byte-level vocabulary splits text before merging bytes.
BYTE_LEVEL_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                    r"""|\s+(?!\S)|\s+""")
# A space that a visible character follows begins a new byte-level chunk.
CHUNK_START = re.compile(r" (?=\S)")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, to ship to tasks (a few MB, whatever the corpus)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class KnownChunks(dict):
    """Ids by chunk, as little-endian unsigned 32-bit bytes; new chunks are encoded once.

    ``most`` bounds the entries, and with them a task's memory.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = 1_000_000):
        super().__init__()
        self.encode = encode
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids


class WordEncoder:
    """Ids by a vocabulary that drops white space and marks the ends of words."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks = KnownChunks(self.direct)

    def direct(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))


class ByteEncoder:
    """Ids by a byte-level vocabulary, in which a space belongs to the word after it."""

    def __init__(self, ranks: bytes, end_of_text: str = "<|endoftext|>"):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT,
                                          mergeable_ranks=table,
                                          special_tokens={end_of_text: len(table)})
        self.chunks = KnownChunks(lambda chunk: self.direct(" " + chunk))

    def direct(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def encode(self, text: str) -> bytes:
        first, *rest = CHUNK_START.split(text)
        return (array("I", self.direct(first)).tobytes()
                + b"".join(map(self.chunks.__getitem__, rest)))
