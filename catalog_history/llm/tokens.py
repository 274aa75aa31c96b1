"""Exact token ids and counts, one white-space separated chunk at a time.

The vocabulary used drops white space and never lets a token span it, so a text's
ids are those of its chunks in order. Chunks repeat, so most come from a cache.
"""

from __future__ import annotations

import os
from array import array

from catalog_history.llm.text import WordCache, kept

#: Characters that str.split() takes as white space and the tokenizer does not.
_CONTROL_SPACES = "\x1c\x1d\x1e\x1f"

#: How byte-level vocabularies write bytes: visible Latin-1 characters stand for
#: themselves, the other bytes for the characters from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - _VISIBLE))}


class ChunkTokenizer:
    """Token ids of texts for a byte-level tokenizer that lower-cases and drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.chunks = WordCache(self._encode, limit=800_000)

    def _encode(self, chunk: str) -> bytes:
        word = chunk[:-1] if chunk[-1:] in (".", ",") else chunk
        lowered = word.lower()
        if not lowered.isalpha() or max(lowered) >= "\u0300":
            return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        # A plain word is one unit for the vocabulary, and so is a full stop or comma after it.
        written = lowered if lowered.isascii() else "".join(map(_WRITTEN.__getitem__, lowered.encode()))
        ids = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        return ids if word is chunk else ids + self.chunks[chunk[-1]]

    def split(self, text: str) -> list[str]:
        if any(c in text for c in _CONTROL_SPACES):
            return text.split(" ")
        return text.split()

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, each as a little-endian unsigned 32-bit number."""
        return b"".join(map(self.chunks.__getitem__, self.split(text)))

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4


def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per worker process, so that later tasks find the words of earlier ones."""
    return kept(path, lambda: ChunkTokenizer(path))
