"""Word-level caching for tokenizers, used inside tasks.

Splitting texts at white space before encoding changes no token when the
tokenizer's own split pattern never joins characters across it, and the same
words come again and again, so each worker keeps what it computed for a chunk.
"""

from __future__ import annotations

import re

#: Unicode's White_Space characters, as ranges for a character class.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[^{WHITE_SPACE}]+")
#: A word with the white space before it, or white space at the end of the text.
SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


class ChunkCache(dict):
    """Results per chunk; at most ``max_chunks``, those used lately. Long chunks are not kept."""

    def __init__(self, compute, max_chunks: int = 800_000, max_chars: int = 100):
        super().__init__()
        self.compute, self.max_chunks, self.max_chars = compute, max_chunks, max_chars
        #: Results that were not used since this half of the cache was last filled.
        self.older = {}

    def __missing__(self, chunk):
        value = self.older.pop(chunk) if chunk in self.older else self.compute(chunk)
        if len(chunk) <= self.max_chars:
            if len(self) >= self.max_chunks // 2:
                self.older = dict(self)
                self.clear()
            self[chunk] = value
        return value
