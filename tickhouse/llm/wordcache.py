"""A bounded memory of what each word encodes to, kept by a worker between batches."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """``cache[word]`` computes a missing entry; a full cache starts afresh, which costs time only."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 400_000) -> None:
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids
