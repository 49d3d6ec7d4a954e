"""Per-word results: tokenizers work word by word, and a corpus repeats its words."""

from __future__ import annotations

import sys
from collections.abc import Callable

from rollstat.llm.byte_bpe import SAFE_CUT

OTHER_SPACES = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and c not in " \n"]


def spaced_words(text: str) -> list[str]:
    """Split at every single space that stands between two visible characters.

    Runs of white space stay inside the words, so a tokenizer that starts a new
    token at such a space gives the same tokens for the parts as for the whole.
    """
    plain = text.strip(" \n") == text and not any(
        spaces in text for spaces in ("  ", " \n", "\n ", *OTHER_SPACES))
    return text.split(" ") if plain else SAFE_CUT.split(text)


class WordCache(dict):
    """Results of ``compute`` by word; it starts anew when it holds ``limit`` words, which bounds its memory."""

    def __init__(self, compute: Callable[[str], object], limit: int = 1_000_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        result = self.compute(word)
        if len(word) < 100:
            self[word] = result
        return result
