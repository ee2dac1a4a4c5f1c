"""Public tokenizers inside tasks: word by word, with a memory of words seen before.

A single space or line feed between two visible characters always begins a new
token, in byte-level vocabularies and in those whose pieces hold no space after
another character and no line feed.  So a text can be cut there, each word is
encoded once by the library, and the results follow each other as they do for
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

#: Before a space or line feed between characters that are neither white space nor the sign that stands for a space in pieces.
CUT = re.compile("(?<=[^\\s▁])(?=[ \n][^\\s▁])")
#: What else may stand beside spaces and line feeds, in text without other unprintable characters.
UNEVEN = ("  ", " \n", "\n ", "\n\n", "▁")
#: Characters of all texts in each of a memory's two halves, with 16 more for each text.
MEMORY = 8_000_000


class Remembered(dict):
    """Values of a function by text, in bounded memory.

    Once this half is full it becomes the older one, whose texts are forgotten
    unless they come again.  Long texts are never kept.
    """

    def __init__(self, function: Callable[[str], Any]) -> None:
        self._function = function
        self._older: dict[str, Any] = {}
        self._held = 0

    def __missing__(self, key: str) -> Any:
        value = self._older[key] if key in self._older else self._function(key)
        if len(key) <= 256:
            if self._held >= MEMORY:
                self._older, self._held = dict(self), 0
                self.clear()
            self._held += len(key) + 16
            self[key] = value
        return value


def spaced_words(text: str) -> list[str]:
    """The words of a text; each but the first begins with its space or line feed."""
    even = text.replace("\n", "").isprintable() and text.strip(" \n") == text and not any(odd in text for odd in UNEVEN)
    # Such text holds no zero bytes, so they can mark the cuts; this is much faster than the pattern.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if even else CUT.split(text)
