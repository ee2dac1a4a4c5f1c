"""Words and shingles as plain Python states them."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def prose(random, n: int) -> str:
    """Made-up words without meaning."""
    return " ".join("".join(random.choice("bdfklmnprst") + random.choice("aeiou") for _ in range(random.randint(1, 4))) for _ in range(n))
