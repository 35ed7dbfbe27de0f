"""Terms of whole texts as UTF-8 bytes, with A-Z lower-cased and all other letters as they are."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20


def term_pattern(ascii_characters: bytes) -> re.Pattern[bytes]:
    """Longest runs of the given ASCII characters (as in a regular expression's brackets) and all beyond ASCII."""
    return re.compile(rb"[" + ascii_characters + rb"\x80-\xff]+")


def term_lists(text: bytes | None, pattern: re.Pattern[bytes], gap: re.Pattern[bytes]) -> Iterator[list[bytes]]:
    """Yield all terms of a text in lists of bounded size; long texts are cut at a ``gap`` between terms."""
    text = (text or b"").lower()
    start = 0
    while start < len(text):
        cut = gap.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield pattern.findall(text, start, end)
        start = end


def gap_pattern(ascii_characters: bytes) -> re.Pattern[bytes]:
    return re.compile(rb"[^" + ascii_characters + rb"\x80-\xff]")
