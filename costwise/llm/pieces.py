"""Splitting long texts into parts that a tokenizer's split pattern treats alike."""

from __future__ import annotations

from collections.abc import Iterator

import regex

_PART = 1 << 20
_WORD_TO_SPACE = regex.compile(r"\S(?=\s)")


def parts(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut only between a
    visible character and white space, where no piece of a split can reach across."""
    start = 0
    while len(text) - start > _PART:
        cut = _WORD_TO_SPACE.search(text, start + _PART)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]
