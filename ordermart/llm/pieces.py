"""Texts cut at single spaces between words, the places where a byte-level tokenizer always cuts too.

Byte-level BPE tokenizers first split a text so that a word takes the space
before it along. A single space with visible characters on both sides therefore
always begins a new token, and what lies between two such spaces can be encoded
once and looked up wherever it comes again.
"""

from __future__ import annotations

import re

# A space next to further white space; such spaces are not cut at.
_WIDE_GAP = re.compile(r" \s|\s ")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_text(text: str) -> tuple[str, list[str]]:
    """The text up to the first cut, and the rest in pieces without the space that each begins with."""
    if _WIDE_GAP.search(text) or text[:1].isspace() or text[-1:].isspace():
        parts = _CUT.split(text)
    else:
        parts = text.split(" ")
    return parts[0], parts[1:]


def text_blocks(texts: list[str | None], limit: int = 2 << 20):
    """Runs (first, last, texts) of a few megabytes; null texts count as empty."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= limit or at == len(texts) - 1:
            yield first, at + 1, [t or "" for t in texts[first : at + 1]]
            first, size = at + 1, 0
