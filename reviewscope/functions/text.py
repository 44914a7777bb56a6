"""Splitting review text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators. "whitespace": any run of Unicode White_Space characters or the information
# separators U+001C to U+001F (the characters Python's str.split() treats as space).
# "space": the single space character U+0020 only; other blanks stay inside words.
WORD_SPLIT_PATTERNS = {
    "whitespace": r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+",
    "space": " ",
}


def word_split_pattern(split: str) -> str:
    try:
        return WORD_SPLIT_PATTERNS[split]
    except KeyError:
        raise ValueError(f"split must be one of {sorted(WORD_SPLIT_PATTERNS)}, not {split!r}") from None


def qualifying_words(text: Column | str, split: str = "whitespace", min_len: int = 4) -> Column:
    """Array of the words of ``text`` with at least ``min_len`` code points, in text order.

    Words keep their case, punctuation and markup. NULL text gives an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.coalesce(text, F.lit("")), word_split_pattern(split))
    return F.filter(pieces, lambda w: F.length(w) >= min_len)
