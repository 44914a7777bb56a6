"""Column-level helpers built from Spark's own expressions (no Python UDFs)."""

from reviewscope.functions.numbers import empty_to_null, strict_int, utility
from reviewscope.functions.text import WORD_SPLIT_PATTERNS, qualifying_words, word_split_pattern
from reviewscope.functions.time import review_year

__all__ = [
    "empty_to_null", "strict_int", "utility", "WORD_SPLIT_PATTERNS", "qualifying_words",
    "word_split_pattern", "review_year",
]
