"""Word tokens of a text column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of the ASCII letters a-z and the straight apostrophe, after
# lower-casing; every other character separates words.
WORD_SPLIT_PATTERN = r"[^a-z']+"


def word_tokens(text: Column | str, pattern: str = WORD_SPLIT_PATTERN) -> Column:
    """Array of the non-empty lower-case pieces of ``text`` between separators."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.lower(text), pattern)
    return F.filter(pieces, lambda w: F.length(w) > 0)
