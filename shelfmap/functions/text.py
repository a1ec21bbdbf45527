"""Text segmentation for the term dictionaries.

The segmenter lower-cases the text and cuts it into tokens: each Han
character is one token and each maximal run of other letters or digits is
one token; every other character only separates.  Tokens are joined by
single spaces.  It is a pure column expression, so any text length runs
on the executors without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han characters are isolated by spaces first, so that the letter-or-digit
# run pattern then yields them one by one.
HAN_CHAR = r"(\p{IsHan})"
WORD_RUN = r"\p{IsHan}|[\p{L}\p{N}]+"


def term_tokens(text: Column | str) -> Column:
    """``array<string>`` of the tokens of a text, in order."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.lower(text), HAN_CHAR, " $1 ")
    return F.regexp_extract_all(spaced, F.lit(WORD_RUN), 0)


def segment_terms(text: Column | str) -> Column:
    """The normalised term string of a text: its tokens joined by single spaces."""
    return F.array_join(term_tokens(text), " ")
