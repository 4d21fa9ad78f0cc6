"""Character n-grams of names, used to run searches as equi-joins.

N-grams are extracted with a lookahead regex. This is linear in the length of the text, whereas a
``substring`` call per position would be quadratic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def substrings(text: Column, length: int) -> Column:
    """Return the distinct substrings of ``length`` code points."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))
    )


def padded_words(text: Column) -> Column:
    """Return the lowercase alphanumeric words, each prefixed by two spaces, plus a final space."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  "))
    return F.concat(F.lit("  "), words, F.lit(" "))


def trigrams(words: Column) -> Column:
    """Return the distinct trigrams of :func:`padded_words` output, for fuzzy name matching.

    Each word, with two leading spaces and one trailing space, yields all substrings of three code
    points. Adjacent words share padding, so only windows ending in two spaces are excluded.
    """
    return F.array_distinct(F.regexp_extract_all(words, F.lit("(?=(.(?!  )..)).")))
