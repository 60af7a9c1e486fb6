"""Predicates and conversions for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Matches any character except Unicode whitespace and the four ASCII separators U+001C to U+001F.
NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def has_visible_text(text: Column) -> Column:
    """Check whether the string contains a non-whitespace character."""
    # Fast path: most strings start with a visible ASCII character, which avoids decoding them for the regex.
    return ((text >= "!") & (text < "~")) | text.rlike(NON_WHITESPACE_PATTERN)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
