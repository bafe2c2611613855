"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, replace

# Sequences of ASCII letters, digits and underscores, matched after lowercasing.
ASCII_WORD_PATTERN = "[a-z0-9_]+"


def tokens(text: Column | str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Return all ``pattern`` matches in the lowercased text, in order, or null for null input."""
    # Spark lowercases using the executor's locale, and Turkish maps these two letters differently.
    for uppercase_char in "Iİ":
        text = replace(text, lit(uppercase_char), lit(uppercase_char.lower()))
    return regexp_extract_all(lower(text), lit(pattern), 0)
