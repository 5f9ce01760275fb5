"""Tokenization, letter case and character class expressions for payment descriptions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substr,
    translate,
    when,
)

# Includes non-breaking spaces and other Unicode separators, which \s does not match.
WHITESPACE_CHARS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"
PUNCTUATION_PATTERN = r"\p{Punct}"
TRIMMED_WORD_PATTERN = rf"(?=[^{WHITESPACE_CHARS}]){PUNCTUATION_PATTERN}*+((?:{PUNCTUATION_PATTERN}*+[^{WHITESPACE_CHARS}{PUNCTUATION_PATTERN}]++)*+){PUNCTUATION_PATTERN}*+"
LOWERCASE_PATTERN = r"\p{IsLowercase}"
UPPERCASE_PATTERN = r"\p{IsUppercase}"
TITLECASE_PATTERN = r"\p{Lt}"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Full case mapping would turn the Kelvin sign or a dotted I into ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalize_words(text: Column) -> Column:
    """Return :func:`words` lowercased and stripped of surrounding ASCII punctuation, which may leave empty strings."""
    return regexp_extract_all(ascii_lower(text), lit(TRIMMED_WORD_PATTERN), 1)


def extract_terms(text: Column) -> Column:
    """Extract lowercased runs of ASCII letters, used as input to the token models."""
    return regexp_extract_all(ascii_lower(text), lit("[a-z]+"), 0)


def is_lower(text: Column) -> Column:
    """Check whether text has a lowercase character and no uppercase or titlecase characters."""
    return text.rlike(LOWERCASE_PATTERN) & ~text.rlike(
        f"[{UPPERCASE_PATTERN}{TITLECASE_PATTERN}]"
    )


def is_upper(text: Column) -> Column:
    """Check whether text has an uppercase character and no lowercase or titlecase characters."""
    return ~text.rlike(f"[{LOWERCASE_PATTERN}{TITLECASE_PATTERN}]") & text.rlike(
        UPPERCASE_PATTERN
    )


def is_mixed_case(text: Column) -> Column:
    """Check whether text is neither all uppercase nor lowercase after its first character."""
    return ~is_upper(text) & ~is_lower(substr(text, lit(2)))


def has_punctuation(text: Column) -> Column:
    return text.rlike(PUNCTUATION_PATTERN)


def has_digit(text: Column) -> Column:
    return text.rlike(r"\p{Nd}")


def is_only_symbols(text: Column) -> Column:
    """Check whether text is non-empty and contains only digits and ASCII punctuation."""
    return text.rlike(r"\A[\p{Nd}\p{Punct}]++\z")
