"""String expressions for cashtags, words, whitespace and delimiters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dollar sign and up to five uppercase letters. No word boundary: `$ABCDEFG` yields ABCDE.
CASHTAG_PATTERN = r"\$([A-Z]{1,5})"

WORD_PATTERN = "[a-z]+"

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680]
        + [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(f"[^{WHITE_SPACE}]"))


def has_cashtag(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(CASHTAG_PATTERN))


def extract_first_cashtag(text: Column | str) -> Column:
    """Extract the first cashtag's ticker, or an empty string if there is none."""
    return F.regexp_extract(text, CASHTAG_PATTERN, 1)


def extract_all_cashtags(text: Column | str) -> Column:
    """Extract all cashtag tickers, including duplicates."""
    return F.regexp_extract_all(text, F.lit(CASHTAG_PATTERN), 1)


def distinct_cashtags(text: Column | str) -> Column:
    """Extract the distinct cashtag tickers in order of first appearance."""
    return F.array_distinct(extract_all_cashtags(text))


def extract_words(text: Column | str) -> Column:
    """Lowercase the text and extract all `[a-z]+` tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def before_marker(text: Column | str, marker: str) -> Column:
    """Return the text before the first marker, or the whole text if there is no marker."""
    return F.substring_index(text, marker, 1)


def between_markers(text: Column | str, marker: str) -> Column:
    """Return the text between the first marker and the second (or the end); null if no marker."""
    section = F.substring_index(F.substring_index(text, marker, 2), marker, -1)
    return F.when(F.contains(text, F.lit(marker)), section)


def after_marker(text: Column | str, marker: str) -> Column:
    """Return all text after the first marker, or null if there is no marker."""
    start = F.instr(text, marker)
    return F.when(start > 0, F.substr(text, start + len(marker)))
