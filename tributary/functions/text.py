"""Text cleansing of raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space at either end of a value: the Unicode
# White_Space set (ASCII tab to CR, space, NEL, no-break space, Ogham space mark,
# the U+2000 to U+200A spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic spaces) plus the separators U+001C to U+001F.
# Zero-width space (U+200B) is deliberately not in the set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
#: The same characters, to trim by.
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

#: Values that mean "no value" once stripped.
MISSING_TOKENS = ("", "nan")

#: Longest text the current-state tables keep in a key or name column.
MAX_TEXT_LENGTH = 255


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space; inner characters stay. NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_string(c: Column) -> Column:
    """Strip white space, then turn '' and exactly 'nan' into NULL.

    'NaN', 'null', 'None' and '\\N' stay text. Idempotent.
    """
    stripped = strip_unicode(c)
    return F.when(stripped.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(stripped)


def truncate(c: Column, length: int = MAX_TEXT_LENGTH) -> Column:
    """Keep the first ``length`` Unicode code points; no second strip follows."""
    return F.substring(c, 1, length)


def strip_trailing_cr(c: Column) -> Column:
    """Remove every carriage return at the very end of a value ('a\\r\\r' -> 'a')."""
    return F.regexp_replace(c, "\\r+\\z", "")
