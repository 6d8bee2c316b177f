"""Parsers that turn raw feed text into typed values.

Each parser returns NULL where the text does not parse, so a rule can flag the
value ("present but unparsable") and the loader can type the rest. Guards are
regular expressions over ASCII digits, so lenient casts (hex floats, 'inf',
'1d', '1_000', non-ASCII digits) never sneak through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import WHITESPACE_CLASS, strip_unicode

# A plain number: optional sign, ASCII digits with at most one decimal point and
# at least one digit, optional exponent.
NUMBER_PATTERN = "\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

PLAIN_COUNTER = "\\A[0-9]{1,15}\\z"

# Counter suffixes and their multipliers: thousands, millions, billions.
METRIC_SUFFIXES = {"K": 1_000.0, "M": 1_000_000.0, "B": 1_000_000_000.0}

# Accepted grab-time layouts: a date, or a date and time joined by a space or
# 'T', with an optional fraction of one to six digits. No zone suffix.
TIMESTAMP_PATTERN = (
    "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)?\\z"
)


def value_present(c: Column) -> Column:
    """True when the value holds something other than white space."""
    return F.coalesce(strip_unicode(c) != "", F.lit(False))


def normalize_metric(c: Column, stripped: bool = False) -> Column:
    """Parse a counter such as '2.7M', ' 1.5 k ', '1,234' or '500100.0' into a bigint.

    NULL, '' and white space give 0. One trailing K, M or B multiplies by a
    thousand, a million or a billion; commas are dropped; the product is taken in
    double precision and truncated toward zero ('4.1M' is 4099999, '-0.5' is 0).
    Anything else, values out of the bigint range included, gives NULL. Pass
    ``stripped=True`` when ``c`` is already stripped of white space.
    """
    base = c if stripped else strip_unicode(c)
    # One match splits the upper-cased text into its body (white space before the
    # suffix dropped) and an optional trailing suffix.
    pattern = f"(?s)\\A(.*?){WHITESPACE_CLASS}*([KMB]?)\\z"
    text = F.upper(base)
    body = F.regexp_extract(text, pattern, 1)
    suffix = F.regexp_extract(text, pattern, 2)
    multiplier = F.lit(1.0)
    for letter, factor in METRIC_SUFFIXES.items():
        multiplier = F.when(suffix == letter, F.lit(factor)).otherwise(multiplier)
    number = F.regexp_replace(body, ",", "")
    product = _try_cast(number, "double") * multiplier
    # 2^63 - 1 rounds to 2^63 as a double, which a cast would clip back into range.
    in_range = F.abs(product) < F.lit(float(1 << 63))
    parsed = F.when(number.rlike(NUMBER_PATTERN) & in_range, _try_cast(product, "bigint"))
    # Most counters are bare digits, few enough to be exact as a double too: they need none of the above.
    return (F.when(F.coalesce(base == "", F.lit(True)), F.lit(0).cast("bigint"))
            .when(base.rlike(PLAIN_COUNTER), _try_cast(base, "bigint")).otherwise(parsed))


def coerce_numeric(c: Column, precision: int = 12, scale: int = 2, stripped: bool = False) -> Column:
    """Parse a plain number into decimal(precision, scale), rounding half away from zero.

    NULL or blank gives 0. A suffix, commas, junk or a value too wide for the
    type gives NULL ('1K', 'abc', '1e400' and '99999999999999' for decimal(12,2)).
    """
    text = c if stripped else strip_unicode(c)
    typed = f"decimal({precision},{scale})"
    parsed = F.when(text.rlike(NUMBER_PATTERN), _try_cast(text, typed))
    return F.when(F.coalesce(text == "", F.lit(True)), F.lit(0).cast(typed)).otherwise(parsed)


def coerce_timestamp(c: Column, stripped: bool = False) -> Column:
    """Parse 'YYYY-MM-DD[( |T)HH:MM:SS[.ffffff]]' into a timestamp without zone.

    Blank gives NULL (a valid, unknown time). Impossible dates such as
    2024-02-30, other layouts, zone suffixes and words give NULL as well; pair
    with :func:`value_present` to tell the two apart.
    """
    text = c if stripped else strip_unicode(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), _try_cast(text, "timestamp_ntz"))


def coerce_boolean(c: Column) -> Column:
    """True only for the word 'true', ignoring case and padding; never NULL."""
    return F.coalesce(F.lower(strip_unicode(c)) == "true", F.lit(False))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)
