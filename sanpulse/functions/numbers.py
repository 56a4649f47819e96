"""Numeric column expressions: the number rule, exact rounding and sentinels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run unchanged in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"
MEAN_TYPE = "decimal(18,2)"

# A measurement is an optional minus, ASCII digits, and optionally a point
# followed by more digits. `\z` anchors at the true end of the text; Java's
# `$` would also accept a trailing line break.
NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Response time -3 means "no I/O in that minute".
NO_IO_SENTINEL = -3


def is_numeral(text: Column) -> Column:
    """True when the text, trimmed of blanks, has the numeral form."""
    return F.trim(text).rlike(NUMERAL_PATTERN)


def parse_value(text: Column) -> Column:
    """Text to decimal(18,4): NULL unless it is a numeral that fits.

    `try_cast` turns an overflow into NULL instead of raising under ANSI mode.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast(VALUE_TYPE)).cast(VALUE_TYPE)


def value_problem(text: Column) -> Column:
    """Why a value is not usable: 'null', 'overflow', 'not_a_number', or NULL when it is good."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(~is_numeral(text), F.lit("not_a_number"))
        .when(parse_value(text).isNull(), F.lit("overflow"))
    )


def exact_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative whole decimals, exact at any size.

    Subtracting the remainder first makes the division exact, so the decimal
    quotient needs no rounding.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def exact_mean_2dp(total: Column, n: Column, kind: str = MEAN_TYPE) -> Column:
    """The exact mean total / n, rounded half away from zero to 2 places.

    With S = total * 10^4 (total has scale 4) the mean in hundredths is
    sign(S) * ((|S| + 50 n) div 100 n). There is no intermediate rounded
    division, so the result is exact however many values a bucket holds.
    """
    scaled = (F.abs(total) * F.lit(10000)).cast("decimal(38,0)")
    n_dec = n.cast("decimal(20,0)")
    hundredths = exact_div(scaled + F.lit(50) * n_dec, F.lit(100) * n_dec)
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, (signed / F.lit(100)).cast(kind))


def mean_of_means(sum_of_means: Column, count: Column) -> Column:
    """Unrounded mean of already rounded means, as a double: exact sum, then one division."""
    return sum_of_means.cast("double") / count.cast("double")


def sentinel_match(value: Column, sentinels=(NO_IO_SENTINEL,)) -> Column:
    """Whether a parsed value equals one of the sentinels; NULL stays NULL."""
    if not sentinels:
        return F.when(value.isNotNull(), F.lit(False))
    return value.isin([F.lit(s).cast(VALUE_TYPE) for s in sentinels])


def shortest_decimal(value: Column) -> Column:
    """A double read as the shortest decimal that prints it (its string form); 20 places hold every digit that decides a rounding to 2."""
    return value.cast("string").try_cast("decimal(38,20)")


def double_to_2dp_text(value: Column) -> Column:
    """A double as text with exactly 2 decimals, half away from zero from its shortest decimal."""
    return F.round(shortest_decimal(value), 2).cast("decimal(38,2)").cast("string")


def plain_decimal_text(value: Column) -> Column:
    """Decimal as plain text without exponent or trailing fractional zeros: '100', '395.5'."""
    text = value.cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")
