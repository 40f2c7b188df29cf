"""Scalar column expressions. All run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Day-first text (both dd/MM/yyyy and d/M/yyyy) and ISO dates are accepted.
DAY_FIRST = "d/M/yyyy"
ISO_DAY = "yyyy-MM-dd"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Lenient date parse of typed text: day-first or ISO; anything else is null.

    Leading and trailing blanks are ignored; impossible dates such as 31/02 are null.
    """
    text = F.trim(col(c))
    return F.coalesce(F.try_to_date(text, DAY_FIRST), F.try_to_date(text, ISO_DAY))


def utc_day(c: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / 86400).cast("int"))


def format_day(c: str | Column) -> Column:
    """Day-first text as shown to users."""
    return F.date_format(col(c), "dd/MM/yyyy")


def month_name(c: str | Column) -> Column:
    """Full English month name (``March``)."""
    return F.date_format(col(c), "MMMM")


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 x a / b rounded once to a whole number, halves to even; 0 when b is 0 or null."""
    a, b = col(numerator), col(denominator)
    ratio = F.lit(100.0) * a / b
    return (F.when(b.isNull() | (b == 0), F.lit(0))
            .otherwise(F.bround(ratio, 0)).cast("int"))


def has_length(c: str | Column, n: int = 13) -> Column:
    """Length test only; null is false."""
    return F.coalesce(F.length(col(c)) == n, F.lit(False))


def is_missing(c: str | Column) -> Column:
    """Null or the text 'None'; the empty string is not missing."""
    x = col(c)
    return x.isNull() | (x == "None")


def blank_missing(c: str | Column) -> Column:
    """Null and the text 'None' become ''; the value is returned as text."""
    return F.coalesce(F.nullif(col(c).cast("string"), F.lit("None")), F.lit(""))


def not_in(c: str | Column, values) -> Column:
    """Negated membership that keeps nulls (null is 'not in' any list)."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def differs(c: str | Column, value: str | Column) -> Column:
    """Inequality where a null on either side counts as different."""
    other = value if isinstance(value, Column) else F.lit(value)
    return ~col(c).eqNullSafe(other)


def count_when(predicate: Column) -> Column:
    """Rows where the predicate is true (null counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def title_case(c: str | Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter, lower-case
    all other letters; blanks and punctuation stay as typed (so O'neil-smith becomes
    O'Neil-Smith). Splits before each letter that follows a non-letter, then
    capitalises the first character of each piece."""
    pieces = F.split(F.lower(col(c)), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")


def previous_month(c: str | Column, months: int = -1) -> Column:
    """The same day ``months`` months away, clamped to the month's end (31 March -> 28/29 February)."""
    return F.add_months(col(c), months)


def month_number(c: str | Column) -> Column:
    """Full English month name to its number; anything else is null."""
    return F.month(F.try_to_date(col(c), "MMMM"))


def to_number(c: str | Column) -> Column:
    """Numeric value of text (blanks ignored); text that is no number is null."""
    return F.trim(col(c).cast("string")).try_cast("double")


def format_percent(c: str | Column) -> Column:
    """A percent as whole-number text with a percent sign, halves to even (12.5 -> '12%')."""
    return F.concat(F.bround(col(c).cast("double"), 0).cast("bigint").cast("string"), F.lit("%"))


def format_thousands(c: str | Column, decimals: int = 0) -> Column:
    """A number with thousands separators and fixed decimals ('1,234,567')."""
    return F.format_number(col(c).cast("double"), decimals)
