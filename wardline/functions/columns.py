"""Cleaning and formatting expressions.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns the cleaning rules accept.
DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Raw rating values that mark a suppressed rating (matched exactly, untrimmed).
RATING_SENTINELS = ("Not Available", "N/A", "*")

# Accepted reporting-period date formats.
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def pad_digits(c, width: int) -> Column:
    """Trim; left-pad with zeros to ``width`` when all digits and shorter.

    Longer or non-digit values are kept as they are, since ``lpad`` would
    truncate them.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS) & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t)


def facility_key(c) -> Column:
    """Facility id as a 6-character key: trimmed, zero-padded, empty as NULL."""
    padded = pad_digits(c, 6)
    return F.when(padded != "", padded)


def yes_no_flag(c) -> Column:
    """True for YES in any case and padding, NULL for NULL, false otherwise."""
    c = _col(c)
    return F.when(c.isNotNull(), F.upper(F.trim(c)) == "YES")


def sentinel_flag(c, sentinels=RATING_SENTINELS) -> Column:
    """True when the raw value is exactly one of ``sentinels``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), c.isin(*sentinels))


def signed_int(c) -> Column:
    """Trimmed optional sign and digits as INT, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("int"))


def digits_to_int(c) -> Column:
    """Trimmed digits as INT, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def plain_decimal(c, precision: int, scale: int) -> Column:
    """Trimmed plain decimal number as DECIMAL(p, s), rounded half up.

    Any other text, and numbers that do not fit, become NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def plain_number(c) -> Column:
    """Text that is a plain decimal number as DOUBLE, else NULL (untrimmed)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_period_date(c) -> Column:
    """Trimmed ``MM/DD/YYYY`` or ``YYYY-MM-DD`` text as DATE, else NULL."""
    t = F.trim(_col(c))
    return (F.when(t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy"))
            .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")))


def half_up_mean(c, precision: int, scale: int) -> Column:
    """Mean of a decimal column ignoring NULLs, rounded half up to ``scale``.

    Sum and count are exact, so the single rounding happens at the end.
    The result is NULL when no value is present or it does not fit.
    """
    c = _col(c)
    wide = F.sum(c).cast("decimal(38,10)") / F.count(c)
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def percent_text(numerator, denominator) -> Column:
    """A ratio as a percentage with one decimal place, rounded half up: ``25.0%``.

    Computed from integer tenths of a percent so the rounding is exact.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    tenths = F.floor((n * 2000 + d) / (d * 2)).cast("long")
    return F.format_string("%d.%d%%", F.floor(tenths / 10).cast("long"), tenths % 10)


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))
