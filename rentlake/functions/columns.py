"""Built-in column expressions for cleansing, durations and key matching.

All of them are plain Spark SQL functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

#: A date text is accepted only in exactly this shape before it is parsed.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def normalize_text(c: Column) -> Column:
    """Lower-case and strip leading and trailing spaces (U+0020 only).

    Tabs and other white space stay; accents and normalization form are kept;
    null stays null.
    """
    return F.trim(F.lower(c))


def parse_iso_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real day as a date, anything else null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def decode_status(c: Column) -> Column:
    """Status code ``a`` to ``Ativo``, ``i`` to ``Inativo``, anything else ``Desconhecido``.

    The code is compared trimmed and case-insensitively; null is unknown.
    """
    code = F.lower(F.trim(c))
    return (F.when(code == "a", F.lit("Ativo"))
            .when(code == "i", F.lit("Inativo"))
            .otherwise(F.lit("Desconhecido")))


def epoch_seconds(c: Column) -> Column:
    """Whole epoch seconds of an instant (fractions of a second dropped)."""
    return F.unix_seconds(c.cast("timestamp"))


def duration_days(start: Column, end: Column) -> Column:
    """(whole seconds of ``end`` minus whole seconds of ``start``) / 86400.

    Fractional, negative when ``end`` precedes ``start``, null if either is null.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(float(SECONDS_PER_DAY))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def whole_number(c: Column) -> Column:
    """A text read as a whole number (bigint); non-integer text gives null, no error."""
    return c.cast("string").try_cast("bigint")


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when either is null or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def year_month(c: Column) -> tuple[Column, Column]:
    """UTC calendar year and month of an instant (the session runs in UTC)."""
    return F.year(c), F.month(c)
