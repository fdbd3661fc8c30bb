"""Text-to-number and text-to-date coercion, percentages and rounding.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A plain integer literal: optional sign and digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal literal becomes NULL.

    Spark's own cast also accepts ``NaN``, ``Infinity``, ``12d`` and hex floats, and
    raises on junk in ANSI mode. The pattern guard makes coercion total and
    predictable: ``'48.0'`` gives 48.0, while ``'1234,56'``, ``'n/a'`` and ``'NaN'``
    give NULL, as does a number too large for a double. Numeric input passes through with NaN turned into NULL.
    """
    c = _col(c)
    as_text = c.cast("string")
    number = F.when(as_text.rlike(DECIMAL_LITERAL), as_text.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN replaced by NULL, so that missing has one marker."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date. NULL stays NULL; any other text fails the job.

    Failing loudly is deliberate: a malformed month would silently shift the
    first and last observed months of a customer.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    failure = F.raise_error(F.concat(F.lit("unparseable ISO date: "), c)).cast("date")
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, scale back (0.125 -> 0.12, 1.015 -> 1.01 at 2 places).

    ``F.round`` rounds half up and ``F.bround`` rounds the exact decimal value;
    this matches rounding the scaled binary double instead.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
