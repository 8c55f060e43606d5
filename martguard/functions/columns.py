"""Column expressions: exact ratios, key NULL tests, text classifiers.

Everything here is a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"

# Decimal numbers as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A month or day key written as eight ASCII digits, yyyyMMdd.
EIGHT_DIGITS_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round_half_away(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    The rounding is done in exact integer arithmetic on decimal(38,0), so a
    true tie such as 1.0625 always rounds to 1.063 and no binary error moves
    a value across a rounding boundary. NULL when either side is NULL or the
    divisor is 0.
    """
    n = _col(num).cast(_DEC)
    d = _col(den).cast(_DEC)
    scale = 10**places
    top = F.abs(n) * F.lit(2 * scale).cast(_DEC) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_DEC)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast(_DEC)
    sign = F.signum(n) * F.signum(d)
    value = quotient.cast("double") / F.lit(float(scale)) * sign
    return F.when(d != 0, value)


def ratio_or_zero(num: Column | str, den: Column | str, places: int) -> Column:
    """Rounded ratio that falls back to 0.0 when the divisor is 0 or NULL."""
    return F.coalesce(div_round_half_away(num, den, places), F.lit(0.0))


def any_null(cols: list[str]) -> Column:
    """True when any of the key parts is NULL (a composite key counts as NULL)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_not_null(cols: list[str]) -> Column:
    return ~any_null(cols)


def parse_yyyymmdd(c: Column | str) -> Column:
    """Date from exactly eight ASCII digits forming a valid calendar date, else NULL."""
    col = _col(c)
    return F.when(col.rlike(EIGHT_DIGITS_PATTERN), F.try_to_date(col, "yyyyMMdd"))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number ('nan' and 'inf' are not)."""
    return strip_whitespace(c).rlike(DECIMAL_TEXT_PATTERN)


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


# Company-form markers written before Korean company names: "(주)", "㈜" and "주식회사".
COMPANY_PREFIX_PATTERN = r"^(\(주\)|㈜|주식회사)\s*"


def collapse_blanks(c: Column | str) -> Column:
    """Runs of white space as one blank, leading and trailing blanks removed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def company_key(c: Column | str) -> Column:
    """A name with its company-form prefix and all white space removed, lower-cased.

    'Batiri 제약', '(주)Batiri제약' and 'Batiri제약 ' share the key 'batiri제약'.
    """
    bare = F.regexp_replace(_col(c), COMPANY_PREFIX_PATTERN, "")
    return F.lower(F.regexp_replace(bare, r"\s+", ""))


# Letters whose lower-case form differs from their simple case fold: final sigma and long s.
LOWER_TO_FOLD_FROM = "ςſ"
LOWER_TO_FOLD_TO = "σs"


def fold_case(c: Column | str) -> Column:
    """Text for case-insensitive matching: lower-cased, with final sigma and long s folded.

    Close to Unicode simple case folding; Hangul and digits are unchanged.
    """
    return F.translate(F.lower(_col(c)), LOWER_TO_FOLD_FROM, LOWER_TO_FOLD_TO)
