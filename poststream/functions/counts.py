"""Abbreviated follower counts such as ``893k`` or ``2M`` as 64-bit integers."""

from pyspark.sql import Column, functions as F

from poststream.schema import COUNT_SUFFIXES

# Optional white space, an optional sign, digits with an optional fraction, an
# optional case-sensitive suffix, optional white space.
COUNT_PATTERN = r"^\s*([+-]?)([0-9]+)(?:\.([0-9]+))?([kMB]?)\s*$"

# Decimal places each suffix moves the point.
_SHIFT = {s: len(str(m)) - 1 for s, m in COUNT_SUFFIXES.items()}


def parse_abbreviated_count(text: Column) -> Column:
    """Expand the suffix, truncate toward zero; NULL when unreadable or beyond BIGINT.

    The suffix moves the decimal point: the integer digits are followed by as
    many fraction digits as the suffix has zeros (padded with zeros), and the
    rest of the fraction is dropped, which truncates toward zero exactly.
    Built from regexp_extract and try_cast, so it stays in whole-stage codegen
    and never raises under ANSI mode.
    """
    sign = F.regexp_extract(text, COUNT_PATTERN, 1)
    whole = F.regexp_extract(text, COUNT_PATTERN, 2)
    fraction = F.regexp_extract(text, COUNT_PATTERN, 3)
    suffix = F.regexp_extract(text, COUNT_PATTERN, 4)
    shift = F.lit(0)
    for s, places in _SHIFT.items():
        shift = F.when(suffix == s, F.lit(places)).otherwise(shift)
    digits = F.concat(sign, whole, F.rpad(fraction, shift, "0"))
    return F.when(text.rlike(COUNT_PATTERN), digits.try_cast("bigint"))
