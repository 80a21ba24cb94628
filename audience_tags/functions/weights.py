"""Weights written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one point anywhere, optional exponent.
NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def truncated_weight(text: Column) -> Column:
    """A number text such as ``2.0``, ``.5``, ``1e1`` or ``-1`` truncated toward zero.

    NULL if it isn't a number or doesn't fit signed 32 bits. The digits are
    moved as text, so no rounding to a double can change the result.
    """
    before, after, exponent = (F.regexp_extract(text, NUMBER, group) for group in (2, 3, 4))
    digits = F.concat(before, after)
    lead = F.regexp_replace(digits, "^0+", "")
    # An exponent beyond 64 bits moves the point further than any text is long.
    far = F.when(exponent.startswith("-"), -(10**12)).otherwise(10**12)
    shift = F.when(exponent == "", 0).otherwise(F.coalesce(exponent.try_cast("bigint"), far))
    point = F.length(before) - F.length(digits) + F.length(lead) + shift
    whole = F.when((lead == "") | (point <= 0), 0).when(point <= 10, F.rpad(lead, point.cast("int"), F.lit("0")).try_cast("bigint"))
    signed = F.when(text.startswith("-"), -whole).otherwise(whole)
    return F.when(text.rlike(NUMBER) & signed.between(INT_MIN, INT_MAX), signed)
