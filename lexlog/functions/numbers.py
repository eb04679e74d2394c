"""Strict integer parsing and Java-style number printing."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_UNSIGNED_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(s: Column | str, type_name: str = "int", signed: bool = True) -> Column:
    """Parses an optional sign and ASCII digits only; NULL for anything else.

    Overflow of the target type also gives NULL. A bare cast would accept
    blanks around the digits, decimal points and exponents, so the text is
    checked first.
    """
    c = _col(s)
    pattern = _SIGNED_DIGITS if signed else _UNSIGNED_DIGITS
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def is_strict_int(s: Column | str, type_name: str = "int", signed: bool = True) -> Column:
    """True when ``strict_int`` would give a value; never NULL."""
    return F.coalesce(strict_int(s, type_name, signed).isNotNull(), F.lit(False))


def java_double_string(x: float) -> str:
    """Prints a double the way Java's ``Double.toString`` specifies it.

    The digits are the shortest decimal that reads back to the same double.
    Magnitudes from 10^-3 up to below 10^7 print in plain notation with at
    least one digit after the point; other non-zero values print as
    ``d.dddE<exp>`` with one digit before the point.
    """
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr() gives the shortest round-trip digits.
    shortest = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(str(d) for d in shortest.digits)
    exponent = len(digits) - 1 + shortest.exponent
    if 1e-3 <= abs(x) < 1e7:
        if exponent < 0:
            return f"{sign}0.{'0' * (-exponent - 1)}{digits}"
        whole = digits[: exponent + 1].ljust(exponent + 1, "0")
        fraction = digits[exponent + 1 :] or "0"
        return f"{sign}{whole}.{fraction}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


@F.pandas_udf(StringType())
def java_double_text(values: pd.Series) -> pd.Series:
    """Vectorized ``java_double_string`` for a double column."""
    return values.map(lambda v: None if pd.isna(v) else java_double_string(float(v)))
