"""Numeric column expressions: load ordering, exact rounding, strict casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Load ids look like "1743809348.0000171" (epoch seconds, then a sequence).
# They compare as exact decimals; a double would merge neighbouring ids.
LOAD_NUMBER_TYPE = DecimalType(38, 10)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_number(c: str | Column = "_load_id") -> Column:
    """A load id read as an exact number, NULL when it is not numeric."""
    return _col(c).try_cast(LOAD_NUMBER_TYPE)


def mean_rounded(total: str | Column, n: str | Column, digits: int) -> Column:
    """``total / n`` rounded to ``digits`` decimals, halves away from zero.

    ``total`` and ``n`` are integers (a sum and a count), so the rounding is
    done exactly in integer arithmetic: ``floor((2|t|*10^d + n) / 2n) / 10^d``
    carrying the sign of ``t``. Rounding the floating-point mean instead would
    round some exact halves the wrong way. NULL when ``n`` is 0 or NULL.
    """
    t = _col(total).cast("bigint")
    cnt = _col(n).cast("bigint")
    scale = 10**digits
    num = F.abs(t) * F.lit(2 * scale) + cnt
    den = cnt * F.lit(2)
    quotient = (num - num % den) / den
    return F.when(cnt > 0, F.signum(t) * quotient / F.lit(float(scale)))


def strict_int(c: str | Column, label: str | None = None) -> Column:
    """Cast a whole number to INT, failing the job when it does not fit.

    This holds whatever the session's ANSI setting is; NULL stays NULL.
    """
    col = _col(c)
    name = label or (c if isinstance(c, str) else "value")
    fits = col.isNull() | col.between(INT_MIN, INT_MAX)
    return F.when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} out of INT range: "), col.cast("string")))
    )
