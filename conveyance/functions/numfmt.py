"""Number formatting that matches Python's ``format(x, '.1f')`` on the JVM.

Python rounds the exact binary value of a double half-to-even. Spark's ``bround``
and ``format_string`` round the shortest decimal representation instead, which
differs for doubles such as 0.15 (binary value just below the tie) and drops the
sign of negative results that round to zero. The expression below recovers the
exact product ``x * 10`` with Dekker's error-free multiplication and decides the
rounding from it, entirely with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's constant for splitting a double


def one_decimal_percent_text(x: Column) -> Column:
    """``f"{x:.1f}%"`` for a double column ``x`` (NULL stays NULL)."""
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    p = x * F.lit(10.0)
    err = (hi * F.lit(10.0) - p) + lo * F.lit(10.0)  # exact(x * 10) = p + err
    fl = F.floor(p)
    frac = p - fl
    half = F.lit(0.5)
    fl_even = F.pmod(fl, F.lit(2)) == F.lit(0)
    n = (
        F.when((frac > half) | ((frac == half) & (err > 0)), fl + 1)
        .when((frac < half) | ((frac == half) & (err < 0)), fl)
        .when(fl_even, fl)
        .otherwise(fl + 1)
    )
    a = F.abs(n)
    text = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(a / 10).cast("string"),
        F.lit("."),
        F.pmod(a, F.lit(10)).cast("string"),
        F.lit("%"),
    )
    return F.when(x.isNotNull(), text)
