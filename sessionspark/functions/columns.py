"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside the JVM
and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal number text may hold: digits, sign, point, exponent.
DECIMAL_CHARS = "0123456789+-.eE"


def parse_decimal(text: Column) -> Column:
    """Trim blanks and read decimal text as a double; anything else, NaN and
    infinities become NULL.

    Spark's cast also takes Java forms such as "1d", hexadecimal and the
    words NaN and Infinity, none of which is a decimal number in the
    delivered files; all of them hold a character outside DECIMAL_CHARS, so
    texts made only of those characters are cast and the cast decides
    whether their order forms a number.  A character test is much cheaper
    than a regular expression on every bar.
    """
    t = F.trim(text)
    only_decimal_chars = (F.length(t) > 0) & (F.translate(t, DECIMAL_CHARS, "") == F.lit(""))
    v = F.when(only_decimal_chars, t.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite_or_null(v: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def is_finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def on_whole_minute(ts: Column) -> Column:
    """True when `ts` has no seconds or fraction of a second.

    The seconds field (with its fraction) is read from the timestamp
    without zone directly, so the session time zone never enters.
    """
    return F.date_part(F.lit("SECOND"), ts) == 0


def day_start(date: Column) -> Column:
    """Midnight of `date` as a timestamp without zone."""
    return date.cast("timestamp_ntz")


def at_minute(date: Column, minute: Column | int) -> Column:
    """The timestamp `minute` minutes after midnight of `date`."""
    m = minute if isinstance(minute, Column) else F.lit(minute)
    return F.timestamp_add("MINUTE", m, day_start(date))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or NULL (Spark's ANSI mode raises instead)."""
    return F.when(b != 0, a / b)


def lerp(a: Column, b: Column, t: Column | float) -> Column:
    """Linear interpolation between order statistics `a` <= `b` at fraction `t`.

    Uses the two-sided form of NumPy's `percentile`, which for t >= 0.5
    measures back from `b`, so the results agree bit for bit.
    """
    tc = t if isinstance(t, Column) else F.lit(float(t))
    d = b - a
    return F.when(tc >= 0.5, b - d * (F.lit(1.0) - tc)).otherwise(a + d * tc)


def lerp_value(a: float, b: float, t: float) -> float:
    """Python twin of `lerp` for order statistics gathered on the driver."""
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


def fixed_percentile(sorted_arr: Column, q: float, n: int) -> Column:
    """The q-th percentile of an ascending array of known length `n`.

    The position q*(n-1) is computed here in IEEE doubles, exactly as NumPy
    computes it, and the two neighbouring elements are interpolated.
    """
    pos = q * (n - 1)
    k = int(math.floor(pos))
    g = pos - k
    a = F.element_at(sorted_arr, k + 1)
    if k + 1 >= n:
        return a
    b = F.element_at(sorted_arr, k + 2)
    return lerp(a, b, g)


def array_percentile(sorted_arr: Column, q: float) -> Column:
    """The q-th percentile of an ascending array whose length varies by row.

    NULL for an empty array.  Linear interpolation at position q*(n-1).
    """
    n = F.size(sorted_arr)
    pos = F.lit(float(q)) * (n - 1).cast("double")
    k = F.floor(pos)
    g = pos - k
    a = F.element_at(sorted_arr, (k + 1).cast("int"))
    b = F.element_at(sorted_arr, F.least(k + 2, n).cast("int"))
    return F.when(n > 0, lerp(a, b, g))


def pinball(q: Column | float, target: Column, pred: Column) -> Column:
    """Pinball (quantile) loss max((q-1)e, q e) with e = target - pred."""
    qc = q if isinstance(q, Column) else F.lit(float(q))
    e = target - pred
    return F.greatest((qc - 1.0) * e, qc * e)


def quantiles_array(quantiles) -> Column:
    return F.array(*[F.lit(float(q)) for q in quantiles])


def zip_each(arr: Column, value: Column, fn) -> Column:
    """Apply `fn(element, value)` to each element of `arr`.

    The per-row value travels as a repeated array through `zip_with`, so the
    lambda never reads a column from outside.  Catalyst may inline a column
    defined by an earlier projection into the expressions that read it; an
    outer reference inside a lambda would then be recomputed for every
    element, while an argument of `zip_with` is computed once per row.
    """
    return F.zip_with(arr, F.array_repeat(value, F.size(arr)), fn)


def previous_elements(arr: Column) -> Column:
    """The array shifted right by one: element i holds arr[i-1], NULL first.

    Zipped with `arr` it pairs each element with its predecessor without a
    lambda reading the array from outside.  For an empty `arr` it holds one
    NULL, which `zip_with` pairs with a NULL element.
    """
    n = F.size(arr)
    return F.concat(F.array(F.get(arr, -1)), F.slice(arr, 1, F.greatest(n - 1, F.lit(0))))


def next_elements(arr: Column) -> Column:
    """The array shifted left by one: element i holds arr[i+1]; `zip_with`
    pads the last position with NULL."""
    n = F.size(arr)
    return F.slice(arr, 2, F.greatest(n - 1, F.lit(0)))
