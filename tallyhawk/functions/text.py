"""Numbers as plain decimal text, for files read by people and spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(x: Column) -> Column:
    """A double as decimal text without an exponent, e.g. ``0.0001``.

    Spark writes doubles in the JVM's shortest round-trip form, which switches
    to ``1.0E-4`` / ``1.23E7`` notation outside ``[1e-3, 1e7)``.  This shifts
    the decimal point of that text instead, so the digits are unchanged and
    reading the text back gives the same double.  NULL stays NULL.
    """
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - F.lit(1)), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + F.lit(1)), F.lit("0"))
    whole = F.substring(padded, F.lit(1), exponent + F.lit(1))
    fraction = F.substring(padded, exponent + F.lit(2), F.lit(1 << 20))
    large = F.concat(whole, F.lit("."), F.when(fraction == F.lit(""), F.lit("0")).otherwise(fraction))
    shifted = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")),
                       F.when(exponent < 0, small).otherwise(large))
    return F.when(s.contains("E"), shifted).otherwise(s)
