"""Column expressions for missing values, safe arithmetic, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# Exact money sums: every double is widened to this decimal first, so the
# total does not depend on the order in which partitions are added up.
EXACT_SUM_TYPE = "decimal(38,18)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    c = col(c)
    if isinstance(dtype, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def zero_filled(c: str | Column, dtype: T.DataType) -> Column:
    """Null and NaN become 0 of the column's own type."""
    c = col(c)
    zero = F.lit(0).cast(dtype)
    if isinstance(dtype, FLOAT_TYPES):
        return F.coalesce(F.nanvl(c, zero), zero)
    return F.coalesce(c, zero)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null for a null, NaN or zero divisor."""
    n = nan_to_null(col(numerator).cast("double"))
    d = nan_to_null(col(denominator).cast("double"))
    return F.try_divide(n, F.when(d != 0, d))


def round_even(c: str | Column, digits: int) -> Column:
    """Round half to even (0.125 to 2 digits is 0.12), as a double."""
    return F.bround(col(c), digits).cast("double")


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of a double column: NaN and null are skipped."""
    return F.sum(nan_to_null(col(c)).cast(EXACT_SUM_TYPE))


def plain_number(c: str | Column, scale: int = 10) -> Column:
    """A double written in plain decimal form, never with an exponent.

    Trailing zeros are trimmed but one decimal place is kept: 0.0005 gives
    "0.0005", 50 gives "50.0".
    """
    text = col(c).cast(f"decimal(38,{scale})").cast("string")
    text = F.regexp_replace(text, r"0+$", "")
    text = F.regexp_replace(text, r"\.$", ".0")
    return F.when(col(c).isNull(), F.lit(None)).otherwise(text)


def shortest_number(c: str | Column) -> Column:
    """A double in its shortest round-trip form with at least one decimal place.

    Values between 1e-3 and 1e7, such as rounded percentages, never take an
    exponent here; outside that range the plain form is used instead.
    """
    c = col(c)
    short = c.cast("string")
    return F.when(c.isNull(), F.lit(None)).when(
        F.instr(short, "E") > 0, plain_number(c, 18)).otherwise(short)
