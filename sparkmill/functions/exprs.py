"""Null-aware expression helpers.

Analysis code written against data frames in R has several conventions that
differ from Spark SQL's defaults (``%in%`` never yields NULL, joins match
missing keys, sorts put missing values last, rounding goes half to even,
division by zero gives infinity instead of an error...).  These helpers make
each convention explicit so that operators state which rule they follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def in_values(c, values: Iterable) -> Column:
    """``c IN values`` that is false, never NULL, for a missing ``c``."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def not_equal_or_missing(c, value) -> Column:
    """True when ``c`` differs from ``value`` or is missing (``NOT (c <=> value)``)."""
    return ~col(c).eqNullSafe(F.lit(value))


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns; text such as '.' is a value."""
    c = col(c)
    if dtype is not None and isinstance(dtype, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flag_exprs(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, Column]:
    """Per column, a boolean Column telling whether the value is missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    return {n: is_missing(n, types[n]) for n in names}


def strict_agg(agg: Column, c) -> Column:
    """An aggregate that is NULL when any input is NULL (R's default ``na.rm = FALSE``)."""
    return F.when(F.count(col(c)) == F.count(F.lit(1)), agg)


def safe_divide(a, b) -> Column:
    """``a / b`` that gives NULL instead of failing on a zero or missing divisor."""
    return F.try_divide(col(a), col(b))


def round_half_even(c, scale: int = 0) -> Column:
    """Round half to even (banker's rounding), R's ``round``."""
    return F.bround(col(c), scale)


def round_cents(c) -> Column:
    """Round a money amount half-even to cents through an exact decimal."""
    return F.bround(col(c).cast("decimal(38,10)"), 2).cast("double")


def text_or_na(c) -> Column:
    """Text of ``c`` with a missing value written as 'NA', as R's paste does."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def unite(*cols, sep: str = "_") -> Column:
    """Join columns with ``sep``, writing missing parts as 'NA'."""
    return F.concat_ws(sep, *[text_or_na(c) for c in cols])


def try_number(c, dtype: str) -> Column:
    """Cast text to a number type, NULL when the text is not a number of that type."""
    return col(c).try_cast(dtype)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def asc_last(c) -> Column:
    return col(c).asc_nulls_last()


def desc_last(c) -> Column:
    return col(c).desc_nulls_last()
