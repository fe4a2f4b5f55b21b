"""Decimal normalisation: cap precision and scale so every value fits the warehouse type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

#: Largest precision and scale the warehouse numeric type accepts.
MAX_PRECISION = 28
MAX_SCALE = 9


def clamped_type(dtype: DecimalType, precision: int = MAX_PRECISION, scale: int = MAX_SCALE) -> DecimalType:
    """``decimal(p, s)`` becomes ``decimal(min(p, precision), min(s, scale))``."""
    return DecimalType(min(dtype.precision, precision), min(dtype.scale, scale))


def clamp_schema(schema: StructType, precision: int = MAX_PRECISION, scale: int = MAX_SCALE) -> StructType:
    """The schema that :func:`clamp_decimals` produces for ``schema``."""
    fields = []
    for f in schema.fields:
        dtype = clamped_type(f.dataType, precision, scale) if isinstance(f.dataType, DecimalType) else f.dataType
        fields.append(type(f)(f.name, dtype, f.nullable, f.metadata))
    return StructType(fields)


def clamp_decimals(
    df: DataFrame,
    precision: int = MAX_PRECISION,
    scale: int = MAX_SCALE,
    on_overflow: str = "null",
) -> DataFrame:
    """Cast every top-level decimal column to the capped type in one projection.

    Values round to the new scale with halves away from zero. A value whose integer part no longer
    fits becomes NULL (``on_overflow="null"``) or fails the job (``on_overflow="error"``), whatever
    the session's ANSI setting is. Names, order and non-decimal columns are unchanged.
    """
    if on_overflow not in ("null", "error"):
        raise ValueError("on_overflow must be 'null' or 'error'")
    cols = []
    changed = False
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DecimalType):
            target = clamped_type(f.dataType, precision, scale)
            if target != f.dataType:
                changed = True
                if on_overflow == "null":
                    c = c.try_cast(target)
                else:
                    fitted = c.try_cast(target)
                    c = F.when(c.isNotNull() & fitted.isNull(),
                               F.raise_error(F.concat(F.lit(f"decimal overflow in column {f.name}: "),
                                                      c.cast("string")))).otherwise(fitted).cast(target)
        cols.append(c.alias(f.name))
    return df.select(*cols) if changed else df


def overflows(col: Column | str, precision: int = MAX_PRECISION, scale: int = MAX_SCALE) -> Column:
    """True where a non-null value would not survive the cast to ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.try_cast(DecimalType(precision, scale)).isNull()
