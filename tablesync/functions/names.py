"""Column name resolution and type names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType


def resolve_column(df_or_schema: DataFrame | StructType, name: str | None) -> str | None:
    """The actual name of column ``name`` matched case-insensitively after trimming, or None."""
    if name is None or not name.strip():
        return None
    schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    wanted = name.strip().lower()
    for f in schema.fields:
        if f.name.lower() == wanted:
            return f.name
    return None


def type_name(dtype: DataType) -> str:
    """Type text as used in schemas and reports, such as ``decimal(38,10)``, ``bigint`` or ``timestamp``."""
    return dtype.simpleString()
