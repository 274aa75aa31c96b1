"""Typing text rows, as a CSV read returns them, into declared column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def conform_value(text: Column, dtype: T.DataType, name: str) -> Column:
    """Convert one text column to ``dtype``.

    Integers accept a ``.0`` suffix; a fractional value raises. Empty text is
    null for numbers and booleans; text columns are kept exactly, empty text
    included. Doubles parse to the same double.
    """
    if isinstance(dtype, T.StringType):
        return text
    blank = text.isNull() | (text == "")
    if isinstance(dtype, _INTEGRAL):
        num = text.cast("decimal(38,10)")
        whole = F.when(
            num == F.floor(num),
            num.cast(dtype),
        ).otherwise(
            F.raise_error(F.concat(F.lit(f"fractional value in integer column {name}: "), text))
        )
        return F.when(blank, F.lit(None).cast(dtype)).otherwise(whole)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return (
            F.when(blank, F.lit(None).cast("boolean"))
            .when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a boolean in {name}: "), text)))
        )
    return F.when(blank, F.lit(None).cast(dtype)).otherwise(text.cast(dtype))


def conform_schema(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from text ``rows``, each converted to its declared type."""
    return rows.select(*[conform_value(F.col(f.name), f.dataType, f.name).alias(f.name) for f in schema.fields])
