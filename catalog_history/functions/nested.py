"""Reshaping of nested product records: key removal, hoisting and flattening.

All three work on the declared schema of the DataFrame, so they compile to
plain column expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.schemas import AMPLITUDE_FIELDS

REMOVED_KEYS = ("impression_info", "badges_new")


def _contains_key(dtype: T.DataType, keys: frozenset) -> bool:
    if isinstance(dtype, T.StructType):
        return any(f.name in keys or _contains_key(f.dataType, keys) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _contains_key(dtype.elementType, keys)
    if isinstance(dtype, T.MapType):
        return _contains_key(dtype.keyType, keys) or _contains_key(dtype.valueType, keys)
    return False


def _strip(value: Column, dtype: T.DataType, keys: frozenset) -> Column:
    """Rebuild ``value`` without struct fields named in ``keys`` (exact, case-sensitive)."""
    if not _contains_key(dtype, keys):
        return value
    if isinstance(dtype, T.StructType):
        kept = [f for f in dtype.fields if f.name not in keys]
        rebuilt = F.struct(*[_strip(value[f.name], f.dataType, keys).alias(f.name) for f in kept])
        return F.when(value.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda e: _strip(e, dtype.elementType, keys))
    if isinstance(dtype, T.MapType):
        return F.transform_values(value, lambda _k, v: _strip(v, dtype.valueType, keys))
    return value


def _case_collision(dtype: T.DataType) -> bool:
    """Whether some struct in ``dtype`` has two fields whose names differ only by case."""
    if isinstance(dtype, T.StructType):
        lowered = [f.name.lower() for f in dtype.fields]
        return len(set(lowered)) < len(lowered) or any(_case_collision(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _case_collision(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _case_collision(dtype.keyType) or _case_collision(dtype.valueType)
    return False


@contextmanager
def _exact_names(spark, needed: bool):
    """Resolve field names case-sensitively while a projection is analysed, when needed."""
    if not needed:
        yield
        return
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def drop_nested_keys(df: DataFrame, keys: Iterable[str] = REMOVED_KEYS) -> DataFrame:
    """Remove every struct field named in ``keys`` at every depth, arrays and maps included.

    Names match exactly, so ``Badges_New`` stays when ``badges_new`` is removed,
    even inside a struct holding both. A struct that would lose all its
    fields is removed as well.
    """
    keys = frozenset(keys)
    cols = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if isinstance(f.dataType, T.StructType) and f.dataType.fields and all(
            g.name in keys for g in f.dataType.fields
        ):
            continue
        cols.append(_strip(F.col(f"`{f.name}`"), f.dataType, keys).alias(f.name))
    with _exact_names(df.sparkSession, _case_collision(df.schema)):
        return df.select(*cols)


def hoist_quantity_sold(df: DataFrame, offset: int = 0) -> DataFrame:
    """Replace ``quantity_sold`` by ``quantity_sold_value`` = its ``value`` member plus ``offset``.

    A null object gives a null value. Without a ``quantity_sold`` column the
    frame gets a null ``quantity_sold_value``.
    """
    if "quantity_sold" not in df.columns:
        return df.withColumn("quantity_sold_value", F.lit(None).cast("int"))
    value = F.col("quantity_sold.value").cast("int")
    if offset:
        value = value + F.lit(offset)
    cols = [
        value.alias("quantity_sold_value") if c == "quantity_sold" else F.col(f"`{c}`")
        for c in df.columns
    ]
    return df.select(*cols)


def amplitude_field(name: str, df_schema: T.StructType | None = None) -> Column:
    """One field of ``visible_impression_info.amplitude``; null when either struct is null."""
    if df_schema is not None:
        try:
            amp = df_schema["visible_impression_info"].dataType["amplitude"].dataType
            if name not in amp.fieldNames():
                return F.lit(None).cast("boolean" if name == "is_imported" else "string")
        except (KeyError, AttributeError):
            return F.lit(None).cast("boolean" if name == "is_imported" else "string")
    return F.col(f"visible_impression_info.amplitude.{name}")


def flatten_amplitude(df: DataFrame, fields: Iterable[str] = AMPLITUDE_FIELDS) -> DataFrame:
    """Lift fields of ``visible_impression_info.amplitude`` to top-level columns.

    The parent column is dropped. A lifted field replaces a top-level column of
    the same name even when the lifted value is null; missing structs give nulls.
    """
    fields = list(fields)
    lifted = {f: amplitude_field(f, df.schema).alias(f) for f in fields}
    cols = [F.col(f"`{c}`") for c in df.columns if c not in lifted and c != "visible_impression_info"]
    return df.select(*cols, *lifted.values())
