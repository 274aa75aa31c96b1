"""Column expressions for batch stamps, keys and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_day(epoch) -> Column:
    """Midnight of the UTC day of an epoch in seconds, as TIMESTAMP_NTZ.

    Pure arithmetic on the epoch, so the result does not depend on the
    session time zone.
    """
    days = F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("timestamp_ntz")


def composite_key(product_id, epoch) -> Column:
    """``<product_id>_<epoch>``; null when either part is null."""
    return F.concat(_col(product_id).cast("string"), F.lit("_"), _col(epoch).cast("string"))


def epoch_of_key(snapshot_key) -> Column:
    """The whole number after the last ``_`` of a snapshot key; null if there is none."""
    key = _col(snapshot_key)
    return F.when(F.contains(key, F.lit("_")), F.substring_index(key, "_", -1).try_cast("long"))


def batch_id_from_name(file_name) -> Column:
    """Batch id of a landed file: the text before the first ``.``, then after its last ``_``."""
    return F.substring_index(F.substring_index(_col(file_name), ".", 1), "_", -1)


def cast_key(text) -> Column:
    """A text natural key as BIGINT; bad text raises under ANSI mode."""
    return _col(text).cast("long")


def strip_edges(text) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; case is kept."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def landed_batch_ids(df, file_col: str = "file_name"):
    """``(file_name, batch_id)`` for a frame of landed file names."""
    return df.select(F.col(file_col).alias("file_name"), batch_id_from_name(F.col(file_col)).alias("batch_id"))
