"""Type-2 history of each user's daily last event type, kept from an event stream.

A day's snapshot of a user is their last event of that UTC day (greatest
timestamp, then event id). Days are applied in order: the first snapshot
opens a version; a later one whose event type differs from the current
version's (both present) closes it at the start of that day and opens a new
one. Since the current type only ever changes to a present value, it is
always the last present type seen, so versions start exactly where the
present types change; this is computed with windows per user, whose size is
the number of days, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.functions.scalar import SECONDS_PER_DAY
from catalog_history.streaming.ingest import Landing, run_until_caught_up, table_stream

HISTORY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)


def daily_last_events(events: DataFrame) -> DataFrame:
    """Each user's last event per UTC day, with its ``day_start``.

    A wall-clock ``ts`` (TIMESTAMP_NTZ) is read as UTC; an instant is cut at
    UTC midnights; neither depends on the session time zone. An event without
    a time belongs to no day and one without a user to no history, so both
    are left out. A partial max, so a very active user
    is reduced before the shuffle.
    """
    if isinstance(events.schema["ts"].dataType, T.TimestampNTZType):
        day = F.unix_date(F.to_date(F.col("ts"))).cast("long") * SECONDS_PER_DAY
    else:
        day = F.floor(F.unix_seconds(F.col("ts")) / SECONDS_PER_DAY).cast("long") * SECONDS_PER_DAY
    return (
        events.select("user_id", "event_id", "ts", "event_type")
        .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .withColumn("day_start", day)
        .groupBy("user_id", "day_start")
        .agg(F.max(F.struct("ts", "event_id", "event_type")).alias("_last"))
        .select("user_id", "day_start", "_last.*")
    )


def event_type_history(daily: DataFrame) -> DataFrame:
    """Versions of each user's daily event type under the type-2 change rule."""
    w = Window.partitionBy("user_id").orderBy("day_start")
    d = daily.withColumn("_first_day", F.min("day_start").over(Window.partitionBy("user_id")))
    d = d.withColumn("_first_type", F.first("event_type").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    # A user whose first snapshot has no type keeps that single version.
    stuck = d.where(F.col("_first_type").isNull() & (F.col("day_start") == F.col("_first_day")))
    present = d.where(F.col("_first_type").isNotNull() & F.col("event_type").isNotNull())
    starts = present.withColumn("_prev", F.lag("event_type").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("event_type"))
    )
    versions = starts.select("user_id", "event_type", "day_start").unionByName(
        stuck.select("user_id", "event_type", "day_start")
    )
    nxt = F.lead("day_start").over(Window.partitionBy("user_id").orderBy("day_start"))
    return versions.select(
        "user_id",
        "event_type",
        F.col("day_start").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_active", F.col("valid_to").isNull())


def user_event_history(events: DataFrame) -> DataFrame:
    """Batch form: the whole history from all events (repeated rows count once)."""
    return event_type_history(daily_last_events(events))


def stream_user_event_history(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The history kept from events read as a stream, surviving restarts.

    Of each micro-batch, only the last event of every user and day is kept, in a
    partition that a replay replaces. The history is that of all events kept,
    which is what applying each day once yields.
    """
    stream = table_stream(spark, tables_dir, "events")
    names = ("user_id", "event_id", "ts", "event_type")
    kept = Landing(spark, f"{root}/last_events", T.StructType([stream.schema[c] for c in names]))
    run_until_caught_up(stream, lambda batch, batch_id: kept.put(daily_last_events(batch), batch_id=batch_id), f"{root}/checkpoint")
    return user_event_history(kept.rows())
