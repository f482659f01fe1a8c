"""The upload feed: one row per delivered file event.

A feed row is a ``put`` (file written) or a ``delete`` of a landing path.
Events can be redelivered (the whole row repeats), arrive late, or carry a
clock-skewed arrival time. The current state of a path is decided by
modification time, never by arrival order, so replaying the feed in any order,
or with more repeats, gives the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["upload_id", "action", "path", "assignment_id", "modified_at",
                 "received_at", "length", "content"]


def unique_events(uploads: DataFrame) -> DataFrame:
    """Each upload_id once; repeats of an event are identical rows."""
    return uploads.dropDuplicates(["upload_id"])


def latest_events(uploads: DataFrame, key: str = "path") -> DataFrame:
    """The event that decides each path's state, deletes included."""
    # max over a struct compares its fields in order: latest modified_at, then
    # later received_at, then larger upload_id. The aggregate combines map-side,
    # so a path written many times never piles up in one task.
    order = ["modified_at", "received_at", "upload_id"]
    rest = [c for c in ["action", "assignment_id", "length", "content"] if c in uploads.columns]
    return (uploads.groupBy(key)
            .agg(F.max(F.struct(*order, *rest)).alias("e"))
            .select(key, *[F.col(f"e.{c}").alias(c) for c in order + rest]))


def current_files(uploads: DataFrame) -> DataFrame:
    """Merge the feed into the current files, one row per existing path.

    For each path the event with the latest modified_at wins (ties: later
    received_at, then larger upload_id); a path whose winner is a delete is
    absent. Idempotent: repeats and replays give the same table.
    """
    latest = latest_events(uploads)
    return (latest.where(F.col("action") == "put")
            .select("path", "upload_id", "assignment_id", "modified_at", "length", "content"))


def late_arrivals(uploads: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``max_lag_seconds`` after their
    modification ('late') or before it ('skew'), with the lag in whole seconds
    rounded toward negative infinity."""
    ev = unique_events(uploads.select("upload_id", "path", "action", "modified_at", "received_at"))
    lag_us = F.unix_micros("received_at") - F.unix_micros("modified_at")
    lag = F.floor(lag_us / F.lit(1_000_000)).cast("long")
    kind = (F.when(lag_us > F.lit(max_lag_seconds * 1_000_000), F.lit("late"))
            .when(lag_us < 0, F.lit("skew")))
    return (ev.select("upload_id", "path", "action", kind.alias("kind"), lag.alias("lag_seconds"))
            .where(F.col("kind").isNotNull()))


def path_history(uploads: DataFrame) -> DataFrame:
    """Per path: counts of puts and deletes, first and last modification, and
    whether the path still exists in the current files."""
    ev = unique_events(uploads.select("upload_id", "path", "action", "modified_at", "received_at"))
    latest = F.max(F.struct("modified_at", "received_at", "upload_id", "action"))
    return ev.groupBy("path").agg(
        F.count(F.when(F.col("action") == "put", 1)).alias("n_puts"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("n_deletes"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
        (latest.getField("action") == "put").alias("current"),
    )
