"""Events told apart by their log line: each once, under the day it happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .events import EVENT_FIELDS, extract_event_fields

DAY_SECONDS = 86_400
# First and last second of the years 1 to 9999, counted from 1970.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def utc_day(seconds: Column) -> Column:
    """The UTC day of epoch seconds; NULL outside the years 1 to 9999."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / DAY_SECONDS).cast("int"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), day)


def fold_events(rows: DataFrame) -> DataFrame:
    """Rows of the same line made one: its earliest ``first_logged`` and all its ``copies``.

    The other columns depend on the line alone, so they can be part of the key. Folding
    is associative, so days can be folded one by one, in any order, or all at once.
    """
    keys = [c for c in rows.columns if c not in ("first_logged", "copies")]
    sums = [F.min("first_logged").alias("first_logged"), F.sum("copies").alias("copies")]
    return rows.groupBy(*keys).agg(*sums).select(*rows.columns)


def distinct_events(log: DataFrame, fields: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The events of a log ``day_id, line``, each distinct valid line once: ``line_digest,
    event_day, first_logged, copies`` and its typed ``fields``."""
    fields = EVENT_FIELDS if fields is None else fields
    if "server_time" not in fields:
        raise ValueError("events need their server_time")
    events = extract_event_fields(log, fields, keep=("day_id", "line"))
    return fold_events(
        events.select(
            F.unhex(F.sha2("line", 256)).alias("line_digest"),
            utc_day(F.col("server_time")).alias("event_day"),
            F.col("day_id").alias("first_logged"),
            F.lit(1).cast("bigint").alias("copies"),
            *fields,
        )
    )
