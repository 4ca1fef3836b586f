"""Time parsing and formatting expressions (all UTC, all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-M-d H:m:s with optional zero padding, a
# space or a T between date and time, and an optional trailing Z.
EVENT_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}Z?$"

MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(text: Column) -> Column:
    """Event-time text to a UTC timestamp; any other form gives null.

    Calendar-invalid values (month 13, 24:00, 30 February) are null too,
    never an error, so one bad message cannot fail a batch.
    """
    normal = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(normal, F.lit("yyyy-M-d H:m:s")))


def epoch_ms_to_text(ms: Column) -> Column:
    """Epoch milliseconds to ``yyyy-MM-dd HH:mm:ss`` UTC, milliseconds dropped."""
    seconds = F.floor(ms / F.lit(1000))
    return F.date_format(F.timestamp_seconds(seconds), MESSAGE_TIME_FORMAT)


def timestamp_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``, plus six fraction digits only
    when the microseconds are not zero (the usual Python rendering)."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(micros == 0, F.date_format(ts, MESSAGE_TIME_FORMAT)).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def acquisition_time(acq_date: Column, acq_time: Column) -> Column:
    """Fire acquisition timestamp from a date and an unpadded HHMM time.

    The time is left-padded with zeros to four digits; text longer than four
    characters, empty or null parts, and impossible clock values (2460) give
    null. The date accepts unpadded month and day.
    """
    padded = F.lpad(acq_time, 4, "0")
    ok = (acq_date.isNotNull() & acq_time.isNotNull()
          & (F.length(acq_date) > 0) & (F.length(acq_time) > 0)
          & (F.length(acq_time) <= 4)
          & acq_time.rlike(r"^\d+$")
          & acq_date.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"))
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", acq_date, padded),
                                         F.lit("yyyy-M-d HHmm")))
