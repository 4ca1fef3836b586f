"""Fire detection CSV lines to fire messages.

A landed snapshot is a headed CSV whose fields are read by name, all as
text. A line becomes a message when its acquisition date and time parse and
its frp is a number; the message id is built from the raw texts, so the
same detection keeps the same id in every later snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.coords import text_to_double
from hazardlake.functions.times import MESSAGE_TIME_FORMAT, acquisition_time
from hazardlake.operators import geocode

LOOKBACK_HOURS = 3


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per ``(snapshot, line_no)``: a file landed twice counts once."""
    return rows.dropDuplicates(["snapshot", "line_no"])


def with_acquisition(rows: DataFrame) -> DataFrame:
    """Add ``acq_ts`` (null when the date or time is missing or invalid)."""
    return rows.withColumn("acq_ts", acquisition_time(F.col("acq_date"), F.col("acq_time")))


def frp_value(frp_text: Column) -> Column:
    """frp text as a number; null, empty or unparseable gives null."""
    return text_to_double(frp_text)


def passes_line_rules(rows: DataFrame) -> Column:
    """A line becomes a detection when ``acq_ts`` and frp both parse."""
    return F.col("acq_ts").isNotNull() & frp_value(F.col("frp")).isNotNull()


def recent(rows: DataFrame, as_of: Column, minutes: int = 1,
           lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Keep lines acquired at or after ``as_of - lookback - minutes``; there is
    no upper bound, so lines after ``as_of`` stay."""
    lower = as_of - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                                    F.lit(lookback_hours), F.lit(minutes), F.lit(0))
    return rows.where(F.col("acq_ts") >= lower)


def detection_id(lat: Column, lon: Column, acq_date: Column, acq_time: Column) -> Column:
    """``lat_lon_date_time`` from the raw texts; a null part is written None."""
    parts = [F.coalesce(c, F.lit("None")) for c in (lat, lon, acq_date, acq_time)]
    return F.concat_ws("_", *parts)


def to_messages(lines: DataFrame, gazetteer: DataFrame,
                max_km: float = geocode.DEFAULT_MAX_KM) -> DataFrame:
    """Detection lines (with ``acq_ts``, already filtered) to fire messages:
    ``id, time, latitude, longitude, country, city, frp, type``.

    Positions are parsed from the text for the gazetteer lookup only; the
    message carries the raw coordinate text.
    """
    base = lines.select(
        detection_id(F.col("latitude"), F.col("longitude"), F.col("acq_date"), F.col("acq_time")).alias("id"),
        F.date_format("acq_ts", MESSAGE_TIME_FORMAT).alias("time"),
        F.col("latitude"), F.col("longitude"),
        frp_value(F.col("frp")).alias("frp"),
        text_to_double(F.col("latitude")).alias("_lat"),
        text_to_double(F.col("longitude")).alias("_lon"),
    )
    located = geocode.nearest_place(base, gazetteer, "_lat", "_lon", max_km=max_km)
    return located.select("id", "time", "latitude", "longitude",
                          F.col("geo_country").alias("country"), F.col("geo_city").alias("city"),
                          "frp", F.lit("fire").alias("type"))
