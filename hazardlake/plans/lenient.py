"""Lenient quake jobs over the quake topic.

The lenient profile is the streaming collection job run as a batch: decode
every record (the raw collection), keep the first arrival of each id, then
add city, country and severity with no range checks (the processed
collection); alerts are processed quakes above magnitude 5 and statistics
are hourly per place.

Every job takes ``(spark, tables_dir)`` and reads ``quake_messages`` from
that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.coords import placeholder_position
from hazardlake.operators import dedup, events, metrics
from hazardlake.session import read_table, use_utc
from hazardlake.sources import topics

DECODED_COLUMNS = ["partition", "offset", "id", "time", "magnitude", "place", "url", "type",
                   "status", "magType", "event_time"]
DEDUP_COLUMNS = ["id", "time", "magnitude", "place", "url", "type", "status", "magType",
                 "event_time", "kafka_timestamp", "partition", "offset"]
MAGNITUDE_ALERT_ABOVE = 5.0


def quake_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "quake_messages")


def lenient_processed(records: DataFrame) -> DataFrame:
    """Decoded records -> first arrival per id -> enriched (no range checks)."""
    decoded = events.require_id(topics.decode_quakes(records))
    firsts = dedup.first_arrival(decoded)
    return events.lenient_enrich(firsts)


def raw_topic_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quake topic record as plain message text, broken ones included."""
    return topics.raw_messages(quake_records(spark, tables_dir))


def decode_quake_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw collection: every record decoded, before any filter."""
    return topics.decode_quakes(quake_records(spark, tables_dir)).select(*DECODED_COLUMNS)


def dedup_quake_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival (broker time, partition, offset) of each quake id."""
    decoded = events.require_id(topics.decode_quakes(quake_records(spark, tables_dir)))
    return dedup.first_arrival(decoded.select(*DEDUP_COLUMNS))


def lenient_quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed collection: deduplicated, then city, country, severity."""
    return lenient_processed(quake_records(spark, tables_dir))


def magnitude_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed quakes whose magnitude is strictly above 5 (NaN included)."""
    return lenient_quakes(spark, tables_dir).where(F.col("magnitude") > MAGNITUDE_ALERT_ABOVE)


def hourly_place_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean magnitude and quake count per clock hour and exact place."""
    return metrics.hourly_place_stats(lenient_quakes(spark, tables_dir))


def approx_hourly_distinct_quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct quake ids per clock hour (HyperLogLog++, 1% rsd)."""
    decoded = topics.decode_quakes(quake_records(spark, tables_dir))
    return metrics.approx_distinct_per_window(decoded, "id", "event_time", "1 hour", rsd=0.01)


def placeholder_quake_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed quakes with a repeatable made-up position where none was
    sent, flagged ``coords_synthetic``; reported positions are unchanged."""
    quakes = lenient_quakes(spark, tables_dir)
    lat, lon = placeholder_position(F.col("id"))
    reported = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return quakes.select(
        "id",
        F.when(reported, F.col("latitude")).otherwise(lat).alias("latitude"),
        F.when(reported, F.col("longitude")).otherwise(lon).alias("longitude"),
        (~reported).alias("coords_synthetic"))


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "raw_topic_dump",
    "decode_quake_messages",
    "dedup_quake_messages",
    "lenient_quakes",
    "magnitude_alerts",
    "hourly_place_stats",
    "approx_hourly_distinct_quakes",
    "placeholder_quake_coords",
)
