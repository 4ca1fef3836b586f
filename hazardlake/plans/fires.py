"""Fire-detection feed jobs over landed CSV lines (table ``fire_rows``).

``fire_rows`` holds one row per data line of every landed snapshot, fields
as text, with ``snapshot`` (file name) and ``line_no``. The jobs turn lines
into located fire messages (recent ones, as the feed producer does, or the
whole history as a backfill), count what each snapshot yields, and name the
nearest place of every detection position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.coords import text_to_double
from hazardlake.operators import dedup, fire_rows, geocode
from hazardlake.session import read_table, use_utc

RECENT_COLUMNS = ["snapshot", "line_no", "latitude", "longitude", "acq_date", "acq_time", "frp", "acq_ts"]


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def latest_acquisition(lines: DataFrame) -> datetime | None:
    """The latest parseable acquisition time: one scalar aggregate."""
    return lines.agg(F.max("acq_ts").alias("m")).first()["m"]


def _as_of_column(lines: DataFrame, as_of: datetime | None) -> Column:
    """``as_of`` as a literal; by default the latest acquisition in the data,
    so a replay of stored snapshots sees the same window as the last poll."""
    value = as_of if as_of is not None else latest_acquisition(lines)
    return F.lit(value).cast("timestamp")


def recent_lines(rows: DataFrame, as_of: datetime | None = None, minutes: int = 1) -> DataFrame:
    """Distinct lines with a parseable acquisition time inside the look-back.

    Copies of a line are equal, so the look-back applies first and only recent
    lines are shuffled to find copies.
    """
    lines = fire_rows.with_acquisition(rows).where(F.col("acq_ts").isNotNull())
    return fire_rows.distinct_lines(fire_rows.recent(lines, _as_of_column(lines, as_of), minutes))


def recent_fire_detections(spark: SparkSession, tables_dir: str,
                           as_of: datetime | None = None, minutes: int = 1) -> DataFrame:
    """Detection lines acquired within 3 h + ``minutes`` before ``as_of``."""
    (rows,) = _tables(spark, tables_dir, "fire_rows")
    return recent_lines(rows, as_of, minutes).select(*RECENT_COLUMNS)


def fire_csv_ingest(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                    minutes: int = 1, max_km: float = geocode.DEFAULT_MAX_KM) -> DataFrame:
    """Located fire messages for recent detections, as the feed publishes them."""
    rows, gaz = _tables(spark, tables_dir, "fire_rows", "gazetteer")
    recent = recent_lines(rows, as_of, minutes)
    return fire_rows.to_messages(recent.where(fire_rows.passes_line_rules(recent)), gaz, max_km)


def fire_rows_backfill(spark: SparkSession, tables_dir: str,
                       max_km: float = geocode.DEFAULT_MAX_KM) -> DataFrame:
    """One located fire message per detection id over the whole history.

    When several lines give one id (the detection in later snapshots, or a
    file landed twice) the line of the smallest snapshot name, then line
    number, is kept; deduplication runs before the gazetteer lookup so each
    detection is located once.
    """
    rows, gaz = _tables(spark, tables_dir, "fire_rows", "gazetteer")
    lines = fire_rows.with_acquisition(rows)
    kept = lines.where(fire_rows.passes_line_rules(lines)).withColumn(
        "_id", fire_rows.detection_id(F.col("latitude"), F.col("longitude"),
                                      F.col("acq_date"), F.col("acq_time")))
    firsts = dedup.first_arrival(
        kept.select("_id", "snapshot", "line_no", "latitude", "longitude", "acq_date",
                    "acq_time", "frp", "acq_ts"),
        keys=["_id"], order=["snapshot", "line_no"])
    return fire_rows.to_messages(firsts, gaz, max_km)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: distinct lines read and lines that pass the line rules."""
    (rows,) = _tables(spark, tables_dir, "fire_rows")
    lines = fire_rows.with_acquisition(
        rows.select("snapshot", "line_no", "acq_date", "acq_time", "frp")
            .dropDuplicates(["snapshot", "line_no"]))
    return (lines.groupBy("snapshot")
                 .agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count(F.when(fire_rows.passes_line_rules(lines), F.lit(1))).alias("rows_kept")))


def detection_positions(rows: DataFrame) -> DataFrame:
    """Distinct parsed detection positions inside the valid range."""
    pos = rows.select(text_to_double(F.col("latitude")).alias("latitude"),
                      text_to_double(F.col("longitude")).alias("longitude"))
    return (pos.where(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
               .distinct())


def reverse_geocode_fires(spark: SparkSession, tables_dir: str,
                          max_km: float = geocode.DEFAULT_MAX_KM) -> DataFrame:
    """Nearest gazetteer place of every distinct fire detection position."""
    rows, gaz = _tables(spark, tables_dir, "fire_rows", "gazetteer")
    located = geocode.nearest_place(detection_positions(rows), gaz, max_km=max_km)
    return located.select("latitude", "longitude",
                          F.col("geo_place_id").alias("place_id"),
                          F.col("geo_distance_km").alias("distance_km"),
                          F.col("geo_city").alias("city"), F.col("geo_country").alias("country"))


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "recent_fire_detections",
    "fire_csv_ingest",
    "fire_rows_backfill",
    "ingest_counts",
    "reverse_geocode_fires",
)
