"""Earthquake feed jobs over landed GeoJSON polls (table ``quake_snapshots``).

Each poll holds the quakes of the hour before it, so polls overlap. The
ingest job turns every feature into a quake message (overlaps are kept;
downstream dedup absorbs them); the catalogue keeps the version first seen
of each quake; the lookup view names the nearest place of every position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake import schemas
from hazardlake.operators import dedup, geocode
from hazardlake.session import read_table, use_utc
from hazardlake.sources import feeds

LOOKUP_VIEW = "quake_locations"


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def quake_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quake message per usable feature of every landed poll."""
    (polls,) = _tables(spark, tables_dir, "quake_snapshots")
    return feeds.feature_rows(polls).select(*schemas.QUAKE_FEED_MESSAGE_COLUMNS)


def catalog(polls: DataFrame) -> DataFrame:
    """One row per quake id: the feature of the earliest poll (ties to the
    smaller file name, then array order), with ``first_seen``."""
    rows = feeds.feature_rows(polls)
    firsts = dedup.first_arrival(rows, keys=["id"], order=["fetched_at", "file_name", "pos"])
    return firsts.select(*schemas.QUAKE_FEED_MESSAGE_COLUMNS, F.col("fetched_at").alias("first_seen"))


def feed_quake_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quake catalogue built from all landed polls."""
    (polls,) = _tables(spark, tables_dir, "quake_snapshots")
    return catalog(polls)


def register_location_lookup(spark: SparkSession, positions: DataFrame, gazetteer: DataFrame,
                             view: str = LOOKUP_VIEW,
                             max_km: float = geocode.DEFAULT_MAX_KM) -> DataFrame:
    """Locate distinct valid positions and register them as a temp view
    ``view(latitude, longitude, city, country)`` that SQL can join."""
    distinct = (positions.where(F.col("latitude").between(-90.0, 90.0)
                                & F.col("longitude").between(-180.0, 180.0))
                         .select("latitude", "longitude").distinct())
    located = geocode.nearest_place(distinct, gazetteer, max_km=max_km).select(
        "latitude", "longitude", F.col("geo_city").alias("city"), F.col("geo_country").alias("country"))
    located.createOrReplaceTempView(view)
    return located


def location_lookup_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position-to-location view, filled for every quake position of
    the feed polls, read back through SQL."""
    polls, gaz = _tables(spark, tables_dir, "quake_snapshots", "gazetteer")
    register_location_lookup(spark, feeds.feature_positions(polls), gaz)
    return spark.sql(f"SELECT latitude, longitude, city, country FROM {LOOKUP_VIEW}")


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "quake_feed_ingest",
    "feed_quake_catalog",
    "location_lookup_view",
)
