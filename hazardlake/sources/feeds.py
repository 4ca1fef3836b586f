"""Landed feed files: earthquake GeoJSON polls and fire-detection CSVs.

Both readers declare their schema (no inference) and add the landing file
name, so a poll's features or lines can be traced to the file they came
from. The same readers work as file streams: with ``readStream`` the stream
checkpoint records every file already processed, so a restart never reads
a file twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake import schemas
from hazardlake.functions.times import epoch_ms_to_text


def _file_name() -> F.Column:
    return F.element_at(F.split(F.input_file_name(), "/"), -1)


def read_quake_polls(spark: SparkSession, path: str, stream: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """GeoJSON poll files (one document per file) as ``file_name``,
    ``fetched_at`` (the feed's ``generated`` time), ``type``, ``metadata``,
    ``features``."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.QUAKE_FEED_FILE).option("multiLine", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    polls = reader.json(path)
    return polls.select(
        _file_name().alias("file_name"),
        F.timestamp_millis(F.col("metadata.generated")).alias("fetched_at"),
        "type", "metadata", "features")


FIRE_FIELDS = ["latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time", "satellite",
               "instrument", "confidence", "version", "bright_ti5", "frp", "daynight"]


def read_fire_csv(spark: SparkSession, path: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Headed fire-detection CSV files, every field as text, plus ``snapshot``
    (file name) and ``line_no`` (the header is line 1).

    Fields are found by the names in each file's own header, in any order;
    other columns are left out and missing ones are null, but a file without
    an ``frp`` column gets frp ``0``. Empty cells are null. The feed quotes no
    cells, so a comma always separates.

    Names are looked up once per file. Lines are split inside a one-element
    ``explode``, below which no later filter can be pushed, so each line is
    split once however many fields the filters use.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True).select(_file_name().alias("snapshot"), F.split("value", r"\r?\n").alias("lines"))
    header = F.transform(F.split(F.ltrim(F.element_at("lines", 1), F.lit("\ufeff")), ","), F.trim)
    files = files.withColumn("header", header).withColumn("places", F.array(*[F.array_position("header", c).cast("int") for c in FIRE_FIELDS]))
    lines = (files.select("snapshot", "places", F.posexplode("lines").alias("pos", "line"))
             .where((F.col("pos") > 0) & (F.col("line") != ""))
             .select("snapshot", "places", "pos", F.explode(F.array(F.split("line", ","))).alias("cells")))

    def cell(name: str) -> Column:
        place = F.get("places", F.lit(FIRE_FIELDS.index(name)))
        value = F.when(place > 0, F.nullif(F.get("cells", place - 1), F.lit("")))
        return F.when(place == 0, F.lit("0")).otherwise(value) if name == "frp" else value

    return lines.select(*[cell(c).alias(c) for c in FIRE_FIELDS], "snapshot", (F.col("pos") + 1).alias("line_no"))


def feature_rows(polls: DataFrame) -> DataFrame:
    """One row per usable feature of every poll, with its file and position
    in the file's array. A feature without id, properties or time is
    skipped; the rest of its file survives."""
    exploded = polls.select("file_name", "fetched_at",
                            F.posexplode("features").alias("pos", "f"))
    usable = exploded.where(F.col("f.id").isNotNull() & F.col("f.properties").isNotNull()
                            & F.col("f.properties.time").isNotNull())
    coords = F.col("f.geometry.coordinates")
    has_pair = coords.isNotNull() & (F.size(coords) >= 2)
    return usable.select(
        "file_name", "fetched_at", "pos",
        F.col("f.id").alias("id"),
        epoch_ms_to_text(F.col("f.properties.time")).alias("time"),
        F.col("f.properties.mag").alias("magnitude"),
        F.col("f.properties.place").alias("place"),
        F.col("f.properties.url").alias("url"),
        F.col("f.properties.type").alias("type"),
        F.col("f.properties.status").alias("status"),
        F.col("f.properties.magType").alias("magType"),
        F.when(has_pair, F.get(coords, 1)).alias("latitude"),
        F.when(has_pair, F.get(coords, 0)).alias("longitude"),
    )


def feature_positions(polls: DataFrame) -> DataFrame:
    """``(latitude, longitude)`` of every feature with at least two
    coordinates (GeoJSON order is longitude, latitude)."""
    coords = F.col("f.geometry.coordinates")
    return (polls.select(F.explode("features").alias("f"))
                 .where(coords.isNotNull() & (F.size(coords) >= 2))
                 .select(F.get(coords, 1).alias("latitude"), F.get(coords, 0).alias("longitude")))
