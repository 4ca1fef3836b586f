"""Event processing operators shared by the batch and streaming jobs.

Two profiles exist. *Lenient* keeps the first arrival of each quake id and
then enriches it with no range checks. *Strict* validates position and
measure first, keeps the first valid arrival of each id, and fills missing
place names from the gazetteer. Both serve batch and stream input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake import schemas
from hazardlake.functions import grading
from hazardlake.functions.coords import position_from_id_or_payload, valid_position
from hazardlake.functions.places import known_or, place_city, place_country

EARTHQUAKE = "earthquake"
FIRE = "fire"


def require_id(df: DataFrame) -> DataFrame:
    """Drop records without an id, which covers unparseable payloads."""
    return df.where(F.col("id").isNotNull())


def lenient_enrich(df: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Processed quake of the lenient profile: place parts, severity and a
    processing stamp, in the processed collection's column order."""
    stamp = processed_time if processed_time is not None else F.current_timestamp()
    out = df.withColumns({
        "processed_time": stamp,
        "city": place_city(F.col("place")),
        "country": place_country(F.col("place")),
        "severity": grading.severity(F.col("magnitude"), grading.QUAKE_BANDS),
    })
    return out.select(*schemas.LENIENT_COLUMNS)


def resolve_position(df: DataFrame) -> DataFrame:
    """Overwrite latitude and longitude with the id's pair when both parse,
    else keep the payload's numbers."""
    lat, lon = position_from_id_or_payload(F.col("id"), F.col("latitude"), F.col("longitude"))
    return df.withColumns({"latitude": lat, "longitude": lon})


def quake_is_valid(df: DataFrame) -> Column:
    """Strict quake rule: valid position and magnitude in [0, 10]."""
    m = F.col("magnitude")
    return (valid_position(F.col("latitude"), F.col("longitude"))
            & F.coalesce((m >= 0.0) & (m <= 10.0) & ~F.isnan(m), F.lit(False)))


def fire_is_valid(df: DataFrame) -> Column:
    """Strict fire rule: valid position and frp not null and not below 0.

    NaN ranks above every number, so a NaN frp passes.
    """
    return (valid_position(F.col("latitude"), F.col("longitude"))
            & F.coalesce(F.col("frp") >= 0.0, F.lit(False)))


def rejection_reason(event_type: str) -> Column:
    """First failing strict rule of a decoded record, or null if it passes.

    Expects resolved ``latitude``/``longitude``. A payload that is not a
    JSON object decodes with a null id, so ``no_id`` covers it too.
    """
    position_ok = valid_position(F.col("latitude"), F.col("longitude"))
    if event_type == EARTHQUAKE:
        m = F.col("magnitude")
        measure_ok = F.coalesce((m >= 0.0) & (m <= 10.0) & ~F.isnan(m), F.lit(False))
        measure_reason = "bad_magnitude"
    else:
        measure_ok = F.coalesce(F.col("frp") >= 0.0, F.lit(False))
        measure_reason = "bad_frp"
    return (F.when(F.col("id").isNull(), F.lit("no_id"))
             .when(~position_ok, F.lit("bad_coordinates"))
             .when(~measure_ok, F.lit(measure_reason)))


def fill_location(df: DataFrame, looked_up_city: str = "geo_city",
                  looked_up_country: str = "geo_country") -> DataFrame:
    """Replace a null or ``Unknown`` city or country by the lookup's, each
    independently; the lookup gives ``Unknown`` on a miss."""
    return df.withColumns({
        "city": known_or(F.col("city"), F.col(looked_up_city)),
        "country": known_or(F.col("country"), F.col(looked_up_country)),
    })


def align_processed(df: DataFrame) -> DataFrame:
    """Pad with typed nulls for the other hazard's columns and select the
    processed-event column order; columns already present are kept."""
    cols = []
    for field in schemas.PROCESSED_EVENT.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
