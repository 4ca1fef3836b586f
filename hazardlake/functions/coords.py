"""Coordinate expressions: from ids, range checks, repeatable placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def text_to_double(text: Column) -> Column:
    """Decimal text (surrounding spaces allowed) to a double, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def id_coordinate(event_id: Column, index: int) -> Column:
    """The ``index``-th ``_``-separated token of an id as a number, else null.

    Fire detection ids start with latitude and longitude
    (``12.5_-7.25_2024-01-01_5``).
    """
    return text_to_double(F.get(F.split(event_id, "_"), index))


def position_from_id_or_payload(event_id: Column, lat: Column, lon: Column) -> tuple[Column, Column]:
    """Position from the id's first two tokens when both parse, else the
    payload's numeric latitude and longitude."""
    id_lat, id_lon = id_coordinate(event_id, 0), id_coordinate(event_id, 1)
    both = id_lat.isNotNull() & id_lon.isNotNull()
    return F.when(both, id_lat).otherwise(lat), F.when(both, id_lon).otherwise(lon)


def valid_position(lat: Column, lon: Column) -> Column:
    """Both present and inside [-90, 90] x [-180, 180], bounds included.

    Never null; NaN fails.
    """
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
                      & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def placeholder_position(key: Column, salt: str = "hazardlake-position") -> tuple[Column, Column]:
    """A made-up position that is a fixed function of ``key``.

    Two independent 52-bit slices of ``sha2(salt || key)`` are scaled to
    [-90, 90] and [-180, 180], so the spread is even and different keys
    rarely collide. The same key always gets the same position.
    """
    digest = F.sha2(F.concat(F.lit(salt + ":"), key), 256)
    scale = float(1 << 52)

    def unit(offset: int) -> Column:
        bits = F.conv(F.substring(digest, offset, 13), 16, 10).cast("double")
        return bits / F.lit(scale - 1)

    return unit(1) * 180.0 - 90.0, unit(14) * 360.0 - 180.0
