"""Place text to city and country."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def place_city(place: Column) -> Column:
    """City of a place such as ``6 km WSW of Anza, CA``.

    With a comma it is the first comma-separated piece, spaces trimmed; with
    no comma it is the place unchanged; a null place gives null.
    """
    return F.when(place.contains(","), F.trim(F.get(F.split(place, ","), 0))).otherwise(place)


def place_country(place: Column) -> Column:
    """Country of a place: the second comma-separated piece, spaces trimmed.

    ``A, B, C`` gives ``B`` and a trailing comma gives an empty country; with
    no comma (or a null place) the country is ``Unknown``.
    """
    return F.when(place.contains(","), F.trim(F.get(F.split(place, ","), 1))).otherwise(F.lit(UNKNOWN))


def known_or(value: Column, fallback: Column) -> Column:
    """``value`` unless it is null or exactly ``Unknown``; then ``fallback``."""
    return F.coalesce(F.nullif(value, F.lit(UNKNOWN)), fallback)


def location_label(city: Column, country: Column) -> Column:
    """``city, country`` with missing parts written as ``Unknown``."""
    return F.concat(F.coalesce(city, F.lit(UNKNOWN)), F.lit(", "),
                    F.coalesce(country, F.lit(UNKNOWN)))
