"""Severity grades from a measure and a list of bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITY_LABELS = ("Low", "Moderate", "High", "Extreme")

# Quake magnitude bands: Low below 4, Moderate below 6, High below 7, else Extreme.
QUAKE_BANDS = ((4.0, "Low"), (6.0, "Moderate"), (7.0, "High"))
# Fire radiative power bands (MW): Low below 5, Moderate below 15, High below 50, else Extreme.
FIRE_BANDS = ((5.0, "Low"), (15.0, "Moderate"), (50.0, "High"))


def severity(measure: Column, bands: Sequence[tuple[float, str]] = QUAKE_BANDS,
             top: str = "Extreme") -> Column:
    """Grade ``measure`` by ascending upper bounds ``bands``.

    A value at or above the last bound gets ``top``. A null measure fails
    every comparison and so also gets ``top``, and so does NaN, which ranks
    above every number.
    """
    expr = None
    for bound, label in bands:
        cond = measure < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(top) if expr is None else expr.otherwise(F.lit(top))
