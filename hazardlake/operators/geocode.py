"""Reverse geocoding: position to the nearest named gazetteer place.

A position is matched to the gazetteer place nearest by great-circle
distance (sphere of radius 6371 km) within ``max_km``; ties, including places
that share a position, go to the smallest ``place_id``.

Plan: the gazetteer side is copied into every grid cell that its
``max_km`` disk touches (wrapping at the 180th meridian and widening toward
the poles), and the copies of one cell are collected into an array. A
position then needs only an equi-join on its own cell and an in-row
``array_min`` over the candidates' (distance, place_id) pairs: no cartesian
product, no per-position shuffle, no Python. The cell table is broadcast
when its row count is within ``broadcast_limit`` (checked, not assumed);
otherwise both sides shuffle on the cell key and adaptive execution splits
hot cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.places import UNKNOWN

EARTH_RADIUS_KM = 6371.0
DEFAULT_MAX_KM = 50.0
# Candidate rows (place copies) up to which the cell table is broadcast.
BROADCAST_LIMIT = 2_000_000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; the short way across the 180th meridian."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _first_name(*names: Column) -> Column:
    return F.coalesce(*[F.nullif(n, F.lit("")) for n in names])


class Grid:
    """Equal-angle grid whose cells are at least ``max_km`` tall."""

    def __init__(self, max_km: float, radius_km: float = EARTH_RADIUS_KM):
        self.max_km = max_km
        self.radius_km = radius_km
        reach = math.degrees(max_km / radius_km)
        rows = max(1, min(1800, int(180.0 / max(reach, 1e-6))))
        self.cell = 180.0 / rows
        self.rows = rows
        self.cols = int(round(360.0 / self.cell))
        self.reach = reach

    def cell_of(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        r = F.least(F.floor((lat + 90.0) / self.cell), F.lit(self.rows - 1)).cast("int")
        c = F.pmod(F.floor((lon + 180.0) / self.cell).cast("int"), F.lit(self.cols))
        return r, c

    def cells_of_disk(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """Arrays of row and column indexes whose cells the disk touches."""
        eps = 1e-9
        reach = self.reach + eps
        r0 = F.greatest(F.floor((lat - reach + 90.0) / self.cell), F.lit(0)).cast("int")
        r1 = F.least(F.floor((lat + reach + 90.0) / self.cell), F.lit(self.rows - 1)).cast("int")
        polar = (F.abs(lat) + reach) >= 90.0
        # Longitude half-width of a spherical cap of angular radius `reach`.
        dlon = F.degrees(F.asin(F.least(F.lit(1.0),
                                        F.sin(F.lit(math.radians(reach))) / F.cos(F.radians(lat))))) + eps
        c0 = F.floor((lon - dlon + 180.0) / self.cell).cast("int")
        c1 = F.floor((lon + dlon + 180.0) / self.cell).cast("int")
        wraps_all = polar | ((c1 - c0 + 1) >= self.cols)
        cols = F.when(wraps_all, F.sequence(F.lit(0), F.lit(self.cols - 1))).otherwise(
            F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, F.lit(self.cols))))
        return F.sequence(r0, r1), cols


def place_cells(gazetteer: DataFrame, grid: Grid) -> DataFrame:
    """Cell table: ``(cell_row, cell_col, candidates)``, one row per cell
    touched by any place, ``candidates`` holding the places' positions,
    ids and display names."""
    g = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("place_id").isNotNull())
    rows, cols = grid.cells_of_disk(F.col("latitude"), F.col("longitude"))
    place = F.struct(
        F.col("place_id").alias("place_id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.coalesce(_first_name(F.col("city"), F.col("town"), F.col("village")), F.lit(UNKNOWN)).alias("city"),
        F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit(UNKNOWN)).alias("country"),
    )
    return (g.select(place.alias("p"), F.explode(rows).alias("cell_row"), cols.alias("cols"))
             .select("p", "cell_row", F.explode("cols").alias("cell_col"))
             .groupBy("cell_row", "cell_col")
             .agg(F.collect_list("p").alias("candidates")))


def cell_copies(gazetteer: DataFrame, grid: Grid) -> int:
    """Exact number of place copies the cell table holds (one small
    aggregate over the gazetteer, before any copy is made)."""
    g = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows, cols = grid.cells_of_disk(F.col("latitude"), F.col("longitude"))
    total = g.agg(F.sum(F.size(rows).cast("long") * F.size(cols).cast("long")).alias("n")).first()["n"]
    return int(total or 0)


def _broadcast_if_small(cells: DataFrame, gazetteer: DataFrame, grid: Grid, limit: int) -> DataFrame:
    """Broadcast the cell table only when its size is checked to be within
    ``limit`` place copies; otherwise leave the join to a shuffle on the cell."""
    return F.broadcast(cells) if cell_copies(gazetteer, grid) <= limit else cells


class Locator:
    """A gazetteer prepared once for many lookups: the cell table is built,
    its size checked for broadcasting, and kept cached, so repeated lookups
    (for example one per streaming micro-batch) reuse it."""

    def __init__(self, gazetteer: DataFrame, max_km: float = DEFAULT_MAX_KM,
                 broadcast_limit: int = BROADCAST_LIMIT, keep: bool = False):
        self.grid = Grid(max_km)
        self.max_km = max_km
        cells = place_cells(gazetteer, self.grid)
        if keep:
            cells = cells.cache()
        self.cells = _broadcast_if_small(cells, gazetteer, self.grid, broadcast_limit)

    def locate(self, df: DataFrame, lat_col: str = "latitude", lon_col: str = "longitude",
               prefix: str = "geo_") -> DataFrame:
        """``df`` with the nearest place's id, distance, city and country."""
        grid, cells, max_km = self.grid, self.cells, self.max_km
        lat, lon = F.col(lat_col), F.col(lon_col)
        inside = (lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
                  & ~F.isnan(lat) & ~F.isnan(lon))
        r, c = grid.cell_of(lat, lon)
        keyed = df.withColumns({
            "_cell_row": F.when(inside, r),
            "_cell_col": F.when(inside, c),
        })
        joined = keyed.join(cells, (keyed["_cell_row"] == cells["cell_row"])
                            & (keyed["_cell_col"] == cells["cell_col"]), "left")
        scored = F.transform(
            F.col("candidates"),
            lambda p: F.struct(haversine_km(lat, lon, p["lat"], p["lon"], grid.radius_km).alias("d"),
                               p["place_id"].alias("place_id"), p["city"].alias("city"),
                               p["country"].alias("country")))
        best = F.array_min(F.filter(scored, lambda s: s["d"] <= F.lit(max_km)))
        out = joined.withColumn("_best", best)
        return (out.withColumns({
                    f"{prefix}place_id": F.col("_best.place_id"),
                    f"{prefix}distance_km": F.col("_best.d"),
                    f"{prefix}city": F.coalesce(F.col("_best.city"), F.lit(UNKNOWN)),
                    f"{prefix}country": F.coalesce(F.col("_best.country"), F.lit(UNKNOWN)),
                })
                .drop("_best", "candidates", "cell_row", "cell_col", "_cell_row", "_cell_col"))


def nearest_place(df: DataFrame, gazetteer: DataFrame, lat_col: str = "latitude",
                  lon_col: str = "longitude", max_km: float = DEFAULT_MAX_KM,
                  prefix: str = "geo_", broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Add ``<prefix>place_id``, ``<prefix>distance_km``, ``<prefix>city`` and
    ``<prefix>country`` for the nearest place within ``max_km`` (inclusive).

    Positions that are null or outside [-90, 90] x [-180, 180] get no place;
    city and country are then ``Unknown``. Every input row is kept.
    """
    return Locator(gazetteer, max_km, broadcast_limit).locate(df, lat_col, lon_col, prefix)
