"""Gazetteer construction and geocoding against it.

* ``build_gazetteer``  -- one point per folded (neighbourhood, borough) pair, from the
                          first geotagged record that names it.
* ``reverse_geocode``  -- nearest gazetteer point of each coordinate pair, exact.
* ``forward_geocode``  -- free-text borough and neighbourhood to gazetteer entries.
* ``resolve_location`` -- reverse when no name is given, forward otherwise.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import EARTH_RADIUS_KM
from recordflow.functions.geo import haversine_km
from recordflow.functions.text import fold_name
from recordflow.operators.matching import match_index, nearest_entry
from recordflow.runtime import materialise


def build_gazetteer(incidents: DataFrame) -> DataFrame:
    """``(ordinal, colonia, alcaldia, latitud, longitud, n_rows)`` from geotagged incidents.

    Rows with all four fields are folded and ordered by time, id, point and names; each
    key takes the point of its first row, and keys are numbered by that first row.  The
    numbering window runs over one row per place, not over the incidents.
    """
    rows = (incidents.where(F.col("colonia_catalogo").isNotNull() & F.col("alcaldia_catalogo").isNotNull()
                            & F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
                     .select(fold_name("colonia_catalogo").alias("colonia"),
                             fold_name("alcaldia_catalogo").alias("alcaldia"),
                             "fecha_hecho", "incident_id", "latitud", "longitud"))
    keys = rows.groupBy("colonia", "alcaldia").agg(
        F.min(F.struct("fecha_hecho", "incident_id", "latitud", "longitud")).alias("first"),
        F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy("first", "colonia", "alcaldia")
    return keys.select(F.row_number().over(order).cast("bigint").alias("ordinal"), "colonia", "alcaldia",
                       F.col("first.latitud").alias("latitud"), F.col("first.longitud").alias("longitud"),
                       "n_rows")


@dataclass(frozen=True)
class PlaceIndex:
    """A gazetteer with its names ready to be matched: all boroughs, and the neighbourhoods of each."""

    gazetteer: DataFrame
    boroughs: DataFrame
    neighbourhoods: DataFrame


def index_places(gazetteer: DataFrame) -> PlaceIndex:
    """Write the tables that geocoding searches, so that many batches of requests can share them."""
    gazetteer = materialise(gazetteer)
    boroughs = gazetteer.groupBy(F.col("alcaldia").alias("name")).agg(F.min("ordinal").alias("rank"))
    names = gazetteer.select(F.col("colonia").alias("name"), F.col("alcaldia").alias("borough"), F.col("ordinal").alias("rank"))
    return PlaceIndex(gazetteer, match_index(boroughs), match_index(names, ["borough"]))


def _indexed(gazetteer: DataFrame | PlaceIndex) -> PlaceIndex:
    return gazetteer if isinstance(gazetteer, PlaceIndex) else index_places(gazetteer)


# Grid cell sizes in degrees, each a part of the full circle; the last puts the whole globe in a 3x3 block.
GRID_DEGREES = (0.02, 0.5, 12.0, 360.0)


def _cell(degrees: Column, size: float) -> Column:
    """Grid cell of an angle, taken round the circle first: 359 and -1 share a cell, and so do misplaced decimals."""
    turned = degrees - F.floor((degrees + 180.0) / 360.0) * 360.0
    return F.floor(turned / size)


def _column(cell: Column, size: float) -> Column:
    """Cells of longitude close up to a ring, so that both sides of the 180th meridian are neighbours."""
    return F.pmod(cell, F.lit(round(360 / size)))


def _covered_km(lat: Column, size_deg: float) -> Column:
    """Lower bound of the distance from a point to anything outside its 3x3 cell block.

    Outside the block the latitude or the longitude differs by at least one cell; the
    longitude bound shrinks towards the poles, hence the cosine of the farthest latitude.
    """
    far_lat = F.least(F.abs(lat) + F.lit(size_deg), F.lit(90.0))
    s = math.sin(math.radians(size_deg) / 2)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.greatest(F.cos(F.radians(far_lat)), F.lit(0.0)) * F.lit(s))


def nearest_points(points: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(request_id, ordinal, distance_km)``: the nearest gazetteer point, ties to the
    smallest ordinal, for every ``(request_id, latitud, longitud)`` with coordinates.

    In each grid a request looks up the one list of points that its 3x3 block of cells holds.
    So it stays one row, however many points are near.  A request whose best distance is below
    the radius that the block covers is settled there; the others take the next coarser grid.
    So only requests on another continent meet in the few cells of the last one, whose block is
    the whole globe.
    """
    pend = points.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()) \
                 .select("request_id", F.col("latitud").alias("rlat"), F.col("longitud").alias("rlon"))
    gaz = gazetteer.select("ordinal", F.col("latitud").alias("glat"), F.col("longitud").alias("glon"))
    settled = []
    for size in GRID_DEGREES:
        close = F.col("b.d") < _covered_km(F.col("rlat"), size) if size < GRID_DEGREES[-1] else F.lit(True)
        found = materialise(_best_in_block(pend, gaz, size).select("request_id", "rlat", "rlon", F.when(close, F.col("b")).alias("best")))
        settled.append(found.where("best is not null").select("request_id", F.col("best.ordinal").alias("ordinal"), F.col("best.d").alias("distance_km")))
        pend = found.where("best is null").drop("best")
        if pend.isEmpty():
            break
    return functools.reduce(DataFrame.union, settled)


def _blocks(gaz: DataFrame, size: float) -> DataFrame:
    """For each cell ``ci``, ``cj`` with points in its 3x3 block, all of them as ``places``."""
    offs = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    return (gaz.select("*", F.explode(F.transform(offs, lambda o: _cell(F.col("glat"), size) + o)).alias("ci"))
               .select("*", F.explode(F.array_distinct(F.transform(
                   offs, lambda o: _column(_cell(F.col("glon"), size) + o, size)))).alias("cj"))
               .groupBy("ci", "cj").agg(F.collect_list(F.struct("ordinal", "glat", "glon")).alias("places")))


def _best_in_block(requests: DataFrame, gaz: DataFrame, size: float) -> DataFrame:
    """The requests with the nearest point ``b`` (``d``, ``ordinal``) of their 3x3 block of cells, NULL where it has none."""
    cells = requests.withColumn("ci", _cell(F.col("rlat"), size)).withColumn("cj", _column(_cell(F.col("rlon"), size), size))
    near = F.transform("places", lambda p: F.struct(haversine_km("rlat", "rlon", p["glat"], p["glon"]).alias("d"), p["ordinal"].alias("ordinal")))
    return cells.join(materialise(_blocks(gaz, size)), ["ci", "cj"], "left").withColumn("b", F.array_min(near))


def reverse_geocode(points: DataFrame, gazetteer: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """``(request_id, found, colonia, alcaldia, ordinal, distance_km)`` per request with coordinates."""
    near = nearest_points(points, gazetteer)
    names = gazetteer.select("ordinal", "colonia", "alcaldia")
    found = F.col("distance_km") <= radius_km
    return (near.join(names, "ordinal", "left")
                .select("request_id", found.alias("found"),
                        F.when(found, F.col("colonia")).alias("colonia"),
                        F.when(found, F.col("alcaldia")).alias("alcaldia"),
                        F.when(found, F.col("ordinal")).alias("ordinal"), "distance_km"))


def forward_geocode(requests: DataFrame, gazetteer: DataFrame | PlaceIndex, max_colonia_distance: int = 3) -> DataFrame:
    """``(request_id, found, alcaldia, colonia, latitud, longitud, colonia_distance)`` for
    requests naming both a borough and a neighbourhood.

    The borough is matched among gazetteer boroughs; the neighbourhood among that
    borough's entries.  Both matches are exact nearest-edit-distance searches.
    """
    places = _indexed(gazetteer)
    both = (requests.where(F.col("alcaldia").isNotNull() & F.col("colonia").isNotNull())
                    .select("request_id", fold_name("alcaldia").alias("fa"), fold_name("colonia").alias("fc")))
    b = nearest_entry(both.select(F.col("fa").alias("value")), places.boroughs) \
        .select(F.col("value").alias("fa"), F.col("match").alias("borough"))
    with_b = both.join(b, "fa", "left")
    c = nearest_entry(with_b.where(F.col("borough").isNotNull())
                            .select(F.col("fc").alias("value"), "borough"), places.neighbourhoods, group=["borough"])
    c = c.select(F.col("value").alias("fc"), "borough", F.col("match").alias("cmatch"),
                 F.col("distance").alias("colonia_distance"))
    point = places.gazetteer.select(F.col("colonia").alias("cmatch"), F.col("alcaldia").alias("borough"),
                             F.col("latitud").alias("glat"), F.col("longitud").alias("glon"))
    joined = with_b.join(c, ["fc", "borough"], "left").join(point, ["cmatch", "borough"], "left")
    found = F.coalesce(F.col("colonia_distance") <= max_colonia_distance, F.lit(False))
    return joined.select("request_id", found.alias("found"),
                         F.when(found, F.col("borough")).alias("alcaldia"),
                         F.when(found, F.col("cmatch")).alias("colonia"),
                         F.when(found, F.col("glat")).alias("latitud"),
                         F.when(found, F.col("glon")).alias("longitud"),
                         F.col("colonia_distance").cast("int"))


def resolve_location(requests: DataFrame, gazetteer: DataFrame | PlaceIndex, radius_km: float = 2.0,
                     max_colonia_distance: int = 3) -> DataFrame:
    """``(request_id, status, alcaldia, colonia, latitud, longitud)`` for every request."""
    places = _indexed(gazetteer)
    a, c = F.col("alcaldia"), F.col("colonia")
    by_point = requests.where(a.isNull() & c.isNull())
    by_name = requests.where(a.isNotNull() & c.isNotNull())
    one_name = requests.where(a.isNull() != c.isNull())
    rev = reverse_geocode(by_point.select("request_id", "latitud", "longitud"), places.gazetteer, radius_km)
    p = (by_point.select("request_id", "latitud", "longitud").join(rev.drop("ordinal"), "request_id", "left")
                 .select("request_id",
                         F.when(F.coalesce(F.col("found"), F.lit(False)), F.lit("found_by_point"))
                          .otherwise(F.lit("coordinates_not_found")).alias("status"),
                         "alcaldia", "colonia",
                         F.when(F.col("found"), F.col("latitud")).alias("latitud"),
                         F.when(F.col("found"), F.col("longitud")).alias("longitud")))
    fwd = forward_geocode(by_name.select("request_id", "alcaldia", "colonia"), places, max_colonia_distance)
    n = fwd.select("request_id",
                   F.when(F.col("found"), F.lit("found_by_name")).otherwise(F.lit("address_not_found")).alias("status"),
                   "alcaldia", "colonia", "latitud", "longitud")
    o = one_name.select("request_id", F.lit("address_not_found").alias("status"),
                        F.lit(None).cast("string").alias("alcaldia"), F.lit(None).cast("string").alias("colonia"),
                        F.lit(None).cast("double").alias("latitud"), F.lit(None).cast("double").alias("longitud"))
    return p.unionByName(n).unionByName(o)
