"""Reference SQL (DuckDB) for the gazetteer and point-based place jobs."""

from __future__ import annotations

from recordflow.config import EARTH_RADIUS_KM
from recordflow.plans import sqltext as q

GAZETTEER_SQL = (
    f"WITH r AS (SELECT {q.fold('colonia_catalogo')} AS colonia, {q.fold('alcaldia_catalogo')} AS alcaldia, "
    "fecha_hecho, incident_id, latitud, longitud FROM incident_points WHERE colonia_catalogo IS NOT NULL "
    "AND alcaldia_catalogo IS NOT NULL AND latitud IS NOT NULL AND longitud IS NOT NULL), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY colonia, alcaldia ORDER BY fecha_hecho, incident_id, latitud, "
    "longitud) AS _k, count(*) OVER (PARTITION BY colonia, alcaldia) AS n_rows FROM r) "
    "SELECT row_number() OVER (ORDER BY fecha_hecho, incident_id, latitud, longitud, colonia, alcaldia) AS ordinal, "
    "colonia, alcaldia, latitud, longitud, n_rows FROM f WHERE _k = 1")

BUILD_GAZETTEER_SQL = GAZETTEER_SQL

PARSE_POSTAL_DIRECTORY_SQL = (
    "WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM postal_lines WHERE line_no >= 3 AND line <> '') "
    "SELECT line_no, " + ", ".join(
        f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(
            ["codigo_postal", "estado", "alcaldia", "ciudad", "tipo", "colonia", "clave"]))
    + " FROM s WHERE len(f) = 7")


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


REVERSE_GEOCODE_SQL = (
    f"WITH g AS ({GAZETTEER_SQL}), c AS (SELECT r.request_id, g.ordinal, g.colonia, g.alcaldia, "
    f"{_haversine('r.latitud', 'r.longitud', 'g.latitud', 'g.longitud')} AS d FROM lookup_requests r, g "
    "WHERE r.latitud IS NOT NULL AND r.longitud IS NOT NULL), "
    "b AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, ordinal) AS _k FROM c) "
    "SELECT request_id, d <= 2.0 AS found, CASE WHEN d <= 2.0 THEN colonia END AS colonia, "
    "CASE WHEN d <= 2.0 THEN alcaldia END AS alcaldia, CASE WHEN d <= 2.0 THEN ordinal END AS ordinal, "
    "d AS distance_km FROM b WHERE _k = 1")

TICKET_COORDINATE_CHECK_SQL = (
    f"WITH g AS ({GAZETTEER_SQL}), t AS (SELECT {q.fold('colonia')} AS colonia, {q.fold('alcaldia')} AS alcaldia, "
    "latitud AS tlat, longitud AS tlon FROM violations WHERE latitud IS NOT NULL AND longitud IS NOT NULL), "
    "j AS (SELECT t.colonia, t.alcaldia, CASE WHEN tlat = 0.0 AND tlon = 0.0 THEN 'zero' "
    "WHEN abs(tlat) > 90 OR abs(tlon) > 180 THEN 'invalid' "
    f"WHEN {_haversine('tlat', 'tlon', 'g.latitud', 'g.longitud')} > 2.0 THEN 'far' ELSE 'ok' END AS cls "
    "FROM t JOIN g ON t.colonia = g.colonia AND t.alcaldia = g.alcaldia) "
    "SELECT colonia, alcaldia, count(*) FILTER (WHERE cls = 'ok') AS n_ok, count(*) FILTER (WHERE cls = 'far') AS n_far, "
    "count(*) FILTER (WHERE cls = 'zero') AS n_zero, count(*) FILTER (WHERE cls = 'invalid') AS n_invalid "
    "FROM j GROUP BY 1, 2")

ATTACH_COORDINATES_SQL = (
    f"WITH g AS ({GAZETTEER_SQL}), c AS ({q.cleaned()}) "
    f"SELECT c.id_infraccion, c.fecha_infraccion, g.colonia, g.alcaldia, g.latitud, g.longitud, g.ordinal "
    f"FROM c JOIN g ON {q.fold('c.colonia')} = g.colonia AND {q.fold('c.alcaldia')} = g.alcaldia")

TICKET_HOTSPOTS_SQL = (
    f"WITH c AS ({q.current()}), r AS (SELECT date_trunc('month', {q.parsed_date('fecha_infraccion')})::DATE AS month, "
    "floor(latitud / 0.01)::BIGINT AS cell_lat, floor(longitud / 0.01)::BIGINT AS cell_lon FROM c "
    "WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0.0 AND longitud = 0.0) "
    "AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND NOT isnan(latitud) AND NOT isnan(longitud)) "
    "SELECT month, cell_lat, cell_lon, (cell_lat + 0.5) * 0.01 AS center_lat, (cell_lon + 0.5) * 0.01 AS center_lon, "
    "count(*) AS n FROM r WHERE month IS NOT NULL GROUP BY 1, 2, 3")

AREA_TICKETS_AND_INCIDENTS_SQL = (
    f"WITH c AS ({q.current()}), t AS (SELECT {q.fold('alcaldia')} AS alcaldia, {q.fold('colonia')} AS colonia, "
    f"date_trunc('month', {q.parsed_date('fecha_infraccion')})::DATE AS month, count(*) AS n_tickets FROM c GROUP BY 1, 2, 3), "
    f"i AS (SELECT {q.fold('alcaldia_catalogo')} AS alcaldia, {q.fold('colonia_catalogo')} AS colonia, "
    "date_trunc('month', fecha_hecho)::DATE AS month, count(DISTINCT incident_id) AS n_incidents, count(*) AS n_victims "
    "FROM incident_points GROUP BY 1, 2, 3) "
    "SELECT alcaldia, colonia, month, coalesce(n_tickets, 0) AS n_tickets, coalesce(n_incidents, 0) AS n_incidents, "
    "coalesce(n_victims, 0) AS n_victims FROM t FULL JOIN i USING (alcaldia, colonia, month) "
    "WHERE alcaldia IS NOT NULL AND colonia IS NOT NULL AND month IS NOT NULL")
