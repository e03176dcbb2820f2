"""Brute-force DuckDB reference SQL defining the expected results of the geospatial queries."""

from chargelake.register import sql

_DISTANCE_TO_CENTRE = sql.distance_km("centre_lon", "centre_lat", "lon", "lat")

REPAIR_SWAPPED_COORDINATES = f"""
SELECT id_pdc_itinerance, coordonneesxy, status,
    CASE status WHEN 'ok' THEN x WHEN 'swapped' THEN y END AS lon,
    CASE status WHEN 'ok' THEN y WHEN 'swapped' THEN x END AS lat
FROM (
    SELECT id_pdc_itinerance, coordonneesxy, lon AS x, lat AS y,
        CASE WHEN NOT coalesce(isfinite(lon) AND isfinite(lat), false) THEN 'missing'
            WHEN {sql.IN_COUNTRY} THEN 'ok'
            WHEN lat BETWEEN -5 AND 10 AND lon BETWEEN 41 AND 52 THEN 'swapped'
            ELSE 'outside' END AS status
    FROM {sql.LISTINGS}
)
"""

DENSITY_GRID = f"""
SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x,
    floor(lat * cells_per_degree)::INT AS cell_y, count(*) AS row_count,
    count(DISTINCT nullif(id_station_itinerance, 'Non concerné')) AS station_count
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM {sql.LISTINGS} WHERE {sql.IN_COUNTRY})
GROUP BY ALL
"""

FILL_MISSING_CITY = f"""
WITH cityless AS (
    SELECT * FROM {sql.with_coordinates("stations")} WHERE coalesce(consolidated_commune, '') = ''
), nearest AS (
    SELECT lon, lat, code_insee_commune AS near_code, nom_commune AS near_name, {_DISTANCE_TO_CENTRE} AS km
    FROM (SELECT DISTINCT lon, lat FROM cityless WHERE {sql.IN_COUNTRY})
    JOIN communes ON {_DISTANCE_TO_CENTRE} <= 10
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY km, code_insee_commune) = 1
)
SELECT id_pdc_itinerance,
    CASE WHEN nom_commune IS NOT NULL THEN 'code' WHEN km IS NOT NULL THEN 'position'
        ELSE 'none' END AS found_by,
    coalesce(communes.code_insee_commune, near_code) AS filled_code,
    coalesce(nom_commune, near_name) AS filled_city,
    CASE WHEN nom_commune IS NULL THEN km END AS distance_km
FROM cityless
LEFT JOIN communes ON communes.code_insee_commune = cityless.code_insee_commune
LEFT JOIN nearest USING (lon, lat)
"""

MISPLACED_LISTINGS = f"""
SELECT id_pdc_itinerance, publisher_id, code_insee_commune, nom_commune, lon, lat,
    {_DISTANCE_TO_CENTRE} AS distance_km
FROM (SELECT * FROM {sql.with_coordinates("stations")} WHERE {sql.IN_COUNTRY})
JOIN communes USING (code_insee_commune)
WHERE distance_km > 25
"""

NEAREST_FAST_STATION = f"""
WITH fast AS MATERIALIZED (
    SELECT id_station_itinerance AS id, lon, lat FROM {sql.LISTINGS}
    WHERE {sql.IN_COUNTRY} AND kw >= 50
), pairs AS (
    SELECT code_insee_commune, centre_lon + centre_lat IS NOT NULL AS has_centre, id,
        {_DISTANCE_TO_CENTRE} AS km
    FROM communes LEFT JOIN fast ON centre_lon + centre_lat IS NOT NULL
)
SELECT code_insee_commune,
    min({{'km': km, 'unnamed': id IS NULL, 'id': id}}).id AS id_station_itinerance,
    min(km) AS distance_km,
    CASE WHEN has_centre THEN count(*) FILTER (km <= 10) END AS fast_rows_10km
FROM pairs
GROUP BY code_insee_commune, has_centre
"""

LINK_RENAMED_STATIONS = f"""
WITH RECURSIVE listed AS (
    SELECT id_station_itinerance AS id, id_pdc_itinerance AS point, last_modified
    FROM stations WHERE {sql.has_id("id_station_itinerance")}
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM listed a JOIN listed b USING (point) WHERE {sql.has_id("point")}
), reached(origin, id) AS (
    SELECT DISTINCT id, id FROM listed
    UNION
    SELECT origin, target FROM reached JOIN links ON source = id
)
SELECT origin AS id_station_itinerance, min(id) AS group_id, count(DISTINCT id) AS group_size,
    first(id ORDER BY last_modified DESC NULLS LAST, id) AS current_id
FROM reached JOIN listed USING (id)
GROUP BY origin
"""
