"""DuckDB reference SQL defining the expected contents of the exports when read back."""

from chargelake.register import sql

_STATION_NAMES = f"""(
    SELECT id_station_itinerance,
        first(nom_station ORDER BY nom_station IS NULL, count DESC, nom_station) AS nom_station
    FROM (
        SELECT id_station_itinerance, nom_station, count(*) AS count
        FROM {sql.LISTINGS} WHERE {sql.has_id("id_station_itinerance")} GROUP BY ALL
    )
    GROUP BY ALL
)"""

PUBLISH_STAR_SCHEMA = f"""
WITH facts AS (
    SELECT id_pdc_itinerance, kw, id_station_itinerance AS station,
        nullif(lower(trim(nom_operateur, ' ')), '') AS operator,
        if(source_table = 'paris_stations', '75056', code_insee_commune) AS code
    FROM {sql.LISTINGS}
),
station AS (
    SELECT row_number() OVER (ORDER BY id_station_itinerance) AS key, * FROM {_STATION_NAMES}
),
operators AS (
    SELECT row_number() OVER (ORDER BY operator) AS key, operator
    FROM (SELECT DISTINCT operator FROM facts WHERE operator IS NOT NULL)
),
commune AS (SELECT row_number() OVER (ORDER BY code_insee_commune) AS key, * FROM communes)
SELECT id_pdc_itinerance, kw AS power_kw,
    coalesce(station.key, 0) AS station_key, id_station_itinerance, nom_station,
    coalesce(operators.key, 0) AS operator_key, operator,
    coalesce(commune.key, 0) AS commune_key, code_insee_commune, nom_commune, code_departement,
    nom_region
FROM facts
LEFT JOIN station ON facts.station = id_station_itinerance
LEFT JOIN operators USING (operator)
LEFT JOIN commune ON code = code_insee_commune
"""

EXPORT_STATION_MAP = f"""
SELECT id_station_itinerance, place[1] AS lon, place[2] AS lat, nom_station,
    coalesce(list_sort(point_ids), []) AS point_ids, max_power_kw
FROM (
    SELECT id_station_itinerance, min([lon, lat]) FILTER ({sql.IN_COUNTRY}) AS place,
        list(DISTINCT id_pdc_itinerance) FILTER ({sql.has_id("id_pdc_itinerance")}) AS point_ids,
        max(kw) AS max_power_kw
    FROM {sql.LISTINGS} GROUP BY ALL
)
JOIN {_STATION_NAMES} USING (id_station_itinerance)
WHERE place IS NOT NULL
"""
