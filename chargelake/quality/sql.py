"""DuckDB reference queries that define the expected results of the data quality checks."""

from chargelake.register import sql
from chargelake.register.schemas import (
    CITY,
    NATIONAL,
    NATIONAL_SCHEMA,
    PARIS,
    PARIS_SCHEMA,
)

_NATIONAL_TYPES = {
    column.name: column.dataType.simpleString() for column in NATIONAL_SCHEMA
}
_PARIS_TYPES = {column.name: column.dataType.simpleString() for column in PARIS_SCHEMA}
_COLUMNS = [
    (table, name, position, data_type)
    for table, types in {NATIONAL: _NATIONAL_TYPES, PARIS: _PARIS_TYPES}.items()
    for position, (name, data_type) in enumerate(types.items(), start=1)
]
_DATE_TEXT = "date_mise_en_service"
_STRICT_DATE = sql.parse_date(_DATE_TEXT, r"^(\d{4})-(\d\d)-(\d\d)$")

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{name}' AS column_name, {position} AS column_no,
        '{data_type}' AS data_type, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count,
        {f"max(length({name}))" if data_type == "string" else "NULL"}::INT AS max_length
    FROM {table}"""
    for table, name, position, data_type in _COLUMNS
)

AUDIT_BAD_DATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({sql.is_placeholder(f"{name}::VARCHAR")}) AS bad_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(*) - count({name}) AS null_count
    FROM {table}"""
    for table, name, _, _ in _COLUMNS
    if "date" in name or "time" in name
)

PARTITION_DATE_OUTCOMES = f"""
SELECT *, CASE WHEN {_DATE_TEXT} IS NULL THEN 'run_date' WHEN strict_date IS NOT NULL THEN 'strict'
    WHEN partition_date IS NOT NULL THEN 'lenient' ELSE 'unparsed' END AS outcome
FROM (
    SELECT *, {_STRICT_DATE} AS strict_date, {sql.partition_date(_DATE_TEXT)} AS partition_date
    FROM (SELECT {_DATE_TEXT}, count(*) AS row_count FROM stations GROUP BY ALL)
)
"""

_MERGE_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{name}' AS column_name, '{data_type}' AS kind, count({name}) AS n
    FROM {table} WHERE {sql.MERGE_KEEP_CONDITION if table == NATIONAL else "true"}"""
    for table, name, _, data_type in _COLUMNS
)

MERGE_COLUMN_REPORT = f"""
SELECT column_name, max(kind) FILTER (source = 'stations') AS national_type,
    max(kind) FILTER (source = 'paris_stations') AS paris_type,
    CASE WHEN count(*) = 1 THEN 'dropped' WHEN min(kind) = max(kind) THEN 'kept'
        ELSE 'converted' END AS fate,
    CASE WHEN count(*) = 1 THEN max(n) ELSE 0 END AS values_dropped
FROM ({_MERGE_NON_NULL_COUNTS} UNION ALL SELECT 'paris_stations', '{CITY}', 'string', 0)
GROUP BY column_name
"""

CAST_LOSS_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{_PARIS_TYPES[name]}' AS target_type,
        coalesce(sum(n), 0)::BIGINT AS value_count,
        coalesce(sum(n) FILTER (lost), 0)::BIGINT AS lost_count,
        first({name} ORDER BY n DESC, {name}) FILTER (lost) AS top_lost_value
    FROM (
        SELECT {name}, ({cast_expr}) IS NULL AS lost, count(*) AS n
        FROM stations WHERE {sql.MERGE_KEEP_CONDITION} AND {name} IS NOT NULL GROUP BY ALL
    )""" for name, cast_expr in sql.COLUMN_CASTS.items()
)

PARIS_OVERLAP_RECONCILIATION = f"""
WITH national AS (
    SELECT id_pdc_itinerance, count(*) FILTER (code_insee_commune = '75056') AS dropped,
        count(*) FILTER ({sql.MERGE_KEEP_CONDITION}) AS kept
    FROM stations GROUP BY ALL
), city AS (
    SELECT id_pdc_itinerance, count(*) AS listed FROM paris_stations GROUP BY ALL
)
SELECT id_pdc_itinerance, coalesce(dropped, 0) AS dropped_rows, coalesce(kept, 0) AS kept_rows,
    coalesce(listed, 0) AS paris_rows,
    CASE WHEN listed > 0
        THEN CASE WHEN kept > 0 THEN 'doubled' WHEN dropped > 0 THEN 'replaced' ELSE 'city_only' END
        ELSE CASE WHEN kept > 0 THEN 'national_only' ELSE 'lost' END END AS status
FROM national FULL JOIN city USING (id_pdc_itinerance)
WHERE {sql.has_id("id_pdc_itinerance")} AND (listed > 0 OR dropped > 0)
"""

VALIDATE_AND_QUARANTINE = f"""
SELECT source_table, id_pdc_itinerance, consolidated_commune, {_DATE_TEXT}, coordonneesxy,
    concat_ws(',',
        CASE WHEN consolidated_commune IS NULL THEN 'no_city' END,
        CASE WHEN {_DATE_TEXT} IS NOT NULL AND NOT {sql.IN_SERVICE} THEN 'bad_date' END,
        CASE WHEN NOT {sql.IN_COUNTRY} THEN 'bad_position' END) AS faults
FROM {sql.LISTINGS}
WHERE faults <> ''
"""

PUBLISHER_QUALITY_SCORECARD = f"""
WITH different AS (
    SELECT publisher_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stations) GROUP BY 1
)
SELECT publisher_id, count(*) AS row_count, count(*) - max(distinct_rows) AS repeated_rows,
    count(*) FILTER (date_text IS NULL) AS undated_rows,
    count(*) FILTER (date_text IS NOT NULL AND {sql.parse_leading_date("date_text")} IS NULL)
        AS unparsed_rows,
    count(*) FILTER (coalesce(consolidated_commune, '') = '') AS no_city_rows,
    count(*) FILTER (NOT {sql.IN_COUNTRY}) AS unlocated_rows
FROM (SELECT *, {sql.clean_date(_DATE_TEXT)} AS date_text FROM {sql.with_coordinates("stations")})
JOIN different USING (publisher_id)
GROUP BY publisher_id
"""

CHECK_COMMUNE_CODES = f"""
WITH pairs AS (
    SELECT code_insee_commune, consolidated_commune, count(*) AS row_count,
        CASE WHEN regexp_full_match(trim(code_insee_commune), '[0-9]{{4}}')
            THEN '0' || trim(code_insee_commune)
            ELSE nullif(trim(code_insee_commune), '') END AS fixed_code
    FROM stations GROUP BY code_insee_commune, consolidated_commune
)
SELECT pairs.*, nom_commune AS official_name,
    CASE WHEN fixed_code IS NULL THEN 'no_code' WHEN nom_commune IS NULL THEN 'unknown_code'
        WHEN coalesce(consolidated_commune, '') = '' THEN 'no_name'
        WHEN consolidated_commune = nom_commune THEN 'exact'
        WHEN {sql.normalize_name("consolidated_commune")} = {sql.normalize_name("nom_commune")} THEN 'variant'
        ELSE 'mismatch' END AS status
FROM pairs LEFT JOIN communes ON communes.code_insee_commune = fixed_code
"""

DECLARED_VS_LISTED_POINTS = f"""
SELECT id_station_itinerance,
    count(DISTINCT id_pdc_itinerance) FILTER ({sql.has_id("id_pdc_itinerance")}) AS listed_points,
    min({sql.COLUMN_CASTS["nbre_pdc"]}) AS declared_min,
    max({sql.COLUMN_CASTS["nbre_pdc"]}) AS declared_max
FROM stations
WHERE {sql.has_id("id_station_itinerance")}
GROUP BY id_station_itinerance
HAVING declared_min IS NULL OR declared_min <> listed_points OR declared_max <> listed_points
"""

CONFLICTING_LISTINGS = " UNION ALL ".join(
    f"""SELECT id_pdc_itinerance, '{name}' AS column_name, count(DISTINCT prepared) AS value_count,
        min(prepared) AS least_value, max(prepared) AS greatest_value
    FROM (SELECT id_pdc_itinerance, nullif(lower(trim({name}, ' ')), '') AS prepared FROM stations)
    WHERE {sql.has_id("id_pdc_itinerance")}
    GROUP BY id_pdc_itinerance HAVING value_count > 1"""
    for name in ("id_station_itinerance", "nom_operateur", "code_insee_commune", CITY)
)

REPAIR_NOMINAL_POWER = r"""
SELECT puissance_nominale, row_count,
    CASE WHEN is_plain THEN plain WHEN is_repaired THEN repaired END AS kw,
    CASE WHEN coalesce(written, '') = '' THEN 'missing' WHEN is_plain THEN 'plain'
        WHEN is_repaired AND is_watts THEN 'watts' WHEN is_repaired THEN 'rewritten'
        ELSE 'unusable' END AS reading
FROM (
    SELECT *, lower(trim(puissance_nominale)) AS written, TRY_CAST(written AS DOUBLE) AS plain,
        CASE WHEN regexp_full_match(written, '\d+([.,]\d+)? *(k?w)?')
            THEN replace(rtrim(written, 'kw '), ',', '.')::DOUBLE END AS number,
        written NOT LIKE '%kw' AND (written LIKE '%w' OR number > 1000) AS is_watts,
        IF(is_watts, number / 1000, number) AS repaired,
        plain > 0 AND plain <= 1000 AS is_plain, repaired > 0 AND repaired <= 1000 AS is_repaired
    FROM (SELECT puissance_nominale, count(*) AS row_count FROM stations GROUP BY 1)
)
"""
