"""DuckDB reference queries that define the expected output of each pipeline step."""

from chargelake.register import sql


def silver_table_sql(run_date: str = sql.RUN_DATE) -> str:
    """Return SQL for the expected contents of the silver table after a run on ``run_date``."""
    national = sql.with_partition_columns(sql.NORMALIZED_NATIONAL, run_date)
    paris = sql.with_partition_columns(sql.NORMALIZED_PARIS, run_date)
    merged = sql.with_coordinates(
        sql.merge_registers(national, paris, ", partition_date, year, month, day")
    )
    return f"(SELECT * EXCLUDE (source_table, year, month, day), year, month, day FROM {merged})"


_LANDED_NATIONAL = sql.with_partition_columns(f"""(
    SELECT * REPLACE ({sql.clean_date("date_mise_en_service")} AS date_mise_en_service)
    FROM {sql.nullify_empty_strings("stations")}
)""")
_DAY_FIRST_DATE = sql.parse_date(
    "date_mise_en_service", r"^(\d\d)/(\d\d)/(\d{4})$", (3, 2, 1)
)

LANDED_DAYS = f"""(
    SELECT 'stations' AS source_table, partition_date, year, month, day FROM {_LANDED_NATIONAL}
    UNION ALL
    SELECT 'paris_stations', partition_date, year, month, day FROM {sql.with_partition_columns(sql.NORMALIZED_PARIS)}
)"""

CLEAN_DATE_COLUMNS = f"SELECT * FROM {sql.CLEANED_NATIONAL}"

PARTITION_PREVIEW = f"""
SELECT source_table,
    row_number() OVER (PARTITION BY source_table ORDER BY partition_date DESC NULLS LAST)::INT
        AS place,
    partition_date, year, month, day
FROM (SELECT DISTINCT * FROM {LANDED_DAYS})
QUALIFY place <= 10
"""

MERGE_SOURCES = f"SELECT * EXCLUDE (source_table) FROM {sql.merge_registers('stations', 'paris_stations')}"

_NOT_IN_PARIS_REGISTER = f"""CASE WHEN {sql.has_id("id_pdc_itinerance")}
    THEN NOT EXISTS (FROM paris_stations p WHERE p.id_pdc_itinerance = stations.id_pdc_itinerance)
    ELSE {sql.MERGE_KEEP_CONDITION} END"""

MERGE_BY_POINT = f"""
SELECT * EXCLUDE (source_table)
FROM {sql.merge_registers("stations", "paris_stations", stays=_NOT_IN_PARIS_REGISTER)}
"""

SPLIT_COORDINATES = f"""
SELECT id_pdc_itinerance, coordonneesxy, lon, lat FROM {sql.with_coordinates("stations")}
"""

RERUN_NEXT_DAY = f"""
SELECT partition_date, count(*) FILTER (run = 1) AS rows_first,
    count(*) FILTER (run = 2) AS rows_second
FROM (
    SELECT 1 AS run, partition_date FROM {silver_table_sql()}
    UNION ALL
    SELECT 2, partition_date FROM {silver_table_sql("DATE '2025-06-18'")}
)
GROUP BY partition_date
"""

READ_LANDED_DATE_RANGE = f"""
SELECT id_pdc_itinerance, code_insee_commune, consolidated_commune, partition_date, year, month, day
FROM {_LANDED_NATIONAL}
WHERE partition_date BETWEEN DATE '2024-11-15' AND DATE '2025-02-14'
"""

REPAIR_UNPARSED_PARTITION = f"""
WITH landed AS {_LANDED_NATIONAL}
SELECT partition_date, count(*) FILTER (NOT repaired) AS rows_before,
    count(*) FILTER (repaired) AS rows_after
FROM (
    SELECT false AS repaired, partition_date FROM landed
    UNION ALL
    SELECT true, coalesce(partition_date, {_DAY_FIRST_DATE}) FROM landed
)
GROUP BY partition_date
"""

COMPACT_TO_MONTHS = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT partition_date)::INT AS day_count
FROM {_LANDED_NATIONAL}
GROUP BY year, month
"""
