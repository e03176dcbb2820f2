"""DuckDB reference queries for the expected final output of the streaming jobs."""

from chargelake.changes.sql import (
    CHANGED_STATES,
    POINT_COLUMNS,
    latest_active_states_sql,
)
from chargelake.register import sql
from chargelake.reports.sql import CITY_RANKING

STREAM_LAND_CHANGES = f"""
SELECT * EXCLUDE (received_at),
    {sql.partition_date("date_mise_en_service", "received_at::DATE")} AS partition_date
FROM (
    SELECT DISTINCT change_id, id_pdc_itinerance, change_kind, received_at,
        {sql.clean_date("consolidated_commune")} AS consolidated_commune,
        {sql.clean_date("date_mise_en_service")} AS date_mise_en_service
    FROM station_changes
)
"""

STREAM_SILVER_MERGE = f"""
SELECT source_table, id_pdc_itinerance, code_insee_commune, consolidated_commune,
    puissance_nominale, lon, lat
FROM {sql.LISTINGS}
"""

STREAM_CITY_RANKING = f"""
SELECT *, rank() OVER (ORDER BY count DESC)::INT AS city_rank FROM ({CITY_RANKING})
"""

STREAM_CURRENT_POINTS = (
    f"SELECT {POINT_COLUMNS} FROM {latest_active_states_sql(CHANGED_STATES)}"
)

STREAM_HOURLY_DATE_AUDIT = f"""
SELECT date_trunc('hour', last_modified) AS hour_start,
    count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
    count(*) FILTER (audited AND {sql.is_placeholder("date_mise_en_service")}) AS bad_dates,
    count(*) FILTER (audited AND coalesce(date_mise_en_service, '') = '') AS missing_dates
FROM (
    SELECT DISTINCT *, received_at > last_modified + INTERVAL 24 HOUR AS late,
        NOT late AND change_kind <> 'delete' AS audited
    FROM station_changes
)
GROUP BY 1
"""
