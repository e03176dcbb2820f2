"""DuckDB reference SQL defining the expected results of the change queries."""

from chargelake.register import sql

_HAS_POINT_ID = sql.has_id("id_pdc_itinerance")
_VALUE_COLUMNS = (
    "consolidated_commune, puissance_nominale, coordonneesxy, date_mise_en_service"
)

POINT_COLUMNS = f"id_pdc_itinerance, {_VALUE_COLUMNS}, last_modified, change_id"
CHANGED_STATES = f"SELECT {POINT_COLUMNS}, change_kind FROM station_changes"
_LISTED_STATES = f"""
SELECT id_pdc_itinerance, {_VALUE_COLUMNS}, last_modified, NULL::BIGINT AS change_id,
    'upsert' AS change_kind
FROM stations
"""


def latest_active_states_sql(states_sql: str) -> str:
    """Build a subquery for each point's latest state and state count, excluding deleted points."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY id_pdc_itinerance) AS listing_count
        FROM ({states_sql})
        WHERE {_HAS_POINT_ID}
        QUALIFY change_kind <> 'delete' AND 1 = row_number() OVER (
            PARTITION BY id_pdc_itinerance
            ORDER BY last_modified DESC NULLS LAST, change_id DESC NULLS LAST,
                consolidated_commune DESC NULLS LAST, puissance_nominale DESC NULLS LAST,
                coordonneesxy DESC NULLS LAST, date_mise_en_service DESC NULLS LAST
        )
    )"""


_BEFORE = latest_active_states_sql(_LISTED_STATES)
_AFTER = latest_active_states_sql(f"{_LISTED_STATES} UNION ALL {CHANGED_STATES}")

LATEST_LISTING_PER_POINT = f"""
SELECT id_pdc_itinerance, {_VALUE_COLUMNS}, last_modified, listing_count FROM {_BEFORE}
"""

UPSERT_STATION_CHANGES = f"SELECT {POINT_COLUMNS} FROM {_AFTER}"

EDITION_DIFF = f"""
SELECT id_pdc_itinerance,
    CASE WHEN o.change_kind IS NULL THEN 'added' WHEN n.change_kind IS NULL THEN 'removed'
        ELSE 'changed' END AS difference,
    o.consolidated_commune AS old_city, n.consolidated_commune AS new_city,
    o.puissance_nominale AS old_power, n.puissance_nominale AS new_power
FROM {_BEFORE} o FULL JOIN {_AFTER} n USING (id_pdc_itinerance)
WHERE difference <> 'changed' OR old_city IS DISTINCT FROM new_city
    OR old_power IS DISTINCT FROM new_power
"""

REFRESH_CITY_RANKING = f"""
SELECT consolidated_commune, count(*) FILTER (NOT is_after) AS points_before,
    count(*) FILTER (is_after) AS points_after,
    rank() OVER (ORDER BY points_before DESC)::INT AS rank_before,
    rank() OVER (ORDER BY points_after DESC)::INT AS rank_after
FROM (
    SELECT false AS is_after, consolidated_commune FROM {_BEFORE}
    UNION ALL
    SELECT true, consolidated_commune FROM {_AFTER}
)
WHERE consolidated_commune <> ''
GROUP BY consolidated_commune
"""

POINT_HISTORY = f"""
WITH moments AS (
    SELECT *, change_kind = 'delete' AS deleted FROM station_changes WHERE {_HAS_POINT_ID}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_pdc_itinerance, last_modified ORDER BY change_id DESC
    )
), turns AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY id_pdc_itinerance ORDER BY last_modified)
    QUALIFY deleted OR coalesce(lag(deleted) OVER w, true)
        OR nom_operateur IS DISTINCT FROM lag(nom_operateur) OVER w
        OR consolidated_commune IS DISTINCT FROM lag(consolidated_commune) OVER w
        OR puissance_nominale IS DISTINCT FROM lag(puissance_nominale) OVER w
)
SELECT id_pdc_itinerance, (count(*) FILTER (NOT deleted) OVER w)::INT AS version_no,
    nom_operateur, consolidated_commune, puissance_nominale,
    last_modified AS valid_from, lead(last_modified) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY id_pdc_itinerance ORDER BY last_modified)
QUALIFY NOT deleted
"""

LATE_CHANGES_BY_PUBLISHER = f"""
WITH changes AS (
    SELECT change_id, publisher_id, id_pdc_itinerance, last_modified, received_at,
        count(*) AS deliveries,
        floor((epoch_us(received_at) - epoch_us(last_modified)) / 1e6)::BIGINT AS delay
    FROM station_changes GROUP BY ALL
)
SELECT publisher_id, sum(deliveries)::BIGINT AS delivery_count, count(*) AS change_count,
    count(*) FILTER (delay > 86400) AS late_count, max(delay) AS max_delay_seconds,
    count(*) FILTER ({_HAS_POINT_ID} AND EXISTS (
        FROM changes other
        WHERE other.id_pdc_itinerance = c.id_pdc_itinerance
            AND other.received_at < c.received_at AND other.last_modified > c.last_modified
    )) AS overtaken_count
FROM changes c
GROUP BY publisher_id
"""
