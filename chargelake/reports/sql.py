"""Reference DuckDB SQL queries that define the expected output of each report."""

from chargelake.register import sql

_LISTINGS_PER_COMMUNE = f"""(
    SELECT if(source_table = 'paris_stations', '75056', code_insee_commune) AS code_insee_commune,
        count(*) AS count
    FROM {sql.LISTINGS} GROUP BY 1
)"""

CITY_RANKING = (
    f"SELECT consolidated_commune, count(*) AS count FROM {sql.LISTINGS} GROUP BY 1"
)

TOP_TEN_CITIES = f"""
SELECT row_number() OVER (ORDER BY count DESC, consolidated_commune NULLS LAST)::INT AS place, *,
    count / sum(count) OVER () AS share
FROM ({CITY_RANKING})
QUALIFY place <= 10
"""

CITY_RANKING_NORMALIZED = f"""
SELECT *, rank() OVER (ORDER BY count DESC)::INT AS city_rank
FROM (
    SELECT nullif({sql.normalize_name("consolidated_commune")}, '') AS city_key,
        first(consolidated_commune ORDER BY count DESC, consolidated_commune)
            FILTER (consolidated_commune IS NOT NULL) AS city,
        count(consolidated_commune) AS spelling_count, sum(count)::BIGINT AS count
    FROM ({CITY_RANKING}) GROUP BY 1
)
"""

CITY_RANKING_DISTINCT = f"""
SELECT consolidated_commune, count(*) AS row_count,
    count(DISTINCT nullif(id_pdc_itinerance, 'Non concerné')) AS point_count,
    count(DISTINCT nullif(id_station_itinerance, 'Non concerné')) AS station_count,
    rank() OVER (ORDER BY row_count DESC)::INT AS rank_by_rows,
    rank() OVER (ORDER BY point_count DESC)::INT AS rank_by_points
FROM {sql.LISTINGS}
GROUP BY consolidated_commune
"""

TOP_COMMUNES_PER_DEPARTMENT = f"""
SELECT code_insee_commune, code_departement, nom_commune, count,
    rank() OVER (PARTITION BY code_departement ORDER BY count DESC)::INT AS department_rank,
    count / sum(count) OVER (PARTITION BY code_departement) AS department_share
FROM communes JOIN {_LISTINGS_PER_COMMUNE} USING (code_insee_commune)
QUALIFY department_rank <= 3
"""

TERRITORY_COVERAGE = f"""
SELECT CASE WHEN nom_region IS NULL THEN 'country' WHEN code_departement IS NULL THEN 'region'
        ELSE 'department' END AS level,
    *, 100000 * row_count / nullif(population, 0) AS rows_per_100k
FROM (
    SELECT nom_region, code_departement, count(*) AS commune_count,
        count(*) FILTER (count IS NULL) AS unserved_communes,
        coalesce(sum(population), 0)::BIGINT AS population,
        coalesce(sum(count), 0)::BIGINT AS row_count
    FROM communes LEFT JOIN {_LISTINGS_PER_COMMUNE} USING (code_insee_commune)
    GROUP BY ROLLUP (nom_region, code_departement)
)
WHERE commune_count > 0
"""

OPERATOR_SHARE_BY_CITY = f"""
WITH shares AS (
    SELECT consolidated_commune, lower(trim(nom_operateur, ' ')) AS name, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY consolidated_commune) AS share
    FROM {sql.LISTINGS}
    WHERE consolidated_commune IS NOT NULL AND name <> ''
    GROUP BY 1, 2
)
SELECT consolidated_commune, sum(n)::BIGINT AS row_count, count(*) AS operator_count,
    first(name ORDER BY n DESC, name) AS top_operator, max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY consolidated_commune
"""

POWER_MIX_BY_CITY = f"""
SELECT consolidated_commune, count(*) FILTER (kw < 22) AS slow_rows,
    count(*) FILTER (kw >= 22 AND kw < 50) AS medium_rows, count(*) FILTER (kw >= 50) AS fast_rows,
    count(*) FILTER (kw IS NULL) AS unknown_rows, sum(kw) AS total_kw, median(kw) AS median_kw
FROM {sql.LISTINGS}
GROUP BY consolidated_commune
"""

MONTHLY_COMMISSIONING = f"""
WITH dated AS (
    SELECT date_trunc('month', service_date)::DATE AS month_start, count(*) AS n
    FROM {sql.LISTINGS} WHERE {sql.IN_SERVICE} GROUP BY 1
), months AS (
    SELECT unnest(generate_series(min(month_start), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
), totals AS (
    SELECT month_start, coalesce(n, 0) AS added,
        (sum(n) OVER (ORDER BY month_start))::BIGINT AS running_total
    FROM months LEFT JOIN dated USING (month_start)
)
SELECT *, running_total / lag(running_total, 12) OVER (ORDER BY month_start) - 1 AS growth_on_year
FROM totals
"""

CITY_RANK_BY_YEAR = f"""
WITH dated AS (
    SELECT consolidated_commune, year(service_date)::INT AS year, count(*) AS n
    FROM {sql.LISTINGS} WHERE {sql.IN_SERVICE} AND consolidated_commune IS NOT NULL GROUP BY 1, 2
), years AS (
    SELECT consolidated_commune, unnest(generate_series(min(year), 2025))::INT AS year
    FROM dated GROUP BY 1
), totals AS (
    SELECT consolidated_commune, year, coalesce(n, 0) AS added,
        (sum(n) OVER (PARTITION BY consolidated_commune ORDER BY year))::BIGINT AS running_total
    FROM years LEFT JOIN dated USING (consolidated_commune, year)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY running_total DESC)::INT AS city_rank
    FROM totals
)
SELECT *,
    lag(city_rank) OVER (PARTITION BY consolidated_commune ORDER BY year) - city_rank
        AS places_gained
FROM ranked
"""

_PRICE_TEXT = (
    r"regexp_extract(tarification, '(?i)(\d+([.,]\d+)?)\pZ*€\pZ*(/|par)\pZ*kWh', 1)"
)

ENERGY_PRICE_BY_OPERATOR = f"""
SELECT nullif(lower(trim(nom_operateur, ' ')), '') AS operator, count(*) AS row_count,
    count(price) AS priced_rows,
    count(*) FILTER (price IS NULL AND tarification <> '') AS unread_rows,
    min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM (SELECT *, TRY_CAST(replace({_PRICE_TEXT}, ',', '.') AS DOUBLE) AS price FROM stations)
GROUP BY ALL
"""
