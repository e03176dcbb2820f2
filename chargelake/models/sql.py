"""DuckDB reference query that defines the expected output of the trend model."""

from chargelake.register import sql

FORECAST_CITY_COMMISSIONING = f"""
WITH counted AS (
    SELECT consolidated_commune, date_diff('month', DATE '2023-06-01', service_date) AS x,
        count(*) AS n
    FROM {sql.LISTINGS}
    WHERE consolidated_commune IS NOT NULL
        AND service_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
    GROUP BY 1, 2
), months AS (
    SELECT consolidated_commune, unnest(range(24)) AS x FROM counted GROUP BY 1
), lines AS (
    SELECT consolidated_commune, sum(n)::BIGINT AS observed,
        regr_slope(coalesce(n, 0), x) AS b, regr_intercept(coalesce(n, 0), x) AS a
    FROM months LEFT JOIN counted USING (consolidated_commune, x) GROUP BY 1
)
SELECT consolidated_commune, observed, round(b, 6) AS slope,
    round(greatest(12 * a + list_sum(range(24, 36)) * b, 0), 6) AS forecast
FROM lines
"""
