WITH seen AS (
    SELECT 'search' AS source, lower(country) AS country,
        lower(country) IN (SELECT lower(alpha3) FROM country_codes) AS known
    FROM search_export
    UNION ALL
    SELECT 'analytics', geo.country, geo.country IN (SELECT country_name FROM country_codes) FROM analytics_export
)
SELECT source, country, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS row_share
FROM seen
GROUP BY source, country, known
QUALIFY known IS NOT TRUE
