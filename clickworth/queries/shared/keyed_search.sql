-- Every search row, spelled as it is matched.
SELECT
    * REPLACE (lower(query) AS query, lower(device) AS device, lower(country) AS country),
    {{page_of_url}} AS page,
    upper(search_type) = 'WEB' AS is_web
FROM search_export
