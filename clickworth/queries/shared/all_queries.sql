-- Every visible query once.
SELECT DISTINCT lower(query) AS query FROM search_export WHERE length(query) > 0
