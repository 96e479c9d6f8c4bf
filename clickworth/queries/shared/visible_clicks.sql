-- The search rows of any date that attribution can use.
SELECT * FROM {{keyed_search}} WHERE is_web AND clicks > 0 AND length(query) > 0
