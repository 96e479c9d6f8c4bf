FROM {{scan_search}} WHERE search_type ILIKE 'web' AND clicks > 0 AND length(query) > 0
