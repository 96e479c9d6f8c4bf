SELECT *, clicks * intent_weight AS weighted_clicks FROM {{search_buckets}} JOIN {{classify_intent}} USING (query)
