SELECT query, {{brand_token_count}} AS token_matches, token_matches >= 2 AS token_match FROM {{all_queries}}
