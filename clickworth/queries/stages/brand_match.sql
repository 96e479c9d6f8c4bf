SELECT
    query,
    {{has_brand_term}} AS term_match,
    {{brand_token_count}} AS token_matches,
    {{has_negative_term}} AS vetoed,
    {{standard_intent}} = 'branded' AS branded
FROM {{all_queries}}
