SELECT query, {{has_brand_term}} AS term_match FROM {{all_queries}}
