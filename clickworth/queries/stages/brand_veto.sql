SELECT query, {{has_negative_term}} AS vetoed FROM {{all_queries}}
