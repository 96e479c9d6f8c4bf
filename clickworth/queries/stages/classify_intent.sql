SELECT *, {{standard_weight}} AS intent_weight FROM (SELECT query, {{standard_intent}} AS intent FROM {{all_queries}})
