SELECT query, page, clicks, candidates_on_page, confidence FROM {{keyword_attribution}}
