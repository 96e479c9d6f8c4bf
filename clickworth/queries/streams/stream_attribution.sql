FROM {{keyword_attribution}}
