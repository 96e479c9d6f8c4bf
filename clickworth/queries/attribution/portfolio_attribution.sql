WITH sites AS (
    SELECT
        host,
        [lower(entry) FOR entry IN brand_terms IF entry <> ''] AS terms,
        list_distinct([lower(entry) FOR entry IN ifnull(brand_tokens, []) IF entry <> '']) AS tokens,
        [lower(entry) FOR entry IN ifnull(brand_negative_terms, []) IF entry <> ''] AS negatives,
        ifnull(brand_min_token_matches, 2) AS enough,
        ifnull(min_clicks, 5) AS threshold,
        ifnull(value_per_conversion, 0) AS worth
    FROM site_brands
),
classified AS (
    SELECT * REPLACE (
        if({{matches_own_brand}}, 'branded', {{worded_intent}}) AS intent,
        threshold AS min_clicks,
        worth AS value_per_conversion
    )
    FROM {{standard_clicks}}
    JOIN sites ON page LIKE '%://%' AND host = regexp_extract(page, '://([^/#]*)', 1)
),
run_clicks AS (SELECT * REPLACE ({{standard_weight}} AS weight) FROM classified),
run_outcomes AS {{standard_outcomes}}
SELECT regexp_extract(page, '://([^/#]*)', 1) AS host, * EXCLUDE (run) FROM {{attributed_runs}}
