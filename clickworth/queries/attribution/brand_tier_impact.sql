WITH classified AS (
    SELECT * REPLACE (
        tiers AS run,
        CASE
            WHEN tiers = 'all' THEN intent
            WHEN {{has_brand_term}} OR tiers = 'terms_tokens' AND {{brand_token_count}} >= 2 THEN 'branded'
            ELSE {{worded_intent}}
        END AS intent
    )
    FROM {{standard_clicks}}, (SELECT unnest(['terms', 'terms_tokens', 'all']) AS tiers)
),
run_clicks AS (SELECT * REPLACE ({{standard_weight}} AS weight) FROM classified),
run_outcomes AS (SELECT * REPLACE (unnest(['terms', 'terms_tokens', 'all']) AS run) FROM {{standard_outcomes}})
SELECT
    run AS tiers, intent, count(*) AS pairs, count(DISTINCT query) AS queries, sum(clicks)::BIGINT AS clicks,
    ifnull(sum(att_conversions), 0) AS att_conversions, ifnull(sum(att_revenue), 0) AS att_revenue
FROM {{attributed_runs}}
GROUP BY ALL
