WITH shop_intents AS (
    SELECT * REPLACE (
        if(intent <> 'branded' AND regexp_matches(query, '\b(cheap|discount|coupon)\b'), 'transactional', intent)
            AS intent
    )
    FROM {{standard_clicks}}
),
run_clicks AS (SELECT * REPLACE (if(intent = 'transactional', 2.5, weight) AS weight) FROM shop_intents),
run_outcomes AS {{standard_outcomes}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
