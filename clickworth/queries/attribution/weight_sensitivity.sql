WITH variations AS (
    SELECT varied || factor AS variation, varied, factor
    FROM (SELECT unnest(['branded', 'transactional', 'commercial', 'navigational', 'informational']) AS varied),
        (SELECT unnest([0.5, 1, 2]) AS factor)
),
run_clicks AS (
    SELECT * REPLACE (variation AS run, if(intent = varied, weight * factor, weight) AS weight)
    FROM {{standard_clicks}}, variations
),
run_outcomes AS (SELECT * REPLACE (variation AS run) FROM {{standard_outcomes}}, variations),
swings AS (
    SELECT
        query, page, intent, varied,
        max(att_revenue) FILTER (factor = 1) AS unchanged, min(att_revenue) AS lowest, max(att_revenue) AS highest,
        round(abs(sum(ifnull(att_revenue, 0) * sign(factor - 1))), 2) AS swing
    FROM {{attributed_runs}}
    JOIN variations ON run = variation
    GROUP BY ALL
)
SELECT
    query, page, intent, max(unchanged) AS att_revenue, min(lowest) AS min_revenue, max(highest) AS max_revenue,
    first(varied ORDER BY swing DESC, varied) FILTER (swing > 0) AS deciding_intent
FROM swings
GROUP BY ALL
