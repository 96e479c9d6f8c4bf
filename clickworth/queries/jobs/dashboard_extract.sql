WITH cells AS (
    SELECT
        query, intent, unnest(['clicks', 'sessions', 'conversions', 'revenue']) AS metric,
        unnest([clicks, att_sessions, att_conversions, att_revenue]) AS figure
    FROM {{zero_filled_table}}
),
cards AS (
    SELECT metric, round(ifnull(sum(figure), 0), 4) AS card
    FROM (SELECT unnest(['clicks', 'sessions', 'conversions', 'revenue']) AS metric)
    LEFT JOIN cells USING (metric)
    GROUP BY metric
),
panels AS (
    SELECT 'cards' AS panel, 'all' AS label, metric, NULL::TEXT AS intent, card AS amount FROM cards
    UNION ALL
    SELECT 'intent_split', intent, metric, intent, round(sum(figure), 4)
    FROM cells WHERE metric <> 'conversions' GROUP BY intent, metric
    UNION ALL (
        SELECT 'top_queries', query, metric, intent, round(sum(figure), 4) AS amount
        FROM cells WHERE metric = 'revenue' GROUP BY query, intent, metric ORDER BY amount DESC, query LIMIT 12
    )
)
SELECT panels.*, amount / nullif(card, 0) AS share FROM panels JOIN cards USING (metric)
