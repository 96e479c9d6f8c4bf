WITH intents AS (
    SELECT intent, count(*) AS pairs, sum(clicks)::BIGINT AS clicks, sum(COLUMNS('^att_'))
    FROM {{zero_filled_table}}
    GROUP BY intent
)
SELECT
    *,
    clicks / nullif(sum(clicks) OVER (), 0) AS clicks_share,
    att_sessions / nullif(sum(att_sessions) OVER (), 0) AS sessions_share,
    att_conversions / nullif(sum(att_conversions) OVER (), 0) AS conversions_share,
    att_revenue / nullif(sum(att_revenue) OVER (), 0) AS revenue_share
FROM intents
