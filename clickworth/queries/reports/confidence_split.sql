SELECT *, att_revenue / nullif(sum(att_revenue) OVER (PARTITION BY intent), 0) AS revenue_share
FROM (
    SELECT
        intent, confidence, count(*) AS pairs, count(DISTINCT page) AS pages,
        count(*) - count(att_sessions) AS unmatched_pairs, sum(clicks)::BIGINT AS clicks,
        ifnull(sum(att_conversions), 0) AS att_conversions, ifnull(sum(att_revenue), 0) AS att_revenue
    FROM {{keyword_attribution}}
    GROUP BY ALL
)
