WITH levels AS (
    SELECT
        unnest(['all', 'host']) AS level,
        unnest([NULL, if(contains(page, '://'), regexp_extract(page, '://([^/#]*)', 1), NULL)]) AS host,
        intent, clicks, att_revenue::DECIMAL(30, 2) AS cents
    FROM {{zero_filled_table}}
),
shares AS (
    SELECT
        level, host, intent, sum(clicks)::BIGINT AS clicks, sum(cents)::DOUBLE AS att_revenue,
        sum(levels.clicks) / nullif(sum(sum(levels.clicks)) OVER site, 0) AS clicks_share,
        sum(cents)::DOUBLE / nullif(sum(sum(cents)) OVER site, 0) AS revenue_share
    FROM levels
    GROUP BY level, host, intent
    WINDOW site AS (PARTITION BY level, host)
)
SELECT
    *,
    round(revenue_share / clicks_share + sign(revenue_share) * 1e-7, 4) AS lift,
    CASE WHEN lift IS NULL THEN 'no_revenue' WHEN lift >= 2 THEN 'over' WHEN lift <= 0.5 THEN 'under' ELSE 'usual' END AS flag
FROM shares
