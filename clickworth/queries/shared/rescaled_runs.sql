-- Each run's kept pairs, rescaled but not rounded. The caller supplies run_clicks, with one row per search row, and
-- run_outcomes, with one row per organic session. bucket stands for all signals but the page.
WITH claims AS (
    SELECT run, query, page, bucket, intent, min_clicks, value_per_conversion,
        sum(clicks) AS bucket_clicks, sum(clicks * weight) AS claim
    FROM run_clicks
    WHERE bucket IS NOT NULL
    GROUP BY ALL
),
fractions AS (
    SELECT *, claim / nullif(sum(claim) OVER rivals, 0) AS fraction, count(*) OVER rivals AS competitors
    FROM claims
    WINDOW rivals AS (PARTITION BY run, page, bucket)
),
earnings AS (
    SELECT run, page, bucket, grouping(bucket) = 1 AS whole_page,
        count(*) AS s, sum(conversions) AS c, sum(revenue) AS r
    FROM run_outcomes
    GROUP BY run, page, ROLLUP (bucket)
),
won AS (
    SELECT run, query, page, intent, min_clicks, value_per_conversion,
        sum(bucket_clicks)::BIGINT AS clicks, avg(competitors) AS mean_competitors,
        sum(fraction * ifnull(s, 0)) AS won_s,
        sum(fraction * ifnull(c, 0)) AS won_c,
        sum(fraction * ifnull(r, 0)) AS won_r
    FROM fractions
    LEFT JOIN earnings USING (run, page, bucket)
    GROUP BY ALL
)
SELECT
    won.*,
    count(*) OVER on_page AS candidates,
    won_s / nullif(sum(won_s) OVER on_page, 0) * s AS sessions,
    won_c / nullif(sum(won_c) OVER on_page, 0) * c AS conversions,
    won_r / nullif(sum(won_r) OVER on_page, 0) * r AS measured
FROM won
LEFT JOIN (FROM earnings WHERE whole_page) USING (run, page)
WHERE clicks >= min_clicks
WINDOW on_page AS (PARTITION BY run, page)
