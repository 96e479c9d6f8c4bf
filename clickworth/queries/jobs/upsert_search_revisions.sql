WITH copies AS (
    SELECT data_date, revision,
        count(*) AS row_count, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM (SELECT *, 0::BIGINT AS revision FROM search_export UNION ALL BY NAME FROM search_revisions WHERE revision > 0)
    GROUP BY ALL
)
SELECT *, clicks - ifnull(max(clicks) FILTER (revision = 0) OVER same_day, 0) AS clicks_change
FROM copies
WINDOW same_day AS (PARTITION BY data_date)
QUALIFY revision = max(revision) OVER same_day
