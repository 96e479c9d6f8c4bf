SELECT
    query, page, intent, sum(clicks)::BIGINT AS clicks,
    count(*) AS buckets, count(*) FILTER (matched) AS matched_buckets,
    sum(COLUMNS('^raw_')), avg(bucket_queries) AS avg_competitors_per_bucket
FROM {{allocate_outcomes}}
GROUP BY query, page, intent
HAVING sum(clicks) >= 5
