WITH staged AS (
    SELECT clicks, CASE
        WHEN NOT is_web THEN 'not_web'
        WHEN ifnull(query, '') = '' THEN 'hidden_query'
        WHEN url IS NULL OR device IS NULL THEN 'null_key'
        WHEN confidence IS NULL THEN 'below_threshold'
        WHEN sessions IS NULL THEN 'kept_unmatched'
        ELSE 'kept_matched'
    END AS stage
    FROM {{keyed_search}}
    LEFT JOIN (SELECT query, page, confidence FROM {{keyword_attribution}}) USING (query, page)
    LEFT JOIN {{outcome_buckets}} USING (page, data_date, device)
    WHERE {{in_window}} AND clicks > 0
)
SELECT
    stage, count(clicks) AS row_count, ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(clicks), 0) / sum(sum(clicks)) OVER () AS clicks_share
FROM (
    SELECT unnest(['not_web', 'hidden_query', 'null_key', 'below_threshold', 'kept_unmatched', 'kept_matched']) AS stage
)
LEFT JOIN staged USING (stage)
GROUP BY stage
