WITH taken AS (FROM {{allocate_outcomes}} WHERE intent = 'informational')
SELECT
    word, count(DISTINCT query) AS queries, sum(clicks)::BIGINT AS clicks,
    sum(raw_conversions) AS conversions, sum(raw_revenue) AS revenue,
    sum(raw_conversions) / sum(clicks) / (SELECT nullif(sum(raw_conversions), 0) / sum(clicks) FROM taken) AS lift
FROM (SELECT *, unnest(list_distinct(string_split(query, ' '))) AS word FROM taken)
WHERE word <> ''
GROUP BY word
HAVING sum(clicks) >= 5
