WITH placed AS (
    SELECT *, string_split(regexp_replace(split_part(page, '#', 1), '^.*?://', ''), '/') AS pieces
    FROM {{zero_filled_table}}
)
SELECT
    ['section', 'host', 'all'][1 + grouping(host) + grouping(section)] AS level,
    host,
    section,
    count(DISTINCT page) AS pages,
    count(DISTINCT query) AS queries,
    ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(clicks) FILTER (intent = 'informational'), 0)::BIGINT AS informational_clicks,
    ifnull(sum(att_conversions), 0) AS att_conversions,
    ifnull(sum(att_revenue), 0) AS att_revenue,
    sum(att_revenue) / sum(clicks) AS revenue_per_click
FROM (SELECT *, pieces[1] AS host, ifnull(pieces[2], '') AS section FROM placed)
GROUP BY ROLLUP (host, section)
