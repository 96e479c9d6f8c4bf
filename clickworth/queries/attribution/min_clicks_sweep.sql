WITH thresholds AS (SELECT unnest([1, 2, 5, 10, 25])::BIGINT AS threshold),
run_clicks AS (SELECT * REPLACE (threshold AS run, threshold AS min_clicks) FROM {{standard_clicks}}, thresholds),
run_outcomes AS (SELECT * REPLACE (threshold AS run) FROM {{standard_outcomes}}, thresholds)
SELECT
    threshold AS min_clicks,
    count(query) AS pairs,
    count(DISTINCT page) AS pages,
    ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(att_revenue), 0) AS att_revenue,
    count(*) FILTER (confidence = 'HIGH') AS high_rows,
    count(*) FILTER (confidence = 'MEDIUM') AS medium_rows,
    count(*) FILTER (confidence = 'LOW') AS low_rows,
    ifnull(sum(att_revenue) FILTER (confidence = 'HIGH'), 0) AS high_revenue
FROM thresholds
LEFT JOIN {{attributed_runs}} ON run = threshold
GROUP BY threshold
