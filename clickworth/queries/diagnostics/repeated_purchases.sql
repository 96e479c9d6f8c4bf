WITH reports AS (
    SELECT
        ecommerce.transaction_id, event_timestamp, event_value,
        row_number() OVER (PARTITION BY ecommerce.transaction_id ORDER BY event_timestamp, event_value DESC) AS nth
    FROM {{window_events}}
    WHERE event_name = 'purchase' AND length(ecommerce.transaction_id) > 0
)
SELECT
    transaction_id, count(*) AS events, min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
    sum(event_value) AS revenue, sum(event_value) FILTER (nth > 1) AS excess_revenue
FROM reports
GROUP BY transaction_id
HAVING events > 1
