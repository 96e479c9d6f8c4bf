WITH placed AS (
    SELECT *, CASE
        WHEN event_name = 'purchase' AND ecommerce.purchase_revenue IS NOT NULL THEN 'order'
        WHEN value_slots.double_value IS NOT NULL THEN 'double'
        WHEN value_slots.int_value IS NOT NULL THEN 'integer'
        ELSE 'nowhere'
    END AS place
    FROM {{window_events}}
)
SELECT
    event_name,
    count(place) AS events,
    count(*) FILTER (place = 'order') AS with_purchase_revenue,
    count(*) FILTER (place = 'double') AS with_double_value,
    count(*) FILTER (place = 'integer') AS only_integer_value,
    count(*) FILTER (place = 'nowhere') AS without_value,
    ifnull(sum(event_value), 0) AS counted_revenue,
    ifnull(sum(value_slots.int_value) FILTER (place = 'integer'), 0)::DOUBLE AS ignored_revenue
FROM (SELECT unnest(['form_submit', 'generate_lead', 'purchase']) AS event_name)
LEFT JOIN placed USING (event_name)
GROUP BY event_name
