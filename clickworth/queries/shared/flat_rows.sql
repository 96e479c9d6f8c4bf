-- The caller's raw_events with their flat fields added. data_date is null where event_date is unusable.
SELECT
    * REPLACE (lower(device.category) AS device),
    {{page_of_url}} AS page,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS data_date,
    CASE
        WHEN event_name = 'purchase' AND ecommerce.purchase_revenue IS NOT NULL THEN ecommerce.purchase_revenue
        ELSE ifnull(value_slots.double_value, 0)
    END AS event_value
FROM (
    SELECT
        *,
        [p.value FOR p IN event_params IF p.key = 'ga_session_id'][1].int_value AS session_id,
        [p.value FOR p IN event_params IF p.key = 'page_location'][1].string_value AS url,
        [p.value FOR p IN event_params IF p.key = 'medium'][1].string_value AS medium,
        [p.value FOR p IN event_params IF p.key = 'value'][1] AS value_slots
    FROM raw_events
)
