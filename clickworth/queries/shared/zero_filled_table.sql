-- The attribution table with null metrics counted as 0.
SELECT * REPLACE (
    ifnull(att_sessions, 0) AS att_sessions,
    ifnull(att_conversions, 0) AS att_conversions,
    ifnull(att_revenue, 0) AS att_revenue
)
FROM {{keyword_attribution}}
