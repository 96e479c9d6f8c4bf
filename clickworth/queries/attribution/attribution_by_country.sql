WITH run_clicks AS (SELECT * REPLACE (bucket || '|' || country AS bucket) FROM {{standard_clicks}}),
places AS (
    SELECT
        user_pseudo_id AS visitor, session_id AS visit,
        first(geo.country ORDER BY geo.country IS NULL, event_timestamp, geo.country) AS country_name
    FROM {{window_events}}
    GROUP BY ALL
),
run_outcomes AS (
    SELECT
        0 AS run, landing_page AS page, data_date::TEXT || device || '|' || lower(alpha3) AS bucket,
        conversions, revenue
    FROM {{organic_sessions}}
    JOIN places ON visit = session_id AND visitor IS NOT DISTINCT FROM user_pseudo_id
    LEFT JOIN country_codes USING (country_name)
)
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
