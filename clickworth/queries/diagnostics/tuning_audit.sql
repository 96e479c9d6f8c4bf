WITH figures AS (
    SELECT
        (SELECT 3 - count(*) FROM {{event_name_discovery}} WHERE is_conversion) AS unseen,
        (SELECT count(*) FROM {{missed_brand_variants}}) AS variants,
        (SELECT att_revenue FROM {{headline_totals}}) AS revenue,
        (SELECT rate FROM {{join_rate}} WHERE level = 'all') AS joined,
        (SELECT count(*) FROM {{url_mismatches}}) AS mismatches,
        (SELECT avg((confidence = 'LOW')::INTEGER) FROM {{keyword_attribution}}) AS low,
        (
            SELECT count(landing_page) FROM {{sessionize}} WHERE medium ILIKE '%organic%' AND medium NOT ILIKE 'organic'
        ) AS excluded
)
SELECT check_name, measured::DOUBLE AS measured, ifnull(flagged, false) AS flagged
FROM figures, LATERAL (
    VALUES
        ('unseen_conversion_events', unseen, unseen > 0),
        ('missed_brand_variants', variants, variants > 0),
        ('attributed_revenue', revenue, revenue = 0),
        ('join_rate', joined, joined < 0.5),
        ('url_mismatches', mismatches, mismatches > 0 AND joined < 0.5),
        ('low_confidence_share', low, low = 1),
        ('excluded_organic_sessions', excluded, excluded > 0)
) AS checks (check_name, measured, flagged)
