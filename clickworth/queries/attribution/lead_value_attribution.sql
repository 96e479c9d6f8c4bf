WITH amounts AS (
    SELECT
        *,
        ifnull(measured_revenue, imputed_revenue) AS fallback_revenue,
        CASE WHEN measured_revenue + imputed_revenue IS NOT NULL THEN att_revenue END AS strict_revenue
    FROM {{impute_revenue}}
)
SELECT query, page, clicks, att_conversions, round(COLUMNS('_revenue$') + sign(COLUMNS('_revenue$')) * 1e-7, 2)
FROM amounts
JOIN (SELECT query, page, clicks, att_conversions FROM {{keyword_attribution}}) USING (query, page)
