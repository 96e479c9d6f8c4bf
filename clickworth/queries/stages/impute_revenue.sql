SELECT
    query, page, att_revenue AS measured_revenue, att_conversions * 499 AS imputed_revenue,
    greatest(att_revenue, att_conversions * 499) AS att_revenue
FROM {{renormalize_pages}}
