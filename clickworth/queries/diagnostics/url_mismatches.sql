WITH pages AS (
    SELECT *, {{relaxed_page}} AS relaxed_page,
        regexp_extract(page, '^(https?://)?(www\.)?[^#]*?(/*)(#.*)?$', ['scheme', 'www', 'slash', 'fragment']) AS parts
    FROM (
        SELECT 'search' AS side, page, sum(clicks)::BIGINT AS traffic FROM {{search_buckets}} GROUP BY page
        UNION ALL
        SELECT 'analytics', page, total_sessions FROM {{page_outcome_totals}}
    )
)
SELECT
    s.page AS search_page, a.page AS analytics_page, relaxed_page,
    ifnull(s.parts.scheme, '') <> ifnull(a.parts.scheme, '') AS scheme_differs,
    ifnull(s.parts.www, '') <> ifnull(a.parts.www, '') AS www_differs,
    ifnull(s.parts.fragment, '') <> ifnull(a.parts.fragment, '') AS fragment_differs,
    s.parts.slash <> a.parts.slash AS slash_differs,
    s.traffic AS clicks, a.traffic AS sessions
FROM pages AS s
JOIN pages AS a USING (relaxed_page)
WHERE s.side = 'search' AND a.side = 'analytics' AND s.page <> a.page
