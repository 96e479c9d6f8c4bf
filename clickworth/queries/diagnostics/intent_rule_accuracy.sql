WITH labelled AS (
    SELECT query, intent AS labelled_intent, {{standard_intent}} AS rule_intent
    FROM (SELECT lower(query) AS query, intent FROM query_labels)
    WHERE query <> '' AND intent IN ('branded', 'transactional', 'commercial', 'navigational', 'informational')
    GROUP BY query, intent
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, intent) = 1
)
SELECT *, queries / sum(queries) OVER (PARTITION BY labelled_intent) AS queries_share
FROM (
    SELECT labelled_intent, rule_intent, count(DISTINCT query) AS queries, ifnull(sum(clicks), 0)::BIGINT AS clicks
    FROM labelled
    LEFT JOIN {{search_buckets}} USING (query)
    GROUP BY ALL
)
