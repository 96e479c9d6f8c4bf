WITH missed AS (
    SELECT query, [word FOR word IN string_split(query, ' ') IF word <> ''] AS words, sum(clicks) AS clicks
    FROM {{search_buckets}}
    JOIN {{brand_match}} USING (query)
    WHERE NOT (branded OR vetoed)
    GROUP BY query
),
phrases AS (
    SELECT query, clicks, unnest(words) AS phrase FROM missed
    UNION
    SELECT query, clicks, unnest([words[nth] || ' ' || words[nth + 1] FOR nth IN range(1, len(words))]) FROM missed
),
measured AS (
    -- levenshtein counts bytes, so every character outside ASCII is first replaced by one that no term has.
    SELECT *, levenshtein(regexp_replace(phrase, '[^[:ascii:]]', '#', 'g'), brand_term) AS distance
    FROM phrases, (SELECT unnest(['cobalt wren', 'cobaltwren']) AS brand_term)
    QUALIFY row_number() OVER (PARTITION BY query, phrase ORDER BY distance, brand_term) = 1
)
SELECT phrase, brand_term, distance, count(*) AS queries, sum(clicks)::BIGINT AS clicks
FROM measured
WHERE distance <= 2
GROUP BY ALL
