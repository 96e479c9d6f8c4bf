WITH checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN ifnull(len(brand_terms), 0) = 0 THEN 'no_brand_terms' END,
            CASE WHEN len([1 FOR entry IN entries IF ifnull(entry, '') = '']) > 0 THEN 'blank_entry' END,
            CASE WHEN window_days < 1 THEN 'bad_window' END,
            CASE WHEN list_min(numbers) < 0 THEN 'negative_number' END
        ) AS faults,
        concat_ws(
            ',',
            nullif(faults, ''),
            CASE WHEN window_days > 90 THEN 'long_window' END,
            CASE WHEN min_clicks > 25 THEN 'high_min_clicks' END
        ) AS findings
    FROM (
        SELECT
            *,
            flatten([
                brand_terms, brand_tokens, brand_negative_terms,
                transactional_words, commercial_words, navigational_words, conversion_events
            ]) AS entries,
            [
                w_branded, w_transactional, w_commercial, w_navigational, w_informational,
                min_clicks, brand_min_token_matches, value_per_conversion
            ] AS numbers
        FROM run_settings
    )
)
SELECT
    settings_name,
    CASE WHEN faults <> '' THEN 'rejected' WHEN findings <> '' THEN 'confirm' ELSE 'ok' END AS status,
    findings,
    CASE WHEN faults = '' THEN run_date - 2 - ifnull(window_days, 28)::INTEGER END AS start_date,
    CASE WHEN faults = '' THEN run_date - 3 END AS end_date
FROM checked
