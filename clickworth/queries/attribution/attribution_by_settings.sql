WITH usable AS (
    SELECT
        * EXCLUDE (min_clicks, value_per_conversion),
        [lower(entry) FOR entry IN brand_terms] AS terms,
        list_distinct([lower(entry) FOR entry IN ifnull(brand_tokens, [])]) AS tokens,
        [lower(entry) FOR entry IN ifnull(brand_negative_terms, [])] AS negatives,
        ifnull(brand_min_token_matches, 2) AS enough,
        ifnull(min_clicks, 5) AS threshold,
        ifnull(value_per_conversion, 0) AS worth,
        [
            ifnull(transactional_words, [
                'buy', 'price', 'prices', 'pricing', 'demo', 'signup', 'sign up', 'sign-up', 'order', 'trial', 'quote'
            ]),
            ifnull(commercial_words, [
                'best', 'top', 'review', 'reviews', 'compare', 'compares', 'comparison', 'alternative', 'alternatives',
                'vs'
            ]),
            ifnull(navigational_words, [
                'login', 'signin', 'sign in', 'sign-in', 'contact', 'contacts', 'hours', 'address', 'phone'
            ])
        ] AS word_lists
    FROM run_settings
    JOIN {{validate_run_settings}} USING (settings_name)
    WHERE status <> 'rejected'
),
searched AS (
    SELECT *, [
        len([
            1 FOR word IN [lower(entry) FOR entry IN words IF contains(query, lower(entry))]
            IF regexp_matches(query, '(^|\W)' || regexp_escape(word) || '(\W|$)')
        ]) > 0
        FOR words IN word_lists
    ] AS hits
    FROM {{dated_clicks}}
    JOIN usable ON data_date BETWEEN start_date AND end_date
),
classified AS (
    SELECT * REPLACE (
        CASE
            WHEN {{matches_own_brand}} THEN 'branded'
            ELSE ifnull(['transactional', 'commercial', 'navigational'][list_position(hits, true)], 'informational')
        END AS intent
    )
    FROM searched
),
run_clicks AS (
    SELECT * REPLACE (
        settings_name AS run,
        threshold AS min_clicks,
        worth AS value_per_conversion,
        ifnull(
            MAP {
                'branded': w_branded, 'transactional': w_transactional, 'commercial': w_commercial,
                'navigational': w_navigational, 'informational': w_informational
            }[intent],
            {{standard_weight}}
        ) AS weight
    )
    FROM classified
),
run_events AS (
    SELECT settings_name AS run, *, ifnull(list_contains(conversion_events, event_name), {{is_conversion}}) AS converts
    FROM {{daily_events}}
    JOIN usable ON data_date BETWEEN start_date AND end_date
),
run_outcomes AS {{organic_run_sessions}}
SELECT * RENAME (run AS settings_name) FROM {{attributed_runs}}
