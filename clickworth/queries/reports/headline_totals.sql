SELECT
    ifnull(sum(pairs), 0)::BIGINT AS pairs,
    ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(COLUMNS('^att_.*')), 0) AS "\0",
    sum(COLUMNS('.*_share$') * (intent = 'branded')::INTEGER) AS "branded_\0"
FROM {{intent_split}}
