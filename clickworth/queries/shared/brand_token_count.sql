-- How many brand stems begin a word of the column query.
regexp_matches(query, '\bcobalt')::BIGINT + regexp_matches(query, '\bwren')::BIGINT
