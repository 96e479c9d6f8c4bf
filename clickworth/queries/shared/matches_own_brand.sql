-- Whether the column query is branded under its row's own terms, tokens, enough and negatives.
len([1 FOR phrase IN negatives IF contains(query, phrase)]) = 0
AND (
    len([1 FOR phrase IN terms IF contains(query, phrase)]) > 0
    OR len(tokens) > 0
        AND len([1 FOR stem IN tokens IF regexp_matches(query, '(^|\W)' || regexp_escape(stem))]) >= enough
)
