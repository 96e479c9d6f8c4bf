-- The intent that the standard words give the column query, brand aside.
CASE
    WHEN regexp_matches(query, '\b(buy|price|prices|pricing|demo|signup|sign up|sign-up|order|trial|quote)\b')
        THEN 'transactional'
    WHEN regexp_matches(query, '\b(best|top|review|reviews|compare|compares|comparison|alternative|alternatives|vs)\b')
        THEN 'commercial'
    WHEN regexp_matches(query, '\b(login|signin|sign in|sign-in|contact|contacts|hours|address|phone)\b')
        THEN 'navigational'
    ELSE 'informational'
END
