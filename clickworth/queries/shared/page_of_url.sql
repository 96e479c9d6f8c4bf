-- The page key of the column url.
lower(CASE WHEN split_part(url, '?', 1) LIKE '%/' THEN split_part(url, '?', 1)[:-2]
           WHEN url IS NOT NULL THEN split_part(url, '?', 1) END)
