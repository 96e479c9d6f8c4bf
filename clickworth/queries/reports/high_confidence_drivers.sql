SELECT row_number() OVER (ORDER BY position) AS position, * EXCLUDE (position, avg_competitors_per_bucket, confidence)
FROM (FROM {{ranked_table}} WHERE confidence = 'HIGH' ORDER BY position LIMIT 3)
