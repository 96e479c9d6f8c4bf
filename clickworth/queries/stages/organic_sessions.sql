FROM {{sessionize}} WHERE lower(medium) = 'organic' AND landing_page IS NOT NULL
