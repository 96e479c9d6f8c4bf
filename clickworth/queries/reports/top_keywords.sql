FROM {{ranked_table}} WHERE position <= 20
