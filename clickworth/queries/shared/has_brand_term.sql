-- Whether the column query holds a brand phrase.
query LIKE '%cobalt wren%' OR query LIKE '%cobaltwren%'
