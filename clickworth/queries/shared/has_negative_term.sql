-- Whether the column query holds a phrase that rules the brand out.
query LIKE '%wrench%' OR query LIKE '%wren bird%'
