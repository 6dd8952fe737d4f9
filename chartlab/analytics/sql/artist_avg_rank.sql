SELECT (row_number() OVER (ORDER BY avg(rank), artist))::INT AS position,
       artist, avg(rank) AS avg_rank
FROM {{named_songs}}
GROUP BY artist
QUALIFY position <= 15
