SELECT (row_number() OVER (ORDER BY count(*) DESC, artist DESC))::INT AS position,
       artist, count(*) AS frequency
FROM {{named_songs}}
WHERE rank <= 100
GROUP BY artist
QUALIFY position <= 15
