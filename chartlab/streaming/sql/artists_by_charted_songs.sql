-- The 15 artists with the most different songs that ever reached a top 100.
SELECT (row_number() OVER (ORDER BY count(DISTINCT title) DESC, artist DESC))::INT AS position,
       artist, count(DISTINCT title) AS frequency
FROM {{complete_entries}}
WHERE rank <= 100
GROUP BY artist
QUALIFY position <= 15
