SELECT (row_number() OVER (ORDER BY count(*) DESC, album_name DESC NULLS LAST))::INT AS position,
       album_name AS album, count(*) AS frequency
FROM songs JOIN albums USING (album_id)
WHERE rank <= 100
GROUP BY album_name
QUALIFY position <= 15
