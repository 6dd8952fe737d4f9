SELECT {{release_decade}} AS decade, count(*) AS songs
FROM songs
GROUP BY decade
HAVING decade IS NOT NULL
