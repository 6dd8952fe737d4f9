SELECT spotify_release_year AS release_year, count(*) AS songs
FROM songs
GROUP BY release_year
HAVING release_year IS NOT NULL
