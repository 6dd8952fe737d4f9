WITH credited AS {{split_artist_credits}}, pairs AS (
    SELECT raw_artist, a.artist AS artist_a, b.artist AS artist_b
    FROM credited AS a JOIN credited AS b USING (raw_artist)
    WHERE a.artist < b.artist
)
SELECT artist_a, artist_b, count(DISTINCT (title, artist)) AS songs,
       min(rank) AS best_rank, min(chart_date) AS first_date
FROM {{complete_entries}} JOIN pairs USING (raw_artist)
GROUP BY artist_a, artist_b
