SELECT spotify_explicit,
       CASE WHEN spotify_explicit = 0 THEN 'Non-Explicit'
            WHEN spotify_explicit IS NULL THEN 'Unknown'
            ELSE 'Explicit' END AS label,
       CASE WHEN spotify_explicit = 0 THEN 'Non-Explicit' ELSE 'Explicit' END AS legacy_label,
       count(*) AS songs,
       avg(spotify_track_popularity) AS avg_popularity
FROM songs
GROUP BY spotify_explicit
