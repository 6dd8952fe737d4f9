WITH survivors AS (
    SELECT artist_id, min(artist_id) OVER (PARTITION BY lower(name)) AS survivor_id FROM artists
), collapsed AS (
    SELECT min(song_id) AS song_id, title, coalesce(survivor_id, artist_id) AS artist_id,
           count(*) - 1 AS merged_songs
    FROM songs LEFT JOIN survivors USING (artist_id)
    GROUP BY 2, 3
)
SELECT song_id, title, collapsed.artist_id, name AS artist, merged_songs, playcount
FROM collapsed LEFT JOIN artists USING (artist_id) LEFT JOIN lastfm_track_stats USING (song_id)
