SELECT song_id, rank, title, name AS artist, album_name, spotify_track_popularity,
       spotify_duration_ms, spotify_release_year, listeners, playcount,
       CASE WHEN spotify_explicit = 0 THEN 'Non-Explicit'
            WHEN spotify_explicit IS NULL THEN 'Unknown'
            ELSE 'Explicit' END AS explicit_label,
       {{release_decade}} AS decade
FROM songs
LEFT JOIN artists USING (artist_id)
LEFT JOIN albums USING (album_id)
LEFT JOIN lastfm_track_stats USING (song_id)
