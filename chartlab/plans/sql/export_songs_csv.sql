SELECT song_id, rank, title, artist, playcount
FROM {{named_songs}} LEFT JOIN lastfm_track_stats USING (song_id)
