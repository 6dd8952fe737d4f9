SELECT 'stats' AS service, song_id, artist_id, title, artist, NULL::VARCHAR AS query
FROM {{named_songs}} ANTI JOIN lastfm_track_stats USING (song_id)
UNION ALL
SELECT 'search', song_id, artist_id, title, artist, query
FROM {{named_songs}}
WHERE spotify_track_id IS NULL
