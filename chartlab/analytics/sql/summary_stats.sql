SELECT 1 AS position, 'average_track_duration_ms' AS metric, avg(spotify_duration_ms) AS value
FROM songs
UNION ALL SELECT 2, 'average_playcount', avg(playcount) FROM lastfm_track_stats
UNION ALL SELECT 3, 'average listeners', avg(listeners) FROM lastfm_track_stats
