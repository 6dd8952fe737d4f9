SELECT 1 AS position, 'artists' AS table_name, count(*) AS row_count FROM artists
UNION ALL SELECT 2, 'songs', count(*) FROM songs
UNION ALL SELECT 3, 'albums', count(*) FROM albums
UNION ALL SELECT 4, 'lastfm_track_stats', count(*) FROM lastfm_track_stats
