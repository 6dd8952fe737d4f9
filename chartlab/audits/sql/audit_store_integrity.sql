SELECT 'song_without_artist' AS rule, song_id AS row_id
FROM songs ANTI JOIN artists USING (artist_id)
UNION ALL
SELECT 'song_without_album', song_id
FROM songs ANTI JOIN albums USING (album_id) WHERE album_id IS NOT NULL
UNION ALL
SELECT 'metadata_without_track', song_id
FROM songs
WHERE spotify_track_id IS NULL
  AND coalesce(spotify_track_popularity, spotify_duration_ms, album_id, spotify_explicit,
               spotify_release_year) IS NOT NULL
UNION ALL
SELECT 'stats_without_song', song_id FROM lastfm_track_stats ANTI JOIN songs USING (song_id)
UNION ALL
SELECT 'stats_without_artist', song_id FROM lastfm_track_stats ANTI JOIN artists USING (artist_id)
UNION ALL
SELECT 'stats_artist_differs', song_id
FROM lastfm_track_stats AS stats JOIN songs USING (song_id)
WHERE stats.artist_id <> songs.artist_id
UNION ALL
SELECT 'negative_count', song_id FROM lastfm_track_stats WHERE listeners < 0 OR playcount < 0
UNION ALL
SELECT 'fewer_plays_than_listeners', song_id FROM lastfm_track_stats WHERE playcount < listeners
UNION ALL
SELECT 'unused_artist', artist_id FROM artists ANTI JOIN songs USING (artist_id)
UNION ALL
SELECT 'unused_album', album_id FROM albums ANTI JOIN songs USING (album_id)
