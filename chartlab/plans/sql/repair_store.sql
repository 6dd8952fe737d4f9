WITH judged_songs AS (
    SELECT *,
           CASE WHEN artist_id NOT IN (SELECT artist_id FROM artists) THEN 'removed'
                WHEN album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)
                  OR spotify_track_id IS NULL
                     AND coalesce(spotify_track_popularity, spotify_duration_ms, album_id,
                                  spotify_explicit, spotify_release_year) IS NOT NULL THEN 'reset'
                ELSE 'kept' END AS action
    FROM songs
), judged_stats AS (
    SELECT stats.song_id, song.artist_id, playcount,
           CASE WHEN song.artist_id IS NULL OR listeners < 0 OR playcount < 0 THEN 'removed'
                WHEN song.artist_id <> stats.artist_id THEN 'rekeyed'
                ELSE 'kept' END AS action
    FROM lastfm_track_stats AS stats
    LEFT JOIN judged_songs AS song ON song.song_id = stats.song_id AND song.action <> 'removed'
)
SELECT 'songs' AS table_name, song_id, action, if(action = 'removed', NULL, artist_id) AS artist_id,
       if(action = 'kept', album_id, NULL) AS album_id, NULL::BIGINT AS playcount
FROM judged_songs
UNION ALL
SELECT 'lastfm_track_stats', song_id, action, if(action = 'removed', NULL, artist_id), NULL,
       if(action = 'removed', NULL, playcount)
FROM judged_stats
