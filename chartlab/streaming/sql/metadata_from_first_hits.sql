-- Each song's metadata and album once every pending song has taken its first hit.
WITH filled AS (
    SELECT * FROM {{pending_lookups}} JOIN {{parsed_searches}} USING (query)
    WHERE outcome = 'hit'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY song_id)
)
SELECT song_id, spotify_track_id, spotify_track_popularity, spotify_duration_ms, spotify_explicit,
       spotify_release_year, spotify_album_id, album_name
FROM songs ANTI JOIN filled USING (song_id) LEFT JOIN albums USING (album_id)
UNION ALL
SELECT song_id, spotify_track_id, spotify_track_popularity, spotify_duration_ms, spotify_explicit,
       spotify_release_year, spotify_album_id,
       CASE WHEN album_id IS NOT NULL THEN albums.album_name
            ELSE first_value(filled.album_name)
                 OVER (PARTITION BY spotify_album_id ORDER BY response_id) END
FROM filled LEFT JOIN albums USING (spotify_album_id)
