WITH pending AS (
    SELECT song_id, query FROM {{pending_lookups}} WHERE service = 'search'
), lookups AS (
    SELECT * FROM pending LEFT JOIN {{parsed_searches}} USING (query)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY response_id DESC) = 1
), unknown_albums AS (
    SELECT song_id, spotify_album_id, album_name
    FROM lookups ANTI JOIN albums USING (spotify_album_id)
    WHERE outcome = 'hit'
    QUALIFY song_id = min(song_id) OVER (PARTITION BY spotify_album_id)
), used AS (
    SELECT album_id FROM albums UNION ALL SELECT album_id FROM songs
), all_albums AS (
    SELECT * FROM albums
    UNION ALL
    SELECT (SELECT coalesce(max(album_id), 0) FROM used) + row_number() OVER (ORDER BY song_id),
           spotify_album_id, album_name
    FROM unknown_albums
), updated AS (
    SELECT * EXCLUDE (rank, title, artist_id) FROM songs ANTI JOIN pending USING (song_id)
    UNION ALL
    SELECT song_id, spotify_track_id, spotify_track_popularity, spotify_duration_ms, album_id,
           spotify_explicit, spotify_release_year
    FROM lookups LEFT JOIN all_albums USING (spotify_album_id)
)
SELECT * FROM updated LEFT JOIN all_albums USING (album_id)
