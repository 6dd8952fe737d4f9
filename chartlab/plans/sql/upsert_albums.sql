WITH unknown_albums AS (
    SELECT response_id, spotify_album_id, album_name
    FROM {{parsed_searches}} ANTI JOIN albums USING (spotify_album_id)
    WHERE outcome = 'hit'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY spotify_album_id)
), used AS (
    SELECT album_id FROM albums UNION ALL SELECT album_id FROM songs
)
SELECT *, false AS is_new FROM albums
UNION ALL
SELECT (SELECT coalesce(max(album_id), 0) FROM used) + row_number() OVER (ORDER BY response_id),
       spotify_album_id, album_name, true
FROM unknown_albums
