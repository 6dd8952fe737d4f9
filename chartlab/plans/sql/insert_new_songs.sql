WITH first_entries AS (
    SELECT page_id, pos, rank, title, artist_id
    FROM {{complete_entries}} JOIN {{upsert_artists}} ON artist = name
    QUALIFY row_number() OVER (PARTITION BY title, artist_id ORDER BY page_id, pos) = 1
)
SELECT song_id, rank, title, artist_id, false AS is_new FROM songs
UNION ALL
SELECT (SELECT coalesce(max(song_id), 0) FROM songs) + row_number() OVER (ORDER BY page_id, pos),
       rank, title, artist_id, true
FROM first_entries ANTI JOIN songs USING (title, artist_id)
