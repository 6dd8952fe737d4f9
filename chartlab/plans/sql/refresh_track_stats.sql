WITH newest AS (
    SELECT song_id, artist_id, listeners, playcount
    FROM {{named_songs}} JOIN {{parsed_stats}} USING (artist, title)
    WHERE outcome = 'hit'
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT song_id,
       coalesce(held.artist_id, newest.artist_id) AS artist_id,
       coalesce(newest.listeners, held.listeners) AS listeners,
       coalesce(newest.playcount, held.playcount) AS playcount,
       CASE WHEN held.artist_id IS NULL THEN 'inserted'
            WHEN held.listeners <> newest.listeners OR held.playcount <> newest.playcount
            THEN 'updated'
            ELSE 'unchanged' END AS action
FROM lastfm_track_stats AS held FULL JOIN newest USING (song_id)
