WITH latest AS (
    SELECT * FROM {{parsed_stats}}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY artist, title)
)
SELECT *, false AS is_new FROM lastfm_track_stats
UNION ALL
SELECT song_id, artist_id, listeners, playcount, true
FROM {{pending_lookups}} JOIN latest USING (artist, title)
WHERE service = 'stats' AND outcome = 'hit'
