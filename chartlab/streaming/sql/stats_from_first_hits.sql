-- The statistics table once every pending song has taken its first hit.
SELECT *, NULL::BIGINT AS response_id FROM lastfm_track_stats
UNION ALL
SELECT song_id, artist_id, listeners, playcount, response_id
FROM {{pending_lookups}} JOIN {{parsed_stats}} USING (artist, title)
WHERE service = 'stats' AND outcome = 'hit'
QUALIFY response_id = min(response_id) OVER (PARTITION BY song_id)
