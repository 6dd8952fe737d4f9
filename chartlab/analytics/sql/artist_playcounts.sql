SELECT (row_number() OVER (ORDER BY sum(playcount) DESC, name DESC))::INT AS position,
       name AS artist, sum(playcount)::BIGINT AS total_playcount
FROM lastfm_track_stats JOIN artists USING (artist_id)
GROUP BY name
QUALIFY position <= 15
