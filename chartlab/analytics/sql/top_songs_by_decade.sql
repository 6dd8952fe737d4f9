SELECT {{release_decade}} AS decade,
       (row_number() OVER (PARTITION BY decade ORDER BY playcount DESC, song_id))::INT AS position,
       song_id, title, name AS artist, playcount,
       100e0 * playcount / nullif(sum(playcount) OVER (PARTITION BY decade), 0) AS share_pct
FROM songs LEFT JOIN artists USING (artist_id) JOIN lastfm_track_stats USING (song_id)
WHERE spotify_release_year IS NOT NULL
QUALIFY position <= 15
