SELECT album_id, album_name,
       count(*) AS songs,
       count(*) FILTER (rank <= 100) AS top100_songs,
       count(DISTINCT s.artist_id) AS artists,
       min(rank) AS best_rank,
       min(spotify_release_year) AS release_year,
       sum(spotify_duration_ms)::BIGINT AS total_duration_ms,
       sum(playcount)::BIGINT AS total_playcount,
       first(song_id ORDER BY playcount DESC, song_id) FILTER (playcount IS NOT NULL) AS top_song_id
FROM albums JOIN songs AS s USING (album_id) LEFT JOIN lastfm_track_stats USING (song_id)
GROUP BY album_id, album_name
