WITH catalogue AS (
    SELECT artist_id, name AS artist,
           count(song_id) AS songs,
           count(*) FILTER (rank <= 100) AS top100_songs,
           count(DISTINCT album_id) AS albums,
           min(rank) AS best_rank,
           avg(rank) AS avg_rank,
           avg(spotify_track_popularity) AS avg_popularity
    FROM artists LEFT JOIN songs USING (artist_id)
    GROUP BY artist_id, name
), plays AS (
    SELECT artist_id, sum(playcount)::BIGINT AS total_playcount,
           rank() OVER (ORDER BY sum(playcount) DESC) AS play_rank
    FROM lastfm_track_stats SEMI JOIN artists USING (artist_id)
    GROUP BY artist_id
)
SELECT * FROM catalogue LEFT JOIN plays USING (artist_id)
