WITH plays AS (
    SELECT artist_id, name AS artist, sum(playcount)::BIGINT AS total_playcount
    FROM lastfm_track_stats JOIN artists USING (artist_id)
    WHERE playcount > 0
    GROUP BY artist_id, name
)
SELECT row_number() OVER standing AS position, artist_id, artist, total_playcount,
       100e0 * total_playcount / sum(total_playcount) OVER () AS share_pct,
       (sum(total_playcount) OVER standing)::BIGINT AS cumulative_playcount,
       100e0 * cumulative_playcount / sum(total_playcount) OVER () AS cumulative_pct
FROM plays
WINDOW standing AS (ORDER BY total_playcount DESC, artist DESC, artist_id)
