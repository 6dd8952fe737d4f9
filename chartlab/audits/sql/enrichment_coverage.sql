WITH flagged AS (
    SELECT CASE WHEN rank <= 10 THEN 'top_10' WHEN rank <= 40 THEN '11_40'
                WHEN rank <= 100 THEN '41_100' ELSE 'over_100' END AS rank_band,
           song_id IN (SELECT song_id FROM lastfm_track_stats) AS has_stats,
           spotify_track_id IS NOT NULL AS has_track
    FROM songs
)
SELECT coalesce(rank_band, 'all') AS band,
       count(*) AS songs,
       count(*) FILTER (has_stats) AS with_stats,
       count(*) FILTER (has_track) AS with_metadata,
       count(*) FILTER (has_stats AND has_track) AS with_both,
       count(*) FILTER (NOT has_stats AND NOT has_track) AS with_neither,
       100e0 * with_both / nullif(count(*), 0) AS complete_pct
FROM flagged
GROUP BY ROLLUP (rank_band)
