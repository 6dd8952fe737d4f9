-- The all-null song keeps the ten pairs in the result when there is no other.
WITH measured AS (
    SELECT song_id,
           unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['rank', 'popularity', 'duration', 'listeners', 'playcount']) AS measure,
           unnest([rank, spotify_track_popularity, spotify_duration_ms, listeners, playcount])
               AS value
    FROM (FROM songs UNION ALL BY NAME SELECT NULL AS song_id)
    LEFT JOIN lastfm_track_stats USING (song_id)
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
           CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM measured AS a JOIN measured AS b ON a.song_id IS NOT DISTINCT FROM b.song_id
    WHERE a.place < b.place
), ranked AS (
    SELECT *,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM paired
    WINDOW by_x AS (PARTITION BY measure_a, measure_b ORDER BY x NULLS LAST),
           by_y AS (PARTITION BY measure_a, measure_b ORDER BY y NULLS LAST)
)
SELECT measure_a, measure_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) FILTER (x IS NOT NULL) END
           AS spearman
FROM ranked
GROUP BY measure_a, measure_b
