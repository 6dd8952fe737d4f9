-- How long each charted song waited for its first statistics hit.
WITH seen AS (
    SELECT title, artist, min(fetched_at) AS first_seen FROM {{complete_entries}} GROUP BY ALL
), found AS (
    SELECT title, artist, min(fetched_at) AS first_hit
    FROM {{parsed_stats}}
    WHERE outcome = 'hit'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN first_hit < first_seen THEN 0
            ELSE (epoch_us(first_hit) - epoch_us(first_seen)) // 1000000 END AS wait_seconds
FROM seen LEFT JOIN found USING (title, artist)
