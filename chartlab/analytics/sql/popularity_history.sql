WITH readings AS (
    SELECT spotify_track_id, fetched_at,
           arg_max(spotify_track_popularity, response_id) AS popularity
    FROM {{parsed_searches}}
    WHERE spotify_track_popularity IS NOT NULL
    GROUP BY spotify_track_id, fetched_at
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY spotify_track_id ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY spotify_track_id, popularity ORDER BY fetched_at)
               AS run
    FROM readings
)
SELECT spotify_track_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY spotify_track_id ORDER BY min(fetched_at))
           AS valid_to,
       popularity, count(*) AS observations
FROM runs
GROUP BY spotify_track_id, popularity, run
