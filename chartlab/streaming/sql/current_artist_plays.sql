-- Each artist's totals over the newest counts of their songs.
WITH newest AS (
    SELECT * FROM {{parsed_stats}}
    WHERE outcome = 'hit' AND artist IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist, title ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT artist, count(*) AS songs, sum(listeners)::BIGINT AS total_listeners,
       sum(playcount)::BIGINT AS total_playcount
FROM newest
GROUP BY artist
