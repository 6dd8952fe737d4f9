WITH readings AS (
    SELECT * FROM {{parsed_stats}}
    WHERE outcome = 'hit' AND artist IS NOT NULL AND title IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY artist, title, fetched_at)
)
SELECT response_id, artist, title,
       lag(response_id) OVER song AS previous_response_id,
       listeners - lag(listeners) OVER song AS listeners_gained,
       playcount - lag(playcount) OVER song AS plays_gained,
       plays_gained / ((epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER song) / 86400e6)
           AS plays_per_day,
       least(listeners_gained, plays_gained) < 0 AS fell
FROM readings
WINDOW song AS (PARTITION BY artist, title ORDER BY fetched_at)
QUALIFY previous_response_id IS NOT NULL
