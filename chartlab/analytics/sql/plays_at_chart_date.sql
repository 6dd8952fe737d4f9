WITH hits AS (
    SELECT * FROM {{parsed_stats}}
    WHERE outcome = 'hit'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY artist, title, fetched_at)
)
SELECT weekly.* EXCLUDE (page_id), response_id, listeners, playcount
FROM {{weekly_chart}} AS weekly
ASOF LEFT JOIN hits
    ON weekly.title = hits.title AND weekly.artist = hits.artist
    AND chart_date::TIMESTAMP > fetched_at
