WITH newest AS (
    SELECT response_id, artist, playcount
    FROM {{parsed_stats}}
    WHERE outcome = 'hit' AND artist IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, title
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), tags AS (
    SELECT response_id,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END,
                               '$.track.toptags.tag[*].name')) AS name
    FROM stats_responses
), tagged AS (
    SELECT DISTINCT response_id, artist, playcount, lower(name ->> '$') AS genre
    FROM newest JOIN tags USING (response_id)
    WHERE json_type(name) = 'VARCHAR' AND (name ->> '$') <> ''
)
SELECT artist, genre, count(*) AS songs, sum(playcount)::BIGINT AS total_playcount,
       100 * sum(playcount) / nullif(sum(sum(playcount)) OVER (PARTITION BY genre), 0) AS share_pct,
       row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, genre) = 1 AS is_main
FROM tagged
GROUP BY artist, genre
